"""Parquet tables with atomic commits.

Spark's built-in overwrite deletes the old files first and swaps partitions one at a time, so a job
that fails midway leaves a corrupt table. Here each write goes to a new directory and becomes
visible only when a small commit file references it::

    <table>/data/write_id=<id>/<column>=<value>/part-*.parquet
    <table>/commits/<version>.json

A commit also stores the job's progress, such as the last processed batch, so data and progress
are updated atomically. A table supports one writer at a time and any number of readers.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floorboard.operators.joins import semi_join, anti_join, union_by_name
from floorboard.session import configured
from floorboard.sources.files import Folder

# Once a partition has this many directories at one level, compact them into one at the next level.
MOST_FOLDERS = 16

# With few partitions, concurrent writers let a task skip buffering and sorting its rows.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_TABLE = "all"

Progress = Mapping[str, object]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, object] = field(default_factory=dict)


def _get_compaction_level(path: str) -> int:
    """Return how many times a directory's rows have been compacted, from its write id suffix."""
    return int(path.split("/")[1].partition("-")[2] or 0)


class StoredTable:
    """A table at ``path``, optionally partitioned by one date, numeric or simple string column.

    Partitions are named by their value as a string, such as ``2024-01-25``. Before each write, a
    rebalance shuffle coalesces each small partition into one file and splits large ones across
    many. Tables with few partitions can skip this with ``rebalance=False``, which writes rows
    directly to their partition files without a sort. Partitions with similar rows compress better
    when shuffled together: use ``gather_by`` to give them a common shuffle key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rebalance: bool = True,
        gather_by: Column | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._gather_by = gather_by
        self._folder = Folder(spark, path)
        self._seen_version = 0

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table has never been written.

        Old commits may have been deleted. Commits are listed only if the last one seen is missing.
        """
        if not self._folder.has(f"commits/{self._seen_version}.json"):
            versions = [
                name.removesuffix(".json") for name in self._folder.names("commits")
            ]
            self._seen_version = max(
                map(int, filter(str.isdecimal, versions)), default=0
            )
        while self._folder.has(f"commits/{self._seen_version + 1}.json"):
            self._seen_version += 1
        return self._seen_version

    def progress(self) -> dict[str, object]:
        """Return the progress metadata recorded by writers."""
        return self._latest().progress

    def partitions(self) -> list[str]:
        """List the partitions that have been written, including empty ones."""
        return sorted(self._latest().folders)

    def partitions_of(self, df: DataFrame, *aggregates: Column) -> dict[str, tuple]:
        """Map each table partition in ``df`` to its ``aggregates``, sorted by partition name."""
        if not self.partition_by and not aggregates:
            return {} if df.isEmpty() else {_WHOLE_TABLE: ()}
        partition_value = (
            F.col(self.partition_by) if self.partition_by else F.lit(_WHOLE_TABLE)
        )
        partition_name = F.coalesce(
            partition_value.cast("string"), F.lit(_NULL_PARTITION)
        )
        partition_stats = (
            df.groupBy(partition_value).agg(partition_name, *aggregates).collect()
        )
        return dict(sorted((row[1], row[2:]) for row in partition_stats))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect it."""
        folders = self._latest().folders
        selected = folders if partitions is None else sorted(set(partitions))
        return self._read_folders(
            [path for name in selected for path in folders.get(name, [])]
        )

    def read_for(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows matching ``df`` on ``keys``, pruned to the partitions in ``df``."""
        return semi_join(self.read(self.partitions_of(df)), df, keys)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows after compacting the small directories left by earlier appends.

        Each compaction merges a single level, so n appends rewrite each row about log n times.
        """
        level = 0
        while self._gather(level):
            level += 1
        self.replace(self._with_stored(df, self.read([])), [], progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Atomically truncate the given partitions, or the whole table, and insert ``df``."""
        base_commit = self._latest()
        folders = {}
        if partitions is not None:
            folders = {**base_commit.folders, **{name: [] for name in partitions}}
        for name, path in self._write(df).items():
            folders[name] = [*folders.get(name, []), path]
        self._commit(base_commit, folders, progress)

    def record(self, progress: Progress) -> None:
        """Commit progress metadata without changing any data."""
        base_commit = self._latest()
        self._commit(base_commit, base_commit.folders, progress)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        progress: Progress | None = None,
    ) -> bool:
        """Upsert ``df`` on ``keys`` and return whether any partition was written.

        If ``scope`` is given, all stored rows matching its keys are deleted, even if ``df`` has no
        replacement. Only partitions that gain or lose rows are rewritten. Both DataFrames are
        evaluated more than once, so callers should cache them if they are expensive to compute.
        """
        scope_df = df if scope is None else scope
        if self.partition_by is None or self.partition_by in keys:
            affected_partitions = self.partitions_of(scope_df)
        else:
            key_partitions = self.read().select(*keys, self.partition_by)
            affected_partitions = self.partitions_of(
                union_by_name(semi_join(key_partitions, scope_df, keys), df)
            )
        if affected_partitions:
            retained_df = anti_join(self.read(affected_partitions), scope_df, keys)
            self.replace(
                self._with_stored(df, retained_df), affected_partitions, progress
            )
        elif progress:
            self.record(progress)
        return bool(affected_partitions)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes for a retention job to delete.

        The table never deletes them itself: a reader may still be using a superseded directory,
        and the writer an uncommitted one. Delete only those older than every running job.
        """
        live_paths = {
            path for paths in self._latest().folders.values() for path in paths
        }
        writes = [
            self._folders_of(f"data/{name}") for name in self._folder.names("data")
        ]
        return [
            self._folder.child(p)
            for write in writes
            for p in write.values()
            if p not in live_paths
        ]

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_columns = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("write_id", "string")
        )
        reader = reader.option("basePath", self._folder.child("data"))
        return reader.parquet(*map(self._folder.child, paths)).select(
            *self.schema.names
        )

    def _gather(self, level: int) -> bool:
        base_commit = self._latest()
        path_groups = [
            [p for p in paths if _get_compaction_level(p) == level]
            for paths in base_commit.folders.values()
        ]
        paths_to_compact = {
            path
            for group in path_groups
            if len(group) >= MOST_FOLDERS
            for path in group
        }
        if paths_to_compact:
            folders = {
                name: sorted(set(paths) - paths_to_compact)
                for name, paths in base_commit.folders.items()
            }
            for name, path in self._write(
                self._read_folders(sorted(paths_to_compact)), level + 1
            ).items():
                folders[name].append(path)
            self._commit(base_commit, folders, None)
        return bool(paths_to_compact)

    def _with_stored(self, df: DataFrame, stored_df: DataFrame) -> DataFrame:
        # Keep stored_df on the left: the union uses its session, and a stream's has AQE disabled.
        return stored_df.unionByName(df.select(*self.schema.names))

    def _latest(self) -> _Commit:
        version = self.version()
        if not version:
            return _Commit()
        return _Commit(**json.loads(self._folder.read_text(f"commits/{version}.json")))

    def _commit(
        self, base_commit: _Commit, folders: dict, progress: Progress | None
    ) -> None:
        commit = _Commit(
            base_commit.version + 1,
            folders,
            {**base_commit.progress, **(progress or {})},
        )
        self._folder.create_text(
            f"commits/{commit.version}.json", json.dumps(asdict(commit))
        )

    def _write(self, df: DataFrame, level: int = 0) -> dict[str, str]:
        write_dir = f"data/write_id=w{uuid.uuid4().hex}-{level}"
        df = df.select(*self.schema.names).to(self.schema)
        partition_columns = [self.partition_by] if self.partition_by else []
        if self._gather_by is not None:
            df = (
                df.withColumn("_set", self._gather_by)
                .hint("rebalance", "_set")
                .drop("_set")
            )
        elif self._rebalance:
            df = df.hint("rebalance", *partition_columns)
        with configured(df.sparkSession, {} if self._rebalance else _WRITER_SETTINGS):
            df.write.parquet(
                self._folder.child(write_dir), partitionBy=self.partition_by
            )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {_WHOLE_TABLE: write_dir}
        prefix = f"{self.partition_by}="
        names = [
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}
