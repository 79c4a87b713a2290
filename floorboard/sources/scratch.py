"""Scratch storage in the directory shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from floorboard.session import is_single_machine
from floorboard.sources.files import RunFolder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, which must be configured except in local mode.

    Local mode falls back to a temporary directory that is deleted when the process exits.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="floorboard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit work directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Stores the latest state of an iterative computation as Parquet in the shared directory.

    Materializing truncates lineage, survives executor loss and gives the optimizer accurate sizes.
    """

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._folder: RunFolder | None = None
        if stack := _cleanup_stack.get():
            stack.callback(self._discard)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, deleting the previously saved state."""
        spark = rows.sparkSession
        folder = RunFolder(spark, get_shared_dir(spark), self._purpose, uuid.uuid4())
        rows.write.parquet(folder.path)
        self._discard()
        self._folder = folder
        return spark.read.schema(rows.schema).parquet(folder.path)

    def _discard(self) -> None:
        if self._folder:
            self._folder.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch storage so they can be reused without recomputation."""
    return Scratch(prefix).save(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables of every ``Scratch`` and ``materialize`` started in this scope.

    Results read those tables lazily, so they must be written or collected within the scope.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
