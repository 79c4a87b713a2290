"""Read feeds as streams, as incremental loads or in batches by arrival order."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorboard.sources.files import Folder
from floorboard.sources.schemas import SCHEMAS, get_schema_ddl
from floorboard.sources.stored import StoredTable
from floorboard.sources.tables import Sources

# Maximum bytes read from a feed per micro-batch, unless a single file is larger.
BATCH_BYTES = 4 << 30

# The column of each feed that increases as rows arrive.
ARRIVAL_ORDER_COLUMNS = {
    "ae_events": "loaded_at",
    "phone_snapshots": "captured_at",
    "loan_updates": "update_id",
    "roster_moves": "move_id",
}


def read_feed(
    sources: Sources, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a source table in place as a stream with its declared columns."""
    reader = sources.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if sources.in_catalog:
        return reader.table(sources.address(table)).select(*SCHEMAS[table])
    folder = Folder(sources.spark, sources.location)
    name = f"{table}.parquet"
    # A streaming source path must be a directory or a glob, so match a single file with a glob.
    path = folder.child(f"{{{name}}}" if folder.has_file(name) else name)
    return reader.schema(get_schema_ddl(table)).parquet(path)


def apply_new_rows(
    feed: DataFrame,
    table: str,
    progress_table: StoredTable,
    apply_batch: Callable[[DataFrame], None],
) -> None:
    """Process rows added since the last call and save the high-water mark in ``progress_table``.

    The mark is based on ``ARRIVAL_ORDER_COLUMNS``, so a backfill below it requires a full run.
    Rows equal to the mark are reprocessed, since more may have arrived with the same value.
    ``apply_batch`` must therefore be idempotent.
    """
    order_column = ARRIVAL_ORDER_COLUMNS[table]
    if high_water_mark := progress_table.progress().get("arrived_until"):
        feed = feed.filter(
            F.col(order_column)
            >= F.lit(high_water_mark).cast(SCHEMAS[table][order_column])
        )
    if new_high_water_mark := feed.agg(F.max(order_column).cast("string")).first()[0]:
        apply_batch(feed)
        progress_table.record({"arrived_until": new_high_water_mark})


def build_batch_conditions(
    feed: DataFrame, table: str, num_batches: int
) -> list[Column]:
    """Build filters for equal-width ranges of arrival order. Each row matches exactly one."""
    order_column = ARRIVAL_ORDER_COLUMNS[table]
    min_value, max_value = feed.agg(F.min(order_column), F.max(order_column)).first()
    if min_value is None:
        return [F.lit(True)]
    boundaries = [
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches)
    ]
    dtype = SCHEMAS[table][order_column]
    above_boundary = [
        F.expr(
            f"{order_column} IS NOT NULL AND {order_column} > CAST('{boundary}' AS {dtype})"
        )
        for boundary in boundaries
    ]
    return [
        start & ~end
        for start, end in pairwise([F.lit(True), *above_boundary, F.lit(False)])
    ]


def split_into_batches(
    feed: DataFrame, table: str, num_batches: int
) -> list[DataFrame]:
    """Split a stored feed into batches that simulate its arrival."""
    return [
        feed.filter(condition)
        for condition in build_batch_conditions(feed, table, num_batches)
    ]
