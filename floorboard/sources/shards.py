"""Hash partitioning for stored tables that batches look up by key rather than by date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_SHARDS = 1024
# Serial numbers that differ only in this many trailing digits share a shard.
SHARD_LOCALITY_DIGITS = 4
STAFF_SHARDS = 16


def serial_shard(id_column: str) -> Column:
    """Return the shard for a lead id or loan number.

    Ids are assigned sequentially and a batch mostly contains recent ones, so co-locating
    adjacent ids limits the number of shards it touches.
    """
    id_string = F.col(id_column).cast("string")
    prefix = F.left(id_string, F.length(id_string) - SHARD_LOCALITY_DIGITS)
    return F.pmod(F.hash(prefix), SERIAL_SHARDS)


def staff_shard(*keys: str) -> Column:
    """Return the shard for a row in a table with only a few rows per AE."""
    return F.pmod(F.hash(*keys), STAFF_SHARDS)
