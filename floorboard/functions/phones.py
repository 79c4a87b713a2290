"""Business rules for phone tables. They expect the conformed columns returned by ``Sources``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTENSION_DAY_KEYS = ["extension", "call_date"]


def outbound_call_count() -> Column:
    """Return a snapshot's outbound call count. Null becomes 0, so it ranks above negatives."""
    return F.expr("coalesce(outbound_count, 0)")


def talk_time_seconds() -> Column:
    """Return a row's talk time in seconds. Null becomes 0, so it ranks above negatives."""
    return F.expr("coalesce(total_talk_sec, 0)")
