"""Text normalization to match the source systems, which ignore case and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces. Leading spaces and accents are preserved."""
    return F.lower(F.rtrim(text))
