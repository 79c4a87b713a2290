"""Validate every file of a table against its declared schema, on the executors.

Spark infers a Parquet table's schema from one file and fills columns missing from other files
with nulls. A plain read would therefore not detect one invalid file among valid ones.
"""

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floorboard.sources.files import Folder
from floorboard.sources.schemas import SCHEMAS, get_schema_ddl

# Sentinel values by data type, chosen to be very unlikely in real data.
_SENTINEL_VALUES = {
    "string": "'\U0010ffff absent'",
    "int": "-2147483611",
    "bigint": "-9223372036854775611L",
    "date": "DATE '9871-06-17'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9871-06-17 01:02:03'",
}


def find_column_errors(df: DataFrame, table: str) -> list[str]:
    """Return an error for each declared column that is missing or has the wrong type in ``df``."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in SCHEMAS[table].items():
        if name not in actual_types:
            errors.append(f"{table}.{name} is missing")
        elif actual_types[name] != dtype:
            errors.append(f"{table}.{name} is {actual_types[name]} but must be {dtype}")
    return errors


def find_file_errors(spark: SparkSession, path: str, table: str) -> list[str]:
    """Return one invalid file's schema errors with its path, or an empty list if all are valid."""
    if Folder(spark, path).has_file(""):
        return find_column_errors(spark.read.parquet(path), table)

    def find_schema_errors(*paths: str) -> list[str]:
        reader = spark.read.options(mergeSchema=True, basePath=path)
        try:
            return find_column_errors(reader.parquet(*paths), table)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            return [f"the files of {table} disagree about a type"]

    if not (table_errors := find_schema_errors(path)):
        flagged_files = _find_files_with_sentinels(spark, path, table).toLocalIterator()
        candidates = (unquote(row.file_path) for row in flagged_files)
    else:
        candidates = sorted(
            map(
                unquote,
                spark.read.schema(get_schema_ddl(table)).parquet(path).inputFiles(),
            )
        )
        while mid := len(candidates) // 2:
            candidates = (
                candidates[:mid]
                if find_schema_errors(*candidates[:mid])
                else candidates[mid:]
            )
    for file in candidates:
        if errors := find_schema_errors(file):
            return [f"{'; '.join(errors)} in {file}"]
    return table_errors


def _find_files_with_sentinels(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Default missing columns to sentinel values and return the files that yield any.

    Parquet statistics rule out the sentinels for a valid file, so only its footer is read.
    """
    schema = StructType.fromDDL(get_schema_ddl(table))
    sentinels = {
        name: _SENTINEL_VALUES[dtype] for name, dtype in SCHEMAS[table].items()
    }
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": sentinels[field.name]}
    has_sentinel = " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    df = spark.read.schema(schema).parquet(path)
    return df.filter(has_sentinel).select("_metadata.file_path").distinct()
