"""Helpers for building source tables from hand-written rows. Omitted columns default to null."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from floorboard.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates and timestamps may be ISO strings."""
    column_types = SCHEMAS[table_name]

    def parse_value(name, value):
        return (
            _STRING_PARSERS.get(column_types[name], str)(value)
            if isinstance(value, str)
            else value
        )

    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [{k: parse_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def write_tables(output_dir, **rows_by_table: list[dict]) -> str:
    """Write all nine source tables, empty unless rows are given, and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS | rows_by_table:
        pq.write_table(
            build_arrow_table(table, rows_by_table.get(table, [])),
            Path(output_dir, f"{table}.parquet"),
        )
    return str(output_dir)
