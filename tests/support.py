"""Test helpers for creating DataFrames, writing data directories and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import definitions, schemas
from tallyhouse.sources.folder import UPLOAD_TABLE

TODAY = date(2026, 1, 1)
FOLDER_SCHEMAS = {**schemas.BRONZE, UPLOAD_TABLE: schemas.UPLOAD_LINES}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from row tuples and a StructType or DDL schema."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def create_raw_df(spark: SparkSession, table: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with the schema of a bronze table or the upload staging table."""
    return create_df(spark, FOLDER_SCHEMAS[table], rows)


def make_upload_rows(
    extract: str, *lines: str, file_name: str | None = None
) -> list[tuple]:
    """Build the staging rows for an uploaded file with a header followed by the given lines."""
    name = file_name or f"{extract}.csv"
    return [
        (name, line_no, extract, line)
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def add_parquet_file(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to a table in a data directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(FOLDER_SCHEMAS[table], rows), path)


def write_data_dir(
    data_dir: Path, tables: Mapping[str, list[tuple]], files: int = 1
) -> str:
    """Write a data directory with `files` Parquet files per table; omitted tables are empty."""
    for table in FOLDER_SCHEMAS:
        for index in range(files):
            add_parquet_file(data_dir, table, tables.get(table, [])[index::files])
    return str(data_dir)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows of a DataFrame as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may have rounding errors."""

    def sort_key(row: tuple) -> list:
        non_null_values = [value for value in row if value is not None]
        floats_last = sorted(
            non_null_values, key=lambda value: isinstance(value, float)
        )
        return [[value is not None for value in row], floats_last]

    return sorted(rows, key=sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for actual, row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual) == len(row) and all(
            map(_values_match, actual, row)
        ), f"{actual} is not {row}"
    assert len(actual_rows) == len(expected_rows)


def run_reference_query(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL definition in DuckDB and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in FOLDER_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        result = connection.sql(definitions.statement(name))
        types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in result.types)
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_reference(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the reference query run on `data_dir`."""
    expected_dtypes, expected_rows = run_reference_query(name, data_dir)
    assert df.dtypes == expected_dtypes
    assert_rows_equal(df, expected_rows)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration values."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
