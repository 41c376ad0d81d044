"""Readers for a data folder's bronze tables and upload, each a `<name>.parquet` file or folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas

# Reads a table from a single layer by its unqualified name.
LayerReader = Callable[[str], DataFrame]

UPLOAD_TABLE = "stage_csv_lines"
_SCHEMAS = {**schemas.BRONZE, UPLOAD_TABLE: schemas.UPLOAD_LINES}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(_SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def get_bronze_reader(spark: SparkSession, data_dir: str) -> LayerReader:
    """Return a reader for the six bronze tables in a data folder."""
    return lambda table: read_table(spark, data_dir, table)


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged CSV lines from a data folder."""
    return read_table(spark, data_dir, UPLOAD_TABLE)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, capping micro-batch size to limit reprocessing on restart."""
    reader = spark.readStream.schema(_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(get_table_path(data_dir, f"{{{table}}}"))
