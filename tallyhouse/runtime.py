"""Runtime utilities for jobs: shared temporary storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import files

T = TypeVar("T")
# Writes a DataFrame under the given name prefix and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]

MAX_CONCURRENT_ACTIONS = 8
# The Parquet v2 writer delta-encodes keys and order numbers.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Each application's temporary directory, keyed by (application ID, checkpoint root).
_app_temp_dirs: dict[tuple[str, str], str] = {}


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All tasks finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """A new path below `spark.checkpoint.dir` that lasts as long as the application."""
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_temp_dirs:
        _app_temp_dirs[cache_key] = files.make_temporary_folder(
            spark, root, "tallyhouse"
        )
    return f"{_app_temp_dirs[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` to a new directory as compressed Parquet files."""
    df.write.options(**_PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` to shared temporary storage so executor loss cannot change the result."""
    return _materialize_to_parquet(df, new_temp_path(df.sparkSession, prefix))


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `materialize` variant whose output is deleted on exit, for long-running jobs."""
    temp_dir = new_temp_path(spark, "batch")
    try:
        yield lambda df, prefix: _materialize_to_parquet(
            df, f"{temp_dir}/{prefix}-{uuid.uuid4().hex}"
        )
    finally:
        files.remove_owned_folder(spark, temp_dir)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_log_df(
    spark: SparkSession, entries: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of job log entries; missing keys become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(entries), to_arrow_schema(struct_type)), struct_type
    )


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
