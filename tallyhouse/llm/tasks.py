"""Helpers for applying vectorized functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
# A task holds several off-heap copies of each batch it sends to Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = "7m"

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    keep: Iterable[str], result_cols: Iterable[str]
) -> list[str]:
    """Return the distinct `keep` columns that are not replaced by a result column."""
    result_names = {name.lower() for name in result_cols}
    return [name for name in dict.fromkeys(keep) if name.lower() not in result_names]


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    also: Sequence[Column] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to `text`, returning the `keep` columns followed by the `schema` columns.

    `batch_fn` receives an Arrow array of complete texts, plus one array per column in `also`. It
    must return one sequence per result column, with one value per text. Sets the session's Arrow
    batch byte limit if it is not already configured.
    """
    conf = docs.sparkSession.conf
    conf.set(_TRANSFER_SETTING, conf.get(_TRANSFER_SETTING, _TRANSFER_BYTES))
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = get_passthrough_columns(keep, result_schema.names)
    input_df = docs.select(sanitize_text(), *also, *map(named, passthrough_cols))
    input_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    num_args = 1 + len(also)
    output_schema = StructType([*input_df.schema.fields[num_args:], *result_schema])

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, batch_bytes):
            values = batch_fn(
                batch.column(0).cast(pa.string()), *batch.columns[1:num_args]
            )
            columns = [
                pa.array(value, dtype)
                for value, dtype in zip(values, arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[num_args:], *columns], names=output_schema.names
            )
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def split_batches(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that the first column exceeds `batch_bytes` by at most one text."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(end_offsets // batch_bytes, prepend=-1))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definitions, using cloudpickle."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
