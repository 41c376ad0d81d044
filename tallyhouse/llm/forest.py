"""LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash signatures.

Each tree sorts documents by a different slice of their signatures, so documents with a long common
prefix are adjacent. A bucket is a run of entries sharing the first `ROOT_DEPTH` MinHash values. It
is split until each leaf has at most `LEAF_SIZE` documents. Candidates are entries in the same leaf
and adjacent entries in a bucket, which bounds the number of candidates per document and tree.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.minhash import PATH_BYTES, ROOT_DEPTH, SimilarityConfig
from tallyhouse.llm.segments import from_binary
from tallyhouse.llm.tasks import Batches
from tallyhouse.runtime import materialize

LEAF_SIZE = 8

_POPCOUNT_TABLE = np.array([value.bit_count() for value in range(256)], np.uint8)
_CANDIDATE_SCHEMA = pa.schema(
    {"entry": pa.binary(), "id": pa.int64(), "size": pa.int64(), "partner": pa.int64()}
)


def find_candidate_pairs(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (`id`, `partner`) candidates from rows of `id`, set `size` and `signature`.

    `partner` is a smaller ID that passes the size and sketch filters. A null `partner` flags the
    document as `crowded`: it is in an oversized bucket that had to be split, so not every document
    sharing its prefix is listed.
    """
    num_trees = similarity.trees
    sketch_expr = f"substring(signature, {num_trees * PATH_BYTES + 1})"
    path_expr = f"substring(signature, tree * {PATH_BYTES} + 1, {PATH_BYTES})"
    entries = signatures.selectExpr(
        "*", f"explode(sequence(0, {num_trees - 1})) AS tree"
    ).selectExpr(f"concat({path_expr}, {sketch_expr}) AS entry", "id", "size")

    def scan_partitions(df: DataFrame) -> DataFrame:
        scan_fn = partial(
            _scan_sorted_partition,
            percent=similarity.percent,
            tolerance=similarity.sketch_tolerance,
        )
        sorted_df = df.sortWithinPartitions("entry", "id")
        return sorted_df.mapInArrow(
            scan_fn, "entry binary, id long, size long, partner long"
        )

    within_partition_df = materialize(
        scan_partitions(entries.repartitionByRange("entry", "id")), "neighbours"
    )
    # Cross-partition neighbours are among the first and last LEAF_SIZE entries of each partition.
    cross_partition_df = scan_partitions(
        within_partition_df.filter("entry IS NOT NULL").drop("partner").repartition(1)
    )
    return (
        within_partition_df.union(cross_partition_df)
        .filter("entry IS NULL")
        .select("id", "partner")
        .distinct()
    )


def _scan_sorted_partition(batches: Batches, percent: int, tolerance: int) -> Batches:
    """Yield the candidates in a sorted partition, followed by its boundary entries."""
    head = tail = _CANDIDATE_SCHEMA.empty_table().drop_columns("partner")
    rows_seen = 0
    for batch in batches:
        rows = pa.concat_tables(
            [tail, pa.table(batch).cast(tail.schema)]
        ).combine_chunks()
        yield _find_neighbours(rows, percent, tolerance)
        head = rows.slice(0, LEAF_SIZE) if rows_seen < LEAF_SIZE else head
        tail = rows.slice(max(len(rows) - LEAF_SIZE, 0))
        rows_seen = rows_seen + len(batch)
    boundary_rows = pa.concat_tables(
        [head, tail.slice(max(len(head) + len(tail) - rows_seen, 0))]
    )
    yield from boundary_rows.append_column(
        "partner", pa.nulls(len(boundary_rows), pa.int64())
    ).to_batches()


def _find_neighbours(rows: pa.Table, percent: int, tolerance: int) -> pa.RecordBatch:
    entries = from_binary(rows["entry"].chunk(0))[0].reshape(len(rows), -1)
    paths = entries[:, :PATH_BYTES]
    sketches = entries[:, PATH_BYTES:]
    ids = rows["id"].to_numpy()
    sizes = rows["size"].to_numpy()

    # prefix_lens[gap][i] is the number of leading MinHash values shared by entries i and i + gap.
    prefix_bytes = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
        axis=1
    )
    prefix_lens = {1: (prefix_bytes - 1) // 2}
    for gap in range(2, LEAF_SIZE + 1):
        prefix_lens[gap] = np.minimum(
            prefix_lens[gap - 1][:-1], prefix_lens[1][gap - 1 :]
        )
    # An entry's leaf is one level below its longest prefix shared by more than LEAF_SIZE entries.
    leaf_depths = np.full(len(rows), ROOT_DEPTH)
    for shift in range(LEAF_SIZE + 1):
        depths_view = leaf_depths[shift : shift + len(prefix_lens[LEAF_SIZE])]
        np.maximum(depths_view, prefix_lens[LEAF_SIZE] + 1, out=depths_view)

    id_chunks, partner_chunks = [], []
    for gap in range(1, LEAF_SIZE):
        left = np.flatnonzero(
            prefix_lens[gap] >= (ROOT_DEPTH if gap == 1 else leaf_depths[gap:])
        )
        right = left + gap
        within_tolerance = (
            _POPCOUNT_TABLE[sketches[left] ^ sketches[right]].sum(axis=1) <= tolerance
        )
        min_sizes, max_sizes = np.sort([sizes[left], sizes[right]], axis=0)
        min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
        is_candidate = (
            within_tolerance
            & (100 * min_sizes >= percent * max_sizes)
            & (min_ids < max_ids)
        )
        id_chunks.append(max_ids[is_candidate])
        partner_chunks.append(pa.array(min_ids[is_candidate]))
    oversized_bucket_ids = ids[leaf_depths > ROOT_DEPTH]
    id_col = np.concatenate([*id_chunks, oversized_bucket_ids])
    partner_col = pa.concat_arrays(
        [*partner_chunks, pa.nulls(len(oversized_bucket_ids), pa.int64())]
    )
    null_cols = [pa.nulls(len(id_col), dtype) for dtype in (pa.binary(), pa.int64())]
    return pa.record_batch(
        [null_cols[0], id_col, null_cols[1], partner_col], schema=_CANDIDATE_SCHEMA
    )
