"""Train the maximum-entropy language model on a corpus and score texts with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null
or empty text yields only that token. Words are identified by a 64-bit key.

Every training token is counted and trained on. The vocabulary is unbounded: the most frequent words
are broadcast, up to a fixed limit, and the counts of the rest are looked up with a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.maxent import (
    NUM_SUFFIX_GROUPS,
    NUM_OUTPUTS,
    WIDTH,
    Weights,
    hash_tokens,
)
from tallyhouse.llm.segments import sum_segments
from tallyhouse.llm.tasks import (
    Batches,
    split_batches,
    get_passthrough_columns,
    map_texts,
    named,
    broadcast_with_code,
    sanitize_text,
)
from tallyhouse.operators.sizing import shuffled
from tallyhouse.runtime import materialize

# Bigram, trigram and skip-bigram features.
FEATURES = ((1,), (1, 2), (2,))

_BATCHES_PER_COUNT = 32
_BLOCK_ROWS = 64
# Weight deltas are shuffled as 16-bit multiples of this step, so their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-10
_MAX_WEIGHT = 8.0
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class Lexicon:
    """Mapping from words to model outputs. `masses` sums the add-one word counts per output.

    Each suffix group includes one extra word that represents out-of-vocabulary words.
    """

    own: pd.Index
    places: np.ndarray
    masses: np.ndarray

    def outputs(self, keys: np.ndarray) -> np.ndarray:
        """Return the output index of each token."""
        rank = self.own.get_indexer(keys)
        return self.places[
            np.where(rank < 0, keys & (NUM_SUFFIX_GROUPS - 1), NUM_SUFFIX_GROUPS + rank)
        ]


@dataclass(frozen=True)
class TextModel:
    """A trained model. The `count` of each training `word` is in either `frequent` or `rare`."""

    tokens: int
    distinct_tokens: int
    frequent: pd.Series
    rare: DataFrame
    lexicon: Lexicon
    weights: Weights


def train_text_model(
    docs: DataFrame,
    features: tuple[tuple[int, ...], ...] = FEATURES,
    bits: int = 15,
    stages: int = 2,
    broadcast_words: int = 2**20,
) -> TextModel:
    """Train on every `text` in one pass of stochastic gradient ascent with parameter mixing.

    Texts are split into `stages` by hash. In each stage, all tasks start from the same weights and
    train on their own partition; Spark then averages their deltas. Each feature has 2^`bits` weight
    rows. On an empty corpus, the model assigns equal probability to all suffix groups.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word long, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    histogram = (
        vocabulary.groupBy(pmod("word", lit(NUM_SUFFIX_GROUPS)), length(F.bin("count")))
        .agg(count("*"), F.sum("count"))
        .toDF("ending", "digits", "words", "tokens")
        .toArrow()
    )
    suffix_groups, bit_lengths, word_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    min_count = next(
        2**exponent
        for exponent in range(63)
        if word_counts[bit_lengths > exponent].sum() <= broadcast_words
    )
    top_words = vocabulary.where(col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    frequent = pd.Series(top_words["count"].to_numpy(), top_words["word"].to_numpy())

    lexicon = _build_lexicon(
        frequent,
        np.bincount(suffix_groups, word_counts + token_counts, NUM_SUFFIX_GROUPS) + 1.0,
    )
    weights = Weights.untrained(lexicon.masses, features, bits)
    lexicon_bc = broadcast_with_code(spark, lexicon)
    for stage in range(stages):
        stage_texts = texts.where(pmod(xxhash64("text"), lit(stages)) == stage)
        weights = _train_stage(stage_texts, lexicon_bc, weights)
    rare = vocabulary.where(col("count") < min_count)
    return TextModel(
        int(token_counts.sum()),
        int(word_counts.sum()),
        frequent,
        rare,
        lexicon,
        weights,
    )


def score_texts(
    docs: DataFrame, model: TextModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full `text` of each document.

    `n_known` is how many of its `n_tokens` were seen in training. `base_score` is the log10
    probability under the add-one unigram model, and `score` under the maximum-entropy model, where
    words sharing an output split its probability in proportion to their add-one counts.
    """
    model_bc = broadcast_with_code(
        docs.sparkSession, (model.frequent, model.lexicon, model.weights)
    )

    def score_batch(texts: pa.Array) -> tuple:
        frequent, lexicon, weights = model_bc.value
        keys, bounds = hash_tokens(texts)
        outputs = lexicon.outputs(keys)
        log_prob_per_count = weights.log10_probabilities(outputs, bounds) - np.log10(
            lexicon.masses[outputs]
        )
        rank = frequent.index.get_indexer(keys)
        frequent_idx = np.flatnonzero(rank >= 0)
        infrequent_idx = np.flatnonzero(rank < 0)
        log_counts = np.log10(frequent.to_numpy()[rank[frequent_idx]] + 1)
        return (
            np.diff(bounds),
            sum_segments(log_prob_per_count, bounds),
            sum_segments(log_counts, np.searchsorted(frequent_idx, bounds)),
            pa.ListArray.from_arrays(
                np.searchsorted(infrequent_idx, bounds), keys[infrequent_idx]
            ),
        )

    passthrough_cols = get_passthrough_columns(keep, _RESULT_COLUMNS)
    temp_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    inputs = docs.select("text", *map(named, passthrough_cols)).toDF("text", *temp_cols)
    schema = "n_tokens long, per_count double, log_counts double, others array<long>"
    scored = map_texts(inputs, score_batch, schema, temp_cols)
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_word_stats = (
        scored.select("row", explode("others").alias("word"))
        .join(shuffled(model.rare), "word")
        .groupBy("row")
        .agg(expr("count(*) AS rare"), expr("sum(log10(count + 1)) AS log_rare"))
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = float(np.log10(model.tokens + model.distinct_tokens + 1))
    result_cols = (
        col("n_tokens"),
        col("n_tokens") - size("others") + zeroifnull("rare"),
        log_counts - col("n_tokens") * log_total,
        log_counts + col("per_count"),
    )
    joined = scored.join(shuffled(rare_word_stats), "row", "left")
    return joined.select(*temp_cols, *result_cols).toDF(
        *passthrough_cols, *_RESULT_COLUMNS
    )


def _count_tokens(batches: Batches) -> Batches:
    keys = (
        hash_tokens(batch.column(0).cast(pa.string()))[0]
        for batch in split_batches(batches)
    )
    while chunk := list(islice(keys, _BATCHES_PER_COUNT)):
        keys_and_counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch(list(keys_and_counts), names=["word", "count"])


def _build_lexicon(frequent: pd.Series, group_masses: np.ndarray) -> Lexicon:
    """Move the top words from their suffix groups to dedicated outputs, and sort outputs by mass."""
    word_masses = frequent.iloc[: NUM_OUTPUTS - NUM_SUFFIX_GROUPS] + 1
    masses = np.zeros(NUM_OUTPUTS)
    masses[:NUM_SUFFIX_GROUPS] = group_masses - np.bincount(
        word_masses.index.to_numpy() % NUM_SUFFIX_GROUPS, word_masses, NUM_SUFFIX_GROUPS
    )
    masses[NUM_SUFFIX_GROUPS : NUM_SUFFIX_GROUPS + len(word_masses)] = word_masses
    order = np.argsort(-masses, kind="stable")
    return Lexicon(
        pd.Index(word_masses.index.to_numpy(copy=True)),
        np.argsort(order),
        masses[order],
    )


def _train_stage(texts: DataFrame, lexicon_bc: Broadcast, weights: Weights) -> Weights:
    """Update each weight row by the mean of the per-task deltas, weighted by usage count."""
    weights_bc = broadcast_with_code(texts.sparkSession, weights)
    column_names = ["block", "uses", "changes"]

    def train_partition(batches: Batches) -> Batches:
        initial = weights_bc.value
        local = replace(initial, table=initial.table.copy(), uses=initial.uses.copy())
        for batch in split_batches(batches):
            keys, bounds = hash_tokens(batch.column(0).cast(pa.string()))
            local.learn(lexicon_bc.value.outputs(keys), bounds)
        usage_counts = (
            np.rint(local.uses - initial.uses).astype("<u4").reshape(-1, _BLOCK_ROWS)
        )
        deltas = local.table.clip(-_MAX_WEIGHT, _MAX_WEIGHT) - initial.table
        quantized_deltas = (
            np.rint(deltas / _QUANTIZATION_STEP)
            .astype("<i2")
            .reshape(len(usage_counts), -1)
        )
        blocks = np.flatnonzero(usage_counts.any(axis=1))
        yield pa.record_batch(
            [blocks, _packed(usage_counts[blocks]), _packed(quantized_deltas[blocks])],
            column_names,
        )

    def aggregate_deltas(batches: Batches) -> Batches:
        usage_counts = defaultdict(int)
        weighted_deltas = defaultdict(int)
        for batch in batches:
            for block, counts, deltas in zip(*batch.to_pydict().values(), strict=True):
                counts = np.frombuffer(counts, "<u4").astype(np.int64)
                usage_counts[block] += counts
                weighted_deltas[block] += counts[:, None] * np.frombuffer(
                    deltas, "<i2"
                ).reshape(-1, WIDTH)
        blocks = pa.array(list(usage_counts), pa.int64())
        yield pa.record_batch(
            [blocks, _packed(usage_counts.values()), _packed(weighted_deltas.values())],
            column_names,
        )

    schema = "block long, uses binary, changes binary"
    totals = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(aggregate_deltas, schema)
    )
    table = weights.table.copy()
    usage_counts = weights.uses.copy()
    for block, counts, deltas in totals.collect():
        rows = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
        counts, deltas = np.frombuffer(counts, "i8"), np.frombuffer(
            deltas, "i8"
        ).reshape(-1, WIDTH)
        table[rows] += _QUANTIZATION_STEP * deltas / np.maximum(counts, 1)[:, None]
        # Tasks train in parallel, so their summed usage count overstates a row's convergence.
        usage_counts[rows] += np.sqrt(counts * WIDTH).clip(max=counts)
    weights_bc.unpersist()
    return replace(weights, table=table, uses=usage_counts)


def _packed(arrays: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())
