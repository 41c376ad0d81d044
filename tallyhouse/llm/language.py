"""Span-level language identification for mixed-language text.

A word's script restricts its candidates to the languages written in that script. Naive Bayes over
hashed character n-grams scores each candidate. Viterbi decoding then labels each word, penalising
language switches so that a loanword stays in its surrounding span while a quotation gets its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from tallyhouse.llm.scripts import SCRIPT_COUNT, ScriptRuns, script_table
from tallyhouse.llm.segments import (
    sizes_to_bounds,
    concat_ranges,
    count_remaining,
    sum_segments,
)
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Batches,
    split_batches,
    map_texts,
    broadcast_with_code,
    sanitize_text,
)
from tallyhouse.llm.viterbi import decode_labels

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# A language is a candidate for a script if more than this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the mean n-gram frequency across languages when smoothing each language's frequencies.
_SMOOTHING = 0.02
# Fixed-point scale for integer scores, in units per nat.
_LOG_PROB_SCALE = 64
_RESULT_SCHEMA = """lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string>>, surprise double"""


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by n-gram bucket and language, and a candidate mask by script and language.

    `typical` is each language's mean log probability of its own n-grams.
    """

    languages: list[str]
    weights: np.ndarray
    typical: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray

    def scores(self, runs: ScriptRuns) -> np.ndarray:
        """Return the log probability of each distinct word's n-grams under each language."""
        ngram_buckets, bounds = _hash_ngrams(runs)
        return sum_segments(
            sum(self.weights.take(buckets, axis=0) for buckets in ngram_buckets), bounds
        )

    def surprises(
        self, runs: ScriptRuns, scores: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return each text's mean excess surprisal per n-gram, using each word's best language."""
        padded_lengths = np.diff(runs.letter_bounds) + 2
        ngram_counts = sum(
            (padded_lengths - offset).clip(0) for offset in range(_MAX_NGRAM_SIZE)
        )
        excess_surprisal = (ngram_counts[:, None] * self.typical - scores).min(axis=1)
        text_totals = np.bincount(
            runs.owner, excess_surprisal[runs.spelling], num_texts
        )
        return text_totals / np.maximum(
            np.bincount(runs.owner, ngram_counts[runs.spelling], num_texts), 1
        )

    def gains(self, runs: ScriptRuns, scores: np.ndarray, penalty: int) -> np.ndarray:
        """Return each distinct word's emission score per language, relative to its best candidate.

        A single word's n-grams never outweigh the switch penalty, but a script mismatch outweighs
        the penalty for switching away and back.
        """
        is_candidate = (self.candidates | ~self.candidates.any(axis=1, keepdims=True))[
            runs.scripts
        ]
        best_scores = scores.max(
            axis=1, where=is_candidate, initial=-np.inf, keepdims=True
        )
        relative_scores = np.rint(
            (scores - best_scores) * (_LOG_PROB_SCALE / _MAX_NGRAM_SIZE)
        ).clip(-(penalty // 2), 0)
        return np.where(is_candidate, relative_scores, -2 * penalty - 1).astype(
            np.int32
        )

    def label(self, texts: pa.Array, penalty: int) -> tuple:
        """Return the `lang_pred`, `score`, `spans` and `surprise` columns for a batch of texts."""
        num_texts = len(texts)
        runs = ScriptRuns(texts, self.scripts)
        if not self.languages or not len(runs.owner):
            return (
                [UNDETERMINED] * num_texts,
                np.zeros(num_texts),
                [[]] * num_texts,
                np.zeros(num_texts),
            )
        scores = self.scores(runs)
        emissions = self.gains(runs, scores, penalty).take(runs.spelling, axis=0)
        continues_text = np.diff(runs.owner, prepend=-1) == 0
        labels = decode_labels(emissions, continues_text * np.int32(penalty))

        span_starts = np.flatnonzero(
            ~continues_text | (np.diff(labels, prepend=-1) != 0)
        )
        span_bounds = np.append(span_starts, len(labels))
        text_lang_idx = (runs.owner[span_starts], labels[span_starts])
        word_lengths = runs.ends - runs.starts
        has_known_script = self.candidates.any(axis=1)[runs.scripts][runs.spelling]
        letter_counts = np.zeros((num_texts, len(self.languages)))
        np.add.at(
            letter_counts,
            text_lang_idx,
            sum_segments(word_lengths * has_known_script, span_bounds),
        )
        top_lang = letter_counts.argmax(axis=1)

        top_lang_spans = np.flatnonzero(text_lang_idx[1] == top_lang[text_lang_idx[0]])
        logits = np.zeros_like(letter_counts)
        np.add.at(
            logits,
            text_lang_idx[0][top_lang_spans],
            np.add.reduceat(emissions, span_starts, dtype=np.int64)[top_lang_spans],
        )
        exp_logits = np.exp(
            (logits - logits.max(axis=1, keepdims=True)) / _LOG_PROB_SCALE
        )
        confidence = exp_logits[np.arange(num_texts), top_lang] / exp_logits.sum(axis=1)
        letter_share = letter_counts.max(axis=1) / np.maximum(
            np.bincount(runs.owner, word_lengths, num_texts), 1
        )

        lang_names = pa.array(self.languages)
        fields = [
            runs.starts[span_starts],
            runs.ends[span_bounds[1:] - 1],
            lang_names.take(text_lang_idx[1]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        spans = pa.ListArray.from_arrays(
            np.searchsorted(text_lang_idx[0], np.arange(num_texts + 1)), spans
        )
        return (
            lang_names.take(top_lang),
            letter_share * confidence,
            spans,
            self.surprises(runs, scores, num_texts),
        )


def train_language_model(
    examples: DataFrame, samples_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null `lang`.

    Languages with more than `samples_per_language` examples are downsampled to about that many by
    hashing `doc_id`. Model size depends only on the number of languages, which must not exceed
    `MAX_LANGUAGES`.
    """
    labelled_df = examples.filter("lang IS NOT NULL")
    lang_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    scripts = script_table()
    count_matrix = np.zeros(
        (_NUM_BUCKETS + 1 + SCRIPT_COUNT, len(lang_counts)), np.float32
    )
    if lang_counts:
        lang_id = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
        is_sampled = (
            pmod(xxhash64("doc_id"), lit(list(lang_counts.values()))[lang_id])
            < samples_per_language
        )
        counts_df = _count_features(
            labelled_df.filter(is_sampled).select(sanitize_text(), lang_id), scripts
        )
        feature_ids, lang_ids, counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        count_matrix[feature_ids, lang_ids] = counts

    ngram_counts = count_matrix[:_NUM_BUCKETS]
    script_counts = count_matrix[_NUM_BUCKETS + 1 :]
    ngram_freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    background_freqs = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(len(lang_counts), 1)
        + 0.1 / _NUM_BUCKETS
    )
    weights = np.pad(
        np.log(ngram_freqs + _SMOOTHING * background_freqs), ((0, 1), (0, 0))
    )
    candidates = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    mean_log_probs = (ngram_freqs * weights[:_NUM_BUCKETS]).sum(axis=0)
    return LanguageModel(
        list(lang_counts), weights, mean_log_probs, candidates, scripts
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each document's languages from its full `text`, using no other columns.

    `spans` holds the single-language segments as zero-based, end-exclusive code point offsets.
    `lang_pred` is the language with the most letters, with ties broken alphabetically. `score` is
    that language's fraction of the letters times the model's confidence in its spans. Letters in a
    script that no known language uses are not credited to any language.

    `score` only compares known languages, so gibberish can score highly. `surprise` measures how
    much less likely the text's n-grams are than expected, and is near 0 for a known language.
    Both `surprise` and `switch_penalty` are in nats.

    If the text is null or has no letters, or the model has no languages, the prediction is `und`
    with `score` and `surprise` set to 0.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    penalty = round(switch_penalty * _LOG_PROB_SCALE)

    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> tuple:
        lang_pred, *other_cols = broadcast_model.value.label(
            pc.if_else(has_letter, texts, ""), penalty
        )
        return pc.if_else(has_letter, pa.array(lang_pred), UNDETERMINED), *other_cols

    # A batch's score matrix needs memory proportional to word count times language count.
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 4)
    return map_texts(
        docs,
        predict_batch,
        _RESULT_SCHEMA,
        keep,
        [sanitize_text().rlike(r"\p{L}")],
        batch_bytes,
    )


def _hash_ngrams(runs: ScriptRuns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash buckets by n-gram size and position in the distinct words, plus word bounds.

    Words are padded with a space on both sides. An n-gram that would run past the end of its word
    gets the sentinel bucket `_NUM_BUCKETS`.
    """
    word_lengths = np.diff(runs.letter_bounds)
    bounds = sizes_to_bounds(word_lengths + 2)
    padded_letters = np.full(bounds[-1] + _MAX_NGRAM_SIZE, 0x20, np.uint32)
    padded_letters[concat_ranges(bounds[:-1] + 1, word_lengths)] = runs.letters
    remaining = count_remaining(bounds)
    hashes = np.zeros(bounds[-1], np.uint32)
    ngram_buckets = []
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded_letters[offset : offset + len(remaining)]
        ) * 0x9E3779B1
        ngram_buckets.append(
            np.where(remaining > offset, hashes >> (32 - _BUCKET_BITS), _NUM_BUCKETS)
        )
    return ngram_buckets, bounds


def _count_features(examples: DataFrame, scripts: np.ndarray) -> DataFrame:
    """Count features per language in (text, language ID) rows: n-gram buckets, then scripts."""
    broadcast_scripts = broadcast_with_code(examples.sparkSession, scripts)

    def iter_batch_counts(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches):
            runs = ScriptRuns(
                batch.column(0).cast(pa.string()), broadcast_scripts.value
            )
            word_counts = np.bincount(runs.spelling)
            ngram_buckets, bounds = _hash_ngrams(runs)
            weights = np.repeat(word_counts, np.diff(bounds))
            ngram_counts = sum(
                np.bincount(buckets, weights, _NUM_BUCKETS + 1)
                for buckets in ngram_buckets
            )
            yield np.concatenate(
                [ngram_counts, np.bincount(runs.scripts, word_counts, SCRIPT_COUNT)]
            )

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            lang_ids = batch.column(1).to_numpy()
            for lang_id in np.unique(lang_ids):
                counts = sum(
                    iter_batch_counts([batch.filter(lang_ids == lang_id)])
                ).astype(np.int64)
                feature_ids = np.flatnonzero(counts)
                columns = [
                    feature_ids,
                    np.full(len(feature_ids), lang_id, np.int64),
                    counts[feature_ids],
                ]
                yield pa.record_batch(columns, names=["feature", "language", "count"])

    partial_counts = examples.toDF("text", "language").mapInArrow(
        count_partition, "feature long, language long, count long"
    )
    return partial_counts.groupBy("feature", "language").sum("count")
