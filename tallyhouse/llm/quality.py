"""Rule-based quality filtering for documents and their hosts.

If most of a host's documents fail the rules, the rest are likely to be low quality too. Each host's
failure rate is shrunk towards a beta prior fitted to all hosts, so a small host is not rejected
over a few bad documents. Only native Spark expressions are used, and words are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    avg,
    col,
    concat,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from tallyhouse.llm.tasks import get_passthrough_columns, named, sanitize_text
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = (*BASE_MEASURES, "n_bare_words")
# Each rule is a SQL predicate over the measures that is true when a document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "100 * n_symbols > 25 * word_chars",
    # Menus and tag lists contain many separators. The threshold follows Rae et al. (2021).
    "not_prose": "100 * n_bare_words > 20 * n_words",
}

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_BARE_WORD_PATTERN = (
    r"[\x20\x09-\x0D][^\x20\x09-\x0D\p{L}\p{N}]++" + f"(?!{_WORD_CHAR_PATTERN})"
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5
_VERDICT_COLUMNS = ("broken_rules", "host_failure_rate", "host_rejected", "kept")


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute the `MEASURES`, `broken_rules` and host evaluation for each document's full `text`.

    A document is `kept` if it passes every rule and `evaluate_hosts` does not reject its host. Null
    text is treated as empty. Documents with a null host are evaluated on the rules alone. Duplicate
    rows count towards host statistics. The text is not materialized unless it is listed in `keep`.
    """
    passthrough_cols = get_passthrough_columns(keep, (*MEASURES, *_VERDICT_COLUMNS))
    temp_cols = [f"kept_{i}" for i in range(len(passthrough_cols))]
    measures = docs.select(
        named(host).cast("string"),
        *map(named, passthrough_cols),
        inline(array(compute_measures(sanitize_text()))),
    ).toDF("host", *temp_cols, *MEASURES)
    broken_rules = array_compact(
        array(*(when(expr(sql), name) for name, sql in rules.items()))
    )
    rule_results = materialize(
        measures.withColumn("broken_rules", broken_rules), "measures"
    )

    host_results = evaluate_hosts(
        rule_results, list(rules), max_failure_rate
    ).selectExpr(
        "host", "failure_rate AS host_failure_rate", "rejected AS host_rejected"
    )
    return (
        lookup(rule_results, "host", host_results)
        .fillna(False, "host_rejected")
        .withColumn("kept", expr("size(broken_rules) = 0 AND NOT host_rejected"))
        .select(*temp_cols, *MEASURES, *_VERDICT_COLUMNS)
        .toDF(*passthrough_cols, *MEASURES, *_VERDICT_COLUMNS)
    )


def evaluate_hosts(
    rule_results: DataFrame, rules: Sequence[str], max_failure_rate: float
) -> DataFrame:
    """Count `documents` and `failures` (total and by rule) per `host`, and flag hosts to reject.

    `failure_rate` is the posterior mean. A host is `rejected` if that rate is more than two
    standard deviations above `max_failure_rate`.
    """
    failures_by_rule = (
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules
    )
    host_stats = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(size(broken_rules) > 0) AS failures"),
            struct(*failures_by_rule).alias("failures_by_rule"),
        ),
        "hosts",
    )
    prior_mean, prior_weight = fit_beta_prior(host_stats)
    posterior_weight = col("documents") + prior_weight
    rate = (col("failures") + prior_mean * prior_weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    result_cols = {
        "failure_rate": rate,
        "rejected": rate - 2 * stddev > max_failure_rate,
    }
    return host_stats.withColumns(result_cols)


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a large one cannot dominate. Sampling variance from small
    hosts is subtracted from the failure rate variance; the less remains, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    moments = host_stats.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = moments.fillna(0).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    weight = (
        mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1
        if excess_variance > 0
        else max_weight
    )
    return mean, min(max(weight, min_weight), max_weight)


def compute_measures(text: Column) -> Column:
    """Return the `MEASURES` of a text as a struct, splitting words on ASCII whitespace.

    The fields count words, code points in words, symbols, non-blank lines that duplicate an earlier
    line, words covered by a repeated 5-gram, and bare words (those that contain neither a letter
    nor a number).
    """

    def build_measures(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(lines, _count_duplicates),
            _count_repeated_words(words),
            regexp_count(concat(lit(" "), text), lit(_BARE_WORD_PATTERN)),
        )
        return struct(
            *(v.cast("long").alias(name) for name, v in zip(MEASURES, values))
        )

    return _let(
        regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0), build_measures
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Only the few texts that have duplicates are sorted.
    """

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(_REPEAT_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    def count_from_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            neighbors = (
                get(sorted_entries, idx + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbors)

        return _let(
            sort_array(F.filter(sorted_entries, is_duplicate)["start"]),
            count_covered_words,
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        return when(
            _count_duplicates(ngrams) > 0, _let(sort_array(entries), count_from_sorted)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - _REPEAT_NGRAM_SIZE + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, _REPEAT_NGRAM_SIZE), " ")
    )
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, _let(ngrams, count_from_ngrams)
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, making Spark evaluate `value` once instead of once per element."""
    return transform(array(value), func)[0]
