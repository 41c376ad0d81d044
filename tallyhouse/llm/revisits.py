"""Resolve a crawl's revisit records into full responses.

When a server returns "304 Not Modified", the crawler stores no body. The body is recovered from the
latest earlier full response for the same canonical URL, provided that their validators match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    last,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.warc import extract_header
from tallyhouse.operators.sizing import shuffled, apply_join_strategy
from tallyhouse.operators.spread import partition_salt
from tallyhouse.runtime import materialize

# Headers that a revisit must not update (RFC 9111, 3.2): they either describe the stored bytes or
# are specific to the revisit's connection.
FROZEN_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"utm_\w+|gclid|fbclid"

_IS_FULL_RESPONSE = (
    "coalesce(record_type = 'response' AND status = 200 AND truncated IS NULL, false)"
)
_SORT_COLUMNS = ("captured_at", "is_full", "content")
_NOT_CARRIED = -1


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Strips the `http` or `https` scheme, user info, `www.`, default port, fragment and tracking
    parameters, lowercases the host, and sorts the query parameters.
    """
    stripped = regexp_replace(trim(url), r"(?is)^https?://([^/?#]*@)?(www\.)?|#.*", "")
    host = regexp_replace(
        regexp_extract(stripped, r"^[^/?]*", 0), r"\.?(:80|:443)?$", ""
    )
    path = regexp_extract(stripped, r"^[^/?]*/?([^?]*)", 1)
    parameters = F.filter(
        split(regexp_extract(stripped, r"(?s)\?(.*)", 1), "&"),
        lambda parameter: ~parameter.rlike(rf"(?i)^(({TRACKING_PARAMETERS})=|$)"),
    )
    query = concat(lit("?"), array_join(sort_array(parameters), "&"))
    canonical = concat(lower(host), lit("/"), path, rtrim(query, lit("?")))
    return when(trim(url) != "", canonical)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in the output of `parse_archives`, with its `outcome`:

    - `validated`: the payload digest, ETag or Last-Modified confirms that the original is current.
    - `unvalidated`: the revisit and the original have no validator in common.
    - `conflict`: a validator differs, so the page changed in a capture missing from the archive.
    - `no_original`: the URL has no strictly earlier full response, or the URL or timestamp is null.

    The first two outcomes get the original's `payload` and its `headers` merged with the revisit's;
    otherwise both are null. Timestamp ties between responses are broken by content hash. Duplicate
    responses are deduplicated, duplicate revisits are preserved, and extra columns are ignored.
    `records` is scanned three times, and only the required payloads are shuffled.
    """
    content_hash = xxhash64("record_id", "url", "headers", "payload_digest", "payload")
    captures = records.filter(f"record_type = 'revisit' OR {_IS_FULL_RESPONSE}").select(
        canonicalize_url(col("url")).alias("page"),
        expr(_IS_FULL_RESPONSE).alias("is_full"),
        content_hash.alias("content"),
        *("captured_at", "record_id", "url", "payload_digest", "headers"),
    )
    matched = _with_latest_original(captures).withColumn("outcome", _classify_revisit())
    is_resolvable = col("outcome").isin("validated", "unvalidated")
    revisits = matched.select(
        "record_id",
        "url",
        col("page").alias("canonical_url"),
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(is_resolvable, _merge_headers()).alias("headers"),
        when(is_resolvable, col("original.content")).alias("content"),
        "copy",
    )
    payloads = records.filter(_IS_FULL_RESPONSE).select(
        col("captured_at").alias("original_at"),
        content_hash.alias("content"),
        "payload",
    )
    return _with_payloads(materialize(revisits, "revisits"), payloads)


def _with_latest_original(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier full response, added as `original`.

    Captures are range-partitioned by page and time, so a hot page is spread over many tasks. A
    revisit with no earlier response in its partition uses one carried forward from earlier ones.
    """
    partitioned = materialize(
        captures.withColumn("slice", partition_salt(captures.sparkSession))
        .repartitionByRange("page", *_SORT_COLUMNS, "slice")
        .withColumn("range", spark_partition_id()),
        "captures",
    )
    response = when(
        expr("is_full AND page IS NOT NULL AND captured_at IS NOT NULL"),
        struct(
            "page", "captured_at", "content", "record_id", "payload_digest", "headers"
        ),
    )
    # This global window processes only one row per range partition.
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("range")
        .agg(F.max(response).alias("last"))
        .select("range", F.max("last").over(preceding_window).alias("carried"))
    )
    flattened = apply_join_strategy(
        materialize(carryover.select("range", "carried.*"), "carried-responses")
    )
    carryover = flattened.select(
        "range", struct(*flattened.columns[1:]).alias("carried")
    )

    running_window = (
        Window.partitionBy("range", "page")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fallback_response = when(col("carried.page") == col("page"), col("carried"))
    return (
        partitioned.withColumn(
            "near", last(response, ignorenulls=True).over(running_window)
        )
        .filter("NOT is_full")
        .join(carryover, "range", "left")
        .withColumn("original", coalesce("near", fallback_response))
        .withColumn("copy", when(isnull("near"), col("range")).otherwise(_NOT_CARRIED))
    )


def _with_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join the original payloads to the revisits.

    Carried-forward payloads are replicated per range partition to limit skew, so no join key has
    more than one partition's worth of rows.
    """
    join_keys = ["original_at", "content", "copy"]
    resolvable = revisits.filter("content IS NOT NULL")
    required_keys = materialize(
        resolvable.select(*join_keys).distinct(), "needed-bodies"
    )
    replicated_payloads = payloads.join(
        apply_join_strategy(required_keys), join_keys[:2]
    ).dropDuplicates(join_keys)
    return (
        resolvable.join(shuffled(replicated_payloads), join_keys, "left")
        .unionByName(revisits.filter("content IS NULL"), allowMissingColumns=True)
        .select(*revisits.drop("content", "copy").columns, "payload")
    )


def _classify_revisit() -> Column:
    """Determine a revisit's outcome by comparing its validators with the original's.

    ETag takes precedence over Last-Modified. Weak ETags use weak comparison; strong ETags must
    match exactly.
    """
    revisit_headers = col("headers")
    original_headers = col("original.headers")
    revisit_etag = extract_header(revisit_headers, "ETag")
    original_etag = extract_header(original_headers, "ETag")
    etag_matches = revisit_etag.isin(original_etag, concat(lit("W/"), original_etag))
    validator_matches = coalesce(
        etag_matches,
        extract_header(revisit_headers, "Last-Modified")
        == extract_header(original_headers, "Last-Modified"),
    )
    digest_matches = upper("payload_digest") == upper("original.payload_digest")
    return (
        when(isnull("original"), "no_original")
        .when(~validator_matches | ~digest_matches, "conflict")
        .when(validator_matches | digest_matches, "validated")
        .otherwise("unvalidated")
    )


def _merge_headers() -> Column:
    """Return the original headers that are not overridden, followed by the revisit's allowed ones."""

    def split_lines(column: str) -> Column:
        return regexp_extract_all(coalesce(column, lit("")), lit(r"[^\r\n]+"), 0)

    def get_header_name(line: Column) -> Column:
        return lower(substring_index(line, ":", 1))

    def apply_updates(updates: Column) -> Column:
        original_lines = split_lines("original.headers")
        updated_names = transform(updates, get_header_name)
        unchanged_lines = F.filter(
            original_lines,
            lambda line: ~array_contains(updated_names, get_header_name(line)),
        )
        return array_join(concat(unchanged_lines, updates), "\r\n")

    def get_allowed_updates(frozen_names: Column) -> Column:
        return F.filter(
            split_lines("headers"),
            lambda line: ~array_contains(frozen_names, get_header_name(line)),
        )

    connection_header = lower(
        coalesce(extract_header(col("headers"), "Connection"), lit(""))
    )
    frozen_names = concat(
        lit(list(FROZEN_HEADERS)), split(connection_header, r"\s*,\s*")
    )
    return transform(
        transform(array(frozen_names), get_allowed_updates), apply_updates
    )[0]
