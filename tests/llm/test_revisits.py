"""Tests for WARC parsing and revisit resolution, using valid and corrupt synthetic records."""

from __future__ import annotations

import gzip
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.revisits import canonicalize_url, resolve_revisits
from tallyhouse.llm.warc import parse_archives, read_archives
from tests.llm.corpus import with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, create_df, settings

RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, captured_at timestamp, status int,"
    " headers string, payload binary, payload_digest string, truncated string"
)
START = datetime(2026, 1, 1, tzinfo=timezone.utc)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_response(
    record_id, url, hour, headers="", status=200, digest=None, truncated=None
):
    captured_at = None if hour is None else START + timedelta(hours=hour)
    return (
        record_id,
        "response",
        url,
        captured_at,
        status,
        headers,
        f"body {record_id}".encode(),
        digest,
        truncated,
    )


def make_revisit(record_id, url, hour, headers="", digest=None):
    captured_at = None if hour is None else START + timedelta(hours=hour)
    return record_id, "revisit", url, captured_at, 304, headers, b"", digest, None


def resolve_records(spark, records):
    return resolve_revisits(
        with_conflicting_columns(create_df(spark, RECORDS_SCHEMA, records))
    )


def make_warc_record(record_type, day, block):
    header_start = f"WARC/1.1\r\nwarc-type: {record_type}\r\nWARC-Date: 2026-01-0{day}T00:00:00Z\r\n"
    header_end = (
        f"WARC-Target-URI: <http://a.example/>\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return (header_start + header_end).encode() + block + b"\r\n\r\n"


def test_payload_round_trips_through_warc_files(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 50_000
    response = make_warc_record(
        "response", 1, b'HTTP/1.1 200 OK\r\nETag: "a"\r\nX: 1,\r\n 2\r\n\r\n' + body
    )
    revisit = make_warc_record(
        "revisit", 2, b'HTTP/1.1 304 Not Modified\r\netag: "a"\r\n\r\n'
    )
    (tmp_path / "one.warc").write_bytes(response)
    members = map(gzip.compress, [make_warc_record("warcinfo", 2, b"about"), revisit])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(members))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = ("validated", 'X: 1, 2\r\netag: "a"', body)
    assert_rows_equal(resolved_df.select("outcome", "headers", "payload"), [expected])


def test_corrupt_archive_yields_valid_records_then_error(spark):
    valid_record = make_warc_record("resource", 1, b"text")
    corrupt_archives = [
        valid_record + valid_record[:-7],
        valid_record + b"junk",
        gzip.compress(valid_record)[:20],
        b"WARC/1.1\n",
    ]
    archives = [None, b"", *corrupt_archives]
    records_df = parse_archives(create_df(spark, "content binary", zip(archives)))
    actual_df = records_df.selectExpr("record_type", "error IS NULL")
    assert_rows_equal(actual_df, [("resource", True)] * 2 + [(None, False)] * 4)


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://me@WWW.A.example:443/P?b=2&utm_source=x&a=1#top": "a.example/P?a=1&b=2",
        "http://a.example": "a.example/",
        "http://a.example.:80/?gclid=1&": "a.example/",
        "http://a.example:8080?q": "a.example:8080/?q",
        " ": None,
        None: None,
    }
    urls_df = create_df(spark, "url string", zip(cases))
    assert_rows_equal(
        urls_df.select("url", canonicalize_url(col("url"))), cases.items()
    )


def test_validators_determine_outcome_and_only_allowed_headers_are_merged(spark):
    stored_headers = (
        'ETag: "1"\r\nLast-Modified: Monday\r\nContent-Length: 6\r\nAge: 1\r\nAge: 2'
    )
    revisit_headers = (
        "AGE: 9\r\nContent-Length: 0\r\nConnection: close, X-Hop\r\nX-Hop: 1\r\nVary: *"
    )
    expected_outcomes = {
        make_revisit(
            "strong", "a", 2, 'ETag: "1"\r\nLast-Modified: Friday'
        ): "validated",
        make_revisit("weak", "a", 2, 'ETag: W/"1"'): "validated",
        make_revisit("dated", "a", 2, "Last-Modified: Monday"): "validated",
        make_revisit("digest", "a", 2, None, digest="SHA1:A"): "validated",
        make_revisit("merged", "a", 9, revisit_headers): "unvalidated",
        make_revisit(
            "other tag", "a", 2, 'ETag: "2"\r\nLast-Modified: Monday'
        ): "conflict",
        make_revisit("other digest", "a", 2, 'ETag: "1"', digest="sha1:b"): "conflict",
        make_revisit("same instant", "a", 1): "no_original",
        make_revisit("no time", "a", None): "no_original",
        make_revisit(None, None, 2): "no_original",
    }
    other_records = [
        make_response("full", "a", 1, stored_headers, digest="sha1:a"),
        make_response("error", "a", 3, status=500),
        make_response("cut", "a", 4, truncated="length"),
        make_response("no url", None, 0),
        make_response("no time", "a", None),
        (None,) * 9,
    ]
    resolved_by_id = {
        row.record_id: row
        for row in resolve_records(
            spark, [*expected_outcomes, *other_records]
        ).collect()
    }
    assert {record_id: row.outcome for record_id, row in resolved_by_id.items()} == {
        record[0]: outcome for record, outcome in expected_outcomes.items()
    }
    assert resolved_by_id["merged"].headers == stored_headers.replace(
        "Age: 1\r\nAge: 2", "AGE: 9\r\nVary: *"
    )
    assert resolved_by_id["merged"].payload == b"body full"
    assert (
        resolved_by_id["other tag"].payload is None
        and resolved_by_id["other tag"].original_id == "full"
    )


@pytest.mark.parametrize(
    "limits", [NO_COALESCE_CONF, NO_COALESCE_CONF | NO_BROADCAST_CONF]
)
def test_as_of_join_matches_brute_force_when_url_spans_partitions(spark, limits):
    rng = Random(2)
    urls = ["hot"] * 6 + ["cold", "cool", "warm"]
    responses = {(rng.choice(urls), rng.randrange(500)) for _ in range(12)}
    hours = [rng.choice([250, rng.randrange(500)]) for _ in range(600)]
    revisits = [(rng.choice(urls), hour) for hour in hours]
    records = [make_response(f"{url} {hour}", url, hour) for url, hour in responses] * 2
    records += [
        make_revisit(f"{url} {hour}", f"http://{url}/#x", hour)
        for url, hour in revisits
    ]

    def make_expected_row(url, hour):
        earlier_hours = [
            h for response_url, h in responses if response_url == url and h < hour
        ]
        return f"{url} {hour}", (
            f"body {url} {max(earlier_hours)}".encode() if earlier_hours else None
        )

    with settings(spark, limits):
        resolved_df = resolve_records(spark, records).select("record_id", "payload")
        assert_rows_equal(
            resolved_df, [make_expected_row(*revisit) for revisit in revisits]
        )


def test_handles_empty_input(spark):
    assert resolve_records(spark, []).isEmpty()
