"""Tests for reading CSV extracts and validating uploaded lines. All malformed data is synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime

import pytest

from tallyhouse.sources import landing, upload
from tests.support import assert_rows_equal, create_raw_df, settings, make_upload_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    'a"b',
    "a,b",
    "\\",
    '\\"',
    "a\\,",
    "#a",
    "\ta",
]
EDGE_CASE_TEXTS += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "a\u2028b"]
EDGE_CASE_TEXTS += ["null", "\\N", "\ufeffa", "\0a\0", "é😀", "x" * 5000]


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        (
            "erp_loc_a101",
            [(cid, country) for cid in EDGE_CASE_TEXTS for country in EDGE_CASE_TEXTS],
        ),
        (
            "erp_cust_az12",
            [("a", day, None) for day in (date.min, date(1582, 10, 10), date.max)],
        ),
        (
            "crm_prd_info",
            [(-(2**63), "", None, 0, "M", datetime(2023, 3, 26, 2, 30, 0, 1), None)],
        ),
        ("crm_cust_info", [(None,) * 7] * 2),
        ("erp_px_cat_g1v2", []),
    ],
    ids=["texts", "dates", "numbers and times", "nulls", "no rows"],
)
def test_extract_round_trips(spark, tmp_path, table, rows):
    landing.write_extract(
        create_raw_df(spark, table, *rows), str(tmp_path / table.partition("_")[2])
    )
    assert_rows_equal(landing.read_extract(spark, str(tmp_path), table), rows)


def test_reads_all_extract_files_by_column_position(spark, tmp_path, caplog):
    (tmp_path / "LOC_A101.csv").write_bytes(
        '\ufeffID,LAND\r\nK1,DE\r\n"K2",""\r\n'.encode()
    )
    (tmp_path / "loc_a101_00002.csv.gz").write_bytes(gzip.compress(b"cntry,cid\nK3,\n"))
    (tmp_path / "loc_a101_00003.csv.part").write_text("still,being\nuploaded,now\n")
    (tmp_path / "loc_a101_backup.csv").write_text("cid,cntry\nK1,DE\n")
    df = landing.read_extract(spark, str(tmp_path), "erp_loc_a101")
    assert_rows_equal(df, [("K1", "DE"), ("K2", ""), ("K3", None)])
    assert (
        "loc_a101_backup.csv" in caplog.text
        and "loc_a101_00003.csv.part" in caplog.text
    )


def test_unsupported_compression_raises(spark, tmp_path):
    (tmp_path / "loc_a101_00002.csv.zst").write_bytes(b"")
    with pytest.raises(ValueError, match="must be plain"):
        landing.read_extract(spark, str(tmp_path), "erp_loc_a101")


@pytest.mark.parametrize(
    "first", ['K1,"DE', 'K1,"', '"a,",7" wide\nK1,"""DE""', '"a\n",",DE']
)
def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path, first):
    (tmp_path / "loc_a101.csv").write_text(f"cid,cntry\n{first}\n" + 'K2,""\n' * 999)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(
            upload.DataValidationError,
            match="loc_a101.csv: a quoted field is not closed",
        ):
            landing.read_extract(spark, str(tmp_path), "erp_loc_a101")


def test_unclosed_quote_followed_by_quoted_field_raises(spark, tmp_path):
    (tmp_path / "loc_a101.csv").write_text('cid,cntry\nK1,"DE\nK2,US\nK3,"FR"\n')
    with pytest.raises(Exception, match="Unescaped quote"):
        landing.read_extract(spark, str(tmp_path), "erp_loc_a101").collect()


def test_large_file_is_split_into_partitions_alongside_multiline_file(spark, tmp_path):
    extract_dir = tmp_path / "100% new" / "loc_a101"
    extract_dir.mkdir(parents=True)
    (extract_dir / "large [1].csv").write_text("cid,cntry\n" + 'K1,"a,b"\n' * 1000)
    (extract_dir / "small.csv").write_text('cid,cntry\nK2,"a\nb"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = landing.read_extract(spark, str(extract_dir.parent), "erp_loc_a101")
        assert df.selectExpr("spark_partition_id()").distinct().count() >= 9
        assert_rows_equal(df, [("K1", "a,b")] * 1000 + [("K2", "a\nb")])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    extracts = {
        "loc_a101": [f"K{n},DE" * (n % 4) for n in range(1, 400)],
        "cust_az12": ["a", "b"],
    }
    expected = []
    for extract, lines in extracts.items():
        (tmp_path / f"{extract}.csv").write_text("\n".join(lines))
        expected += [
            (f"{extract}.csv", n, extract, line) for n, line in enumerate(lines, 1)
        ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(landing.stage_lines(spark, str(tmp_path)), expected)


def test_same_file_name_in_different_extracts_does_not_collide(spark, tmp_path):
    extract_by_path = {
        "loc_a101/part.csv": "loc_a101",
        "prd_info.csv/part.csv": "prd_info",
    }
    for path in extract_by_path:
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_text("header")
    expected = [
        (path, 1, extract, "header") for path, extract in extract_by_path.items()
    ]
    assert_rows_equal(landing.stage_lines(spark, str(tmp_path)), expected)


def test_invalid_line_gets_first_matching_rejection_reason(spark):
    reason_by_line = {
        '"K1,2000-01-01,F': "quoting",
        '"K1"x,2000-01-01': "quoting",
        'K1,2000-01-01,"F" ': "quoting",
        "": "field_count",
        "K1,bad,F,": "field_count",
        "cid,bdate,gen": "bad_value",
        'K1,"",F': "bad_value",
        "K1, 2000-01-01,F": "bad_value",
        "K1,2000-1-1,F": "bad_value",
        "K1,２０００-01-01,F": "bad_value",
        f"{'x' * 51},2023-02-29,F": "bad_value",
        f"{'😀' * 51},,": "too_long",
    }
    lines_df = create_raw_df(
        spark, "stage_csv_lines", *make_upload_rows("cust_az12", *reason_by_line)
    )
    rejected_df = upload.find_invalid_lines(lines_df, "erp_cust_az12").select(
        "line_text", "reason"
    )
    assert_rows_equal(rejected_df, reason_by_line.items())
    assert upload.parse_valid_rows(lines_df, "erp_cust_az12").isEmpty()


def test_valid_line_is_cast_but_not_cleaned(spark):
    noon = datetime(2024, 2, 29, 12)
    quotes = '""' * 50
    row_by_line = {
        ",,,,,,": (None,) * 7,
        '"-007", K ,7" Pan\\,0,"",2024-02-29 12:00:00,': (
            -7,
            " K ",
            '7" Pan\\',
            0,
            "",
            noon,
            None,
        ),
        f'{2**63 - 1},"a,""b""",,,,,': (2**63 - 1, 'a,"b"', *[None] * 5),
        f',"{quotes}",{"😀" * 50},,,,': (None, '"' * 50, "😀" * 50, *[None] * 4),
        ',,,,,,"2024-02-29"': (*[None] * 6, datetime(2024, 2, 29)),
    }
    invalid_lines = [
        f"{2**63},,,,,,",
        "+1,,,,,,",
        "1.0,,,,,,",
        ",,,,,2024-02-29T12:00:00,",
    ]
    invalid_lines += [",,,,,2024-02-29 24:00:00,", ",,,,,2024-02-29 12:00:60,"]
    lines_df = create_raw_df(
        spark,
        "stage_csv_lines",
        *make_upload_rows("prd_info", *row_by_line, *invalid_lines),
    )
    assert_rows_equal(
        upload.parse_valid_rows(lines_df, "crm_prd_info"), row_by_line.values()
    )


def test_very_long_field_is_validated_in_full(spark):
    lines = ['K,"' + 'a""' * 200_000 + suffix for suffix in ('"', "")]
    lines_df = create_raw_df(
        spark, "stage_csv_lines", *make_upload_rows("loc_a101", *lines)
    )
    rejected_df = upload.find_invalid_lines(lines_df, "erp_loc_a101").select(
        "line_no", "reason"
    )
    assert_rows_equal(rejected_df, [(2, "too_long"), (3, "quoting")])
