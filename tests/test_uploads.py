"""Test upload processing and the read-only jobs that inspect files or a warehouse."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tallyhouse import schemas
from tallyhouse.jobs import queries as jobs
from tallyhouse.jobs.exports import EXPORTS
from tallyhouse.quality.landing import validate_landing
from tallyhouse.quality.profiles import profile_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_raw_df,
    settings,
    write_data_dir,
)


def get_expected_gold_summary(data_dir):
    """Return the expected summary of a gold layer newly published from a data directory."""

    def count_nulls(name):
        rows = run_reference_query(
            name if name.startswith("report") else f"gold_{name}", data_dir
        )[1]
        return sum(row.count(None) for row in rows)

    return [
        (*row, count_nulls(row[0]))
        for row in run_reference_query("gold_summary", data_dir)[1]
    ]


def write_expected_upload_states(odd_dir, output_dir):
    """Yield a data directory with the expected raw tables after each of the four upload steps."""
    tables = generate_edge_case_tables()
    erp_tables = [table for table in schemas.BRONZE if table.startswith("erp")]
    steps = [[], ["crm_cust_info", "crm_prd_info"], ["crm_sales_details"], erp_tables]
    for step_number, changed_tables in enumerate(steps, start=1):
        for table in changed_tables:
            retained_rows = [] if table in erp_tables else tables[table]
            tables = tables | {
                table: retained_rows
                + run_reference_query(f"bronze_{table}", odd_dir)[1]
            }
        yield write_data_dir(output_dir / str(step_number), tables)


def test_validation_reports_first_error_per_file(spark, tmp_path):
    # These lines are intentionally malformed.
    file_contents = {
        "cust_az12.csv": f"header\nK1,,F\n{'x' * 51},soon,F\n\n",
        "loc_a101_00001.csv": f'header\nK1,{"x" * 51}\nK2,"DE\nK3,US\n',
        "loc_a101_00002.csv": "header\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    expected = [
        ("cust_az12", "cust_az12.csv", 3, 2, 0, 3, "bad_value", "bdate", "22018"),
        ("loc_a101", "loc_a101_00001.csv", 3, 2, 1, 2, "too_long", "cntry", "22001"),
        ("loc_a101", "loc_a101_00002.csv", 0, 0, 0, None, None, None, None),
    ]
    assert_rows_equal(
        validate_landing(spark, str(tmp_path)).drop("error_message"), expected
    )


def test_exports_are_complete_and_sorted_across_files(spark, odd_dir):
    expected = []
    for name, export in EXPORTS.items():
        columns, rows = run_reference_query(name, odd_dir)
        rows = [dict(zip(dict(columns), row, strict=True)) for row in rows]
        for sort_key in reversed(export.order):
            column = sort_key.lstrip("-")
            rows.sort(
                key=lambda row: (row[column] is None, row[column]),
                reverse=sort_key != column,
            )
        for row_number, row in enumerate(rows, start=1):
            key = row.get("customer_key", row.get("product_key"))
            label = row.get(
                "customer_name", row.get("product_name", str(row.get("order_month")))
            )
            sales = row.get("total_sales", row.get("current_sales"))
            expected.append(
                (name, row_number, key, label, row.get("order_year"), sales)
            )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(jobs.export_sorted_results(spark, odd_dir), expected)


def test_profiles_match_statistics_computed_in_python(spark, odd_dir):
    def format_value(value):
        return str(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )

    expected = []
    for layer, tables in schemas.LAYERS.items():
        for name in (name for name in tables if not name.startswith("report")):
            is_raw = layer == "bronze"
            rows = (
                generate_edge_case_tables()[name]
                if is_raw
                else run_reference_query(f"{layer}_{name}", odd_dir)[1]
            )
            for column, values in zip(tables[name].names, zip(*rows)):
                counts = Counter(value for value in values if value is not None)
                most_frequent = max(sorted(counts), key=counts.get)
                count_stats = (len(rows), values.count(None), len(counts))
                value_stats = map(
                    format_value, (min(counts), max(counts), most_frequent)
                )
                expected.append(
                    (
                        layer,
                        name,
                        column,
                        *count_stats,
                        *value_stats,
                        counts[most_frequent],
                    )
                )
    assert_rows_equal(jobs.profile_warehouse(spark, odd_dir), expected)


def test_profiles_empty_table(spark):
    profile_df = profile_tables(
        spark, {("bronze", "locations"): create_raw_df(spark, "erp_loc_a101")}
    )
    empty_stats = (0, 0, 0, None, None, None, 0)
    assert_rows_equal(
        profile_df,
        [("bronze", "locations", name, *empty_stats) for name in ("cid", "cntry")],
    )
