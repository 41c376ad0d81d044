"""Dry-run validation of the files in a landing folder, without accessing the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tallyhouse import schemas
from tallyhouse.runtime import union_all
from tallyhouse.sources.landing import stage_lines
from tallyhouse.sources.upload import REJECTION_REASONS, find_invalid_lines


def validate_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the data lines and invalid lines in each file, and report its first error.

    As in an upload, each line is validated independently, including text length limits.
    """
    lines_df = stage_lines(spark, landing_dir)
    file_columns = ("extract_name", "file_name")
    invalid_dfs = (
        find_invalid_lines(lines_df, table, with_column=True)
        for table in schemas.BRONZE
    )
    first_error_sql = "min(struct(line_no, reason, faulty_column)) FILTER (WHERE reason IS NOT NULL) AS first"
    file_summary_df = (
        union_all(
            [lines_df.selectExpr(*file_columns, "line_no > 1 AS is_data"), *invalid_dfs]
        )
        .groupBy(*file_columns)
        .agg(
            expr("count_if(is_data) AS data_lines"),
            expr("count(reason) AS bad_lines"),
            expr("count_if(reason = 'too_long') AS too_long_lines"),
            expr(first_error_sql),
        )
    )
    return file_summary_df.select(
        *file_summary_df.columns[:-1],
        col("first.line_no").alias("error_line"),
        col("first.reason").alias("error_code"),
        col("first.faulty_column").alias("error_column"),
        _rejection_detail("state").alias("error_state"),
        _rejection_detail("message").alias("error_message"),
    )


def _rejection_detail(attribute: str) -> Column:
    reason = col("first.reason")
    return coalesce(
        *(
            when(reason == code, getattr(REJECTION_REASONS[code], attribute))
            for code in REJECTION_REASONS
        )
    )
