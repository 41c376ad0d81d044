"""Quoting checks that determine how CSV files can be read. Both split large files across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col

from tallyhouse.sources.upload import FIELD_PATTERN


def detect_multiline_files(lines_df: DataFrame) -> dict[str, bool]:
    """Map each source file to whether any of its lines has unclosed or malformed quoting.

    Only such files can contain multiline fields.
    """
    line = col("value")
    is_incomplete = line.contains('"') & ~line.rlike(
        rf"\A(?:(?:{FIELD_PATTERN}),)*+(?:{FIELD_PATTERN})\z"
    )
    return dict(
        lines_df.groupBy("_metadata.file_path").agg(bool_or(is_incomplete)).collect()
    )


def find_files_with_unclosed_quotes(lines_df: DataFrame) -> list[str]:
    """Return the source files whose last quoted field is never closed.

    Spark's CSV reader silently treats everything after such a quote as one value. Ignoring escaped
    (doubled) quotes, a quote not preceded by a delimiter leaves the parser outside a quoted field,
    and one preceded but not followed by a delimiter opens a field. A quote between two delimiters
    can open or close a field, so the final state is the parity of the count since the last
    unambiguous quote.
    """
    context_expr = r"""regexp_extract_all(',' || replace(value, '""') || ',', '(?s)(?=(.".))', 1)"""
    indexed_df = lines_df.selectExpr(
        "*", "_metadata AS file", "monotonically_increasing_id() AS line"
    )
    quotes_df = indexed_df.selectExpr(
        "*", f"posexplode({context_expr}) AS (number, around)"
    ).selectExpr(
        "file.file_path AS path",
        "struct(file.file_block_start, line, number) AS place",
        "startswith(around, ',') AS may_open",
        """around <> ',",' AS certain""",
    )
    # Safe to broadcast: one row per file, like Spark's own file listing.
    last_unambiguous_df = (
        quotes_df.filter("certain").groupBy("path").agg(F.max("place").alias("since"))
    )
    trailing_quotes_df = quotes_df.join(
        broadcast(last_unambiguous_df), "path", "left"
    ).filter("may_open AND (since IS NULL OR place >= since)")
    return sorted(
        row.path
        for row in trailing_quotes_df.groupBy("path").count().collect()
        if row[1] % 2
    )
