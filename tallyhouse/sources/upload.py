"""Line-by-line validation of a staged CSV upload.

Spark's CSV reader silently repairs bad quoting, skips blank lines and cannot report why a record is
invalid. Quarantining needs all three handled, so lines are split and cast with column expressions.
These require no shuffle and also work on streaming DataFrames.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse import schemas
from tallyhouse.functions.planning import with_pushdown_barrier

# A quoted field, or one that does not start with a quote. Possessive quantifiers keep matching linear.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each type; a cast alone would also accept " 7", "+7" or "2025-1-1".
_TYPE_PATTERNS = {
    schemas.INTEGER: r"-?[0-9]++",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP: rf"{_DATE_PATTERN}(?: [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?",
}
# Formats guaranteed to be valid for their type: no overflow, and no day of month above 28.
_FAST_PATH_DATE_PATTERN = r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
_FAST_PATH_TYPE_PATTERNS = {
    schemas.INTEGER: r"-?[0-9]{1,18}+",
    schemas.DATE: _FAST_PATH_DATE_PATTERN,
    schemas.TIMESTAMP: rf"{_FAST_PATH_DATE_PATTERN}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    schemas.TEXT: rf'[^",]{{0,{schemas.MAX_TEXT_LENGTH}}}+',
}
_SOURCE_LOCATION_COLUMNS = ("file_name", "line_no")


class RejectionReason(NamedTuple):
    """The SQLSTATE code and error message for a rejection reason."""

    state: str
    message: str


REJECTION_REASONS = {
    "quoting": RejectionReason(
        "22025", "a quoted field is not closed, or text follows its closing quote"
    ),
    "field_count": RejectionReason(
        "22000", "the number of fields is not that of the table's columns"
    ),
    "bad_value": RejectionReason("22018", "a value is not of its column's type"),
    "too_long": RejectionReason(
        "22001", f"a text is longer than {schemas.MAX_TEXT_LENGTH} characters"
    ),
}


class DataValidationError(ValueError):
    """Raised when a strict load fails, with the source location and one of `REJECTION_REASONS`."""

    def __init__(self, location: str, reason: str):
        super().__init__(f"{location}: {REJECTION_REASONS[reason].message}")
        self.reason = reason


def validate_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse an extract's data lines into the table's typed columns and add a rejection `reason`.

    The reason is null for valid lines. Otherwise it is the first failed check among `quoting`,
    `field_count`, `bad_value` and `too_long`. For the last two, `faulty_column` names the leftmost
    column that failed the check.
    """
    schema = schemas.BRONZE[table]
    split_df = _filter_data_lines(lines_df, table).withColumn(
        "_fields", _split_fields(col("line_text"))
    )
    unquoted_df = split_df.withColumns(
        {
            f"_{name}": _unquote_field(position)
            for position, name in enumerate(schema.names)
        }
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _cast_field(field) for field in schema}
    )
    validated_df = typed_df.withColumn(
        "reason", with_pushdown_barrier(_rejection_reason(schema))
    )
    return validated_df.select(
        *schemas.UPLOAD_LINES.names,
        *schema.names,
        "reason",
        _first_invalid_column(schema),
    )


def parse_valid_rows(
    lines_df: DataFrame, table: str, with_place: bool = False
) -> DataFrame:
    """Parse valid lines into bronze rows; `with_place` adds the file name and line number."""
    columns = [
        *(_SOURCE_LOCATION_COLUMNS if with_place else ()),
        *schemas.BRONZE[table].names,
    ]
    return validate_lines(lines_df, table).filter("reason IS NULL").selectExpr(*columns)


def find_invalid_lines(
    lines_df: DataFrame, table: str, with_column: bool = False
) -> DataFrame:
    """Return an extract's raw invalid lines with their reason; `with_column` adds `faulty_column`.

    A fast-path regex filters out clearly valid lines, so only the few remaining are fully parsed.
    """
    value_patterns = (
        _FAST_PATH_TYPE_PATTERNS[field.dataType] for field in schemas.BRONZE[table]
    )
    fast_path_pattern = ",".join(
        f'(?:"{pattern}"|{pattern}|)' for pattern in value_patterns
    )
    candidates_df = _filter_data_lines(lines_df, table).filter(
        ~col("line_text").rlike(rf"\A{fast_path_pattern}\z")
    )
    rejected_df = validate_lines(candidates_df, table).filter("reason IS NOT NULL")
    error_columns = ("reason", "faulty_column") if with_column else ("reason",)
    return rejected_df.selectExpr(*schemas.UPLOAD_LINES.names, *error_columns)


def _filter_data_lines(lines_df: DataFrame, table: str) -> DataFrame:
    return lines_df.filter(
        f"extract_name = '{schemas.get_extract_name(table)}' AND line_no <> 1"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes and stopping at the first badly quoted field."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def _unquote_field(position: int) -> Column:
    field = f"get(_fields, {position})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""
    )


def _cast_field(field: StructField) -> Column:
    text = col(f"_{field.name}")
    if field.dataType == schemas.TEXT:
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[field.dataType]}\z"),
        text.try_cast(field.dataType),
    )


def _invalid_value_conditions(schema: StructType) -> dict[str, dict[str, str]]:
    """Return the SQL conditions for `bad_value` and `too_long`, keyed by reason and column."""
    text_columns = [field.name for field in schema if field.dataType == schemas.TEXT]
    non_text_columns = [name for name in schema.names if name not in text_columns]
    return {
        "bad_value": {
            name: f"_{name} IS NOT NULL AND {name} IS NULL" for name in non_text_columns
        },
        "too_long": {
            name: f"char_length({name}) > {schemas.MAX_TEXT_LENGTH}"
            for name in text_columns
        },
    }


def _first_invalid_column(schema: StructType) -> Column:
    when_clauses = (
        f"WHEN reason = '{reason}' AND {condition} THEN '{name}'"
        for reason, conditions in _invalid_value_conditions(schema).items()
        for name, condition in conditions.items()
    )
    return expr(f"CASE {' '.join(when_clauses)} END AS faulty_column")


def _rejection_reason(schema: StructType) -> Column:
    has_bad_value, is_too_long = (
        " OR ".join(conditions.values())
        for conditions in _invalid_value_conditions(schema).values()
    )
    return expr(f"""CASE
            WHEN contains(line_text, '"') AND array_join(_fields, ',') <> line_text THEN 'quoting'
            WHEN size(_fields) <> {len(schema)} THEN 'field_count'
            WHEN {has_bad_value or "false"} THEN 'bad_value'
            WHEN {is_too_long or "false"} THEN 'too_long'
        END""")
