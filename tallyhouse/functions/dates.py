"""Date expressions that do not depend on the session time zone or raise on invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc


def date_from_number(
    col_name: str, min_date: int = 1000_01_01, max_date: int = 9999_12_31
) -> Column:
    """Convert a yyyymmdd integer column to a date, or null if invalid or out of range.

    Each condition guards the date function that follows it. This is several times cheaper than
    parsing the number as a string, which throws an exception for every invalid value.
    """
    year = f"{col_name} div 10000"
    month = f"{col_name} div 100 % 100"
    day = f"{col_name} % 100"
    return expr(f"""CASE WHEN {col_name} >= {min_date} AND {col_name} <= {max_date}
            AND {col_name} % 10000 > 100 AND {col_name} % 10000 < 1300 AND {day} > 0
            AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
        THEN make_date({year}, {month}, {day}) END""")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_years_between(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries between two dates; 31 December to 1 January counts as one."""
    return (F.year(end) - F.year(start)).cast("long")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; 31 January to 1 February counts as one."""
    return calendar_years_between(start, end) * 12 + (F.month(end) - F.month(start))
