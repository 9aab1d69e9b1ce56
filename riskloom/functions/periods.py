"""Calendar period expressions for grouping reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_period(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``, or ``undated`` if it is null."""
    return F.coalesce(
        F.substring_index(date_col.cast("string"), "-", 2), F.lit("undated")
    )


def next_run_date(date_col: str) -> Column:
    """Return the earliest monthly run date (first of the month) on or after the given date."""
    return F.date_add(F.last_day(F.date_sub(date_col, 1)), 1)
