"""Cast a feed's string columns to their declared types."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.dates import EXTRACT_DATE
from riskloom.functions.parsing import feed_date, number, whole
from riskloom.functions.sql import to_column_exprs
from riskloom.functions.validity import is_valid_date
from riskloom.schemas import Feed

_PARSERS = {"int": whole, "double": number, "date": feed_date}


def raw_column_name(column: str) -> str:
    """Return the name of the column that holds a numeric column's raw string value."""
    return f"{column}_original"


def apply_schema(
    df: DataFrame,
    feed: Feed,
    keep_originals: bool = False,
    filtered_on: str | None = None,
) -> DataFrame:
    """Parse the feed's numeric and date columns. Missing columns are skipped and unknown ones pass through.

    The ``filtered_on`` column is parsed first and only once, so rows filtered out on it need no further parsing.
    """
    input_cols = df.columns
    exprs = {
        name: _PARSERS[feed.columns[name]](name)
        for name in feed.columns_of(*_PARSERS)
        if name in input_cols
    }
    if filtered_on in exprs:
        df = with_pushdown_barrier(
            df.withColumn(filtered_on, F.expr(exprs.pop(filtered_on))), filtered_on
        )
    if keep_originals:
        exprs |= {
            raw_column_name(name): name
            for name in feed.columns_of("int", "double")
            if name in input_cols
        }
    return df.withColumns(to_column_exprs(exprs))


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Force ``column`` to be evaluated before any downstream filter on it, leaving the data unchanged.

    Predicate pushdown inlines a column's expression at every reference, so a range check and a join
    would parse the same date four times. Spark cannot push these filters past an ``explode``.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def filter_valid_dates(
    df: DataFrame, as_of: date = EXTRACT_DATE, column: str = "snapshot_date"
) -> DataFrame:
    """Return the rows with a valid date in ``column``."""
    return with_pushdown_barrier(df, column).filter(is_valid_date(column, as_of))
