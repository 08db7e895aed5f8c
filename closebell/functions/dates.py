"""Column expressions for trading dates and UTC days, all independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def to_trade_date(column: str) -> Column:
    """Parse the leading yyyy-MM-dd date of a string, or return null if there is none.

    Any time or time zone after the date is ignored, so an evening bar from New York keeps its
    local date even though it is already the next day in UTC.
    """
    # The cast alone would also accept "2016", "2016-1-2" and the year 0. Checking three characters
    # rules these out at half the cost of a regular expression.
    has_date_format = f"""substr({column}, 5, 1) = '-' AND substr({column}, 8, 1) = '-'
                 AND substr({column}, 10, 1) BETWEEN '0' AND '9' AND {column} >= '0001'"""
    return F.expr(
        f"CASE WHEN {has_date_format} THEN try_cast(left({column}, 10) AS date) END"
    )


def time_bucket(column: str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    epoch_micros = f"unix_micros({column})"
    return F.expr(
        f"({epoch_micros} - pmod({epoch_micros}, {bucket_micros})) div {bucket_micros}"
    )


def utc_day(column: str) -> Column:
    """Return the UTC calendar day of a timestamp."""
    return F.date_from_unix_date(time_bucket(column, MICROS_PER_DAY).cast("int"))


def on_utc_day(column: str, day: date) -> Column:
    """Check whether a timestamp falls on a UTC day, using a range predicate to allow Parquet pushdown."""
    midnight = datetime.combine(day, time.min, UTC)
    return (F.col(column) >= midnight) & (F.col(column) < midnight + timedelta(days=1))
