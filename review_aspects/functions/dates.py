"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, month, unix_seconds, year

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_month_index(date: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return year(date) * 12 + month(date) - 1
