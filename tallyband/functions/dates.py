"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def is_before(timestamp: Column, iso_date: str) -> Column:
    """Return whether a date or `timestamp_ntz` is before the start of `iso_date`, or null for null input."""
    return timestamp < lit(iso_date).cast("date")
