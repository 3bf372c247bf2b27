"""Backfill the `monthly_billing` table, which holds one billing report per billing month partition."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyband.functions.dates import is_before
from tallyband.operators import conform
from tallyband.plans.billing import monthly_reports
from tallyband.sinks.tables import replace_partition, replace_partitions

TABLE = "monthly_billing"
MONTH_COLUMN = "billing_month"

_TIMESTAMP_TYPES = {"billed_at": "timestamp_ntz"}


def backfill_months(bills: DataFrame, age_ranges: DataFrame, output: str) -> DataFrame:
    """Overwrite the partition of each month in `bills`, leaving other partitions unchanged, and return the table."""
    reports = monthly_reports(conform(bills, _TIMESTAMP_TYPES), age_ranges)
    return replace_partitions(reports, output, TABLE, MONTH_COLUMN).select(
        reports.columns
    )


def rewrite_month(
    bills: DataFrame, age_ranges: DataFrame, output: str, month: date
) -> DataFrame:
    """Overwrite one month's partition and return its rows. The partition is emptied if no eligible bills remain."""
    start = month.replace(day=1)
    end = (start + timedelta(days=31)).replace(day=1)
    bills = conform(bills, _TIMESTAMP_TYPES)
    billed_at = col("billed_at")
    month_bills = bills.filter(
        ~is_before(billed_at, start.isoformat()) & is_before(billed_at, end.isoformat())
    )
    return replace_partition(
        monthly_reports(month_bills, age_ranges), output, TABLE, MONTH_COLUMN, start
    )
