"""Queries that read a table as a stream, process all available data, and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallyband.plans.rentals import with_payment
from tallyband.queries import billing_reports, rental_reports
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import RENTAL_FIELDS, SCHEMAS, load_table, table_path
from tallyband.storage import create_scratch_folder
from tallyband.streaming.billing import (
    write_distinct_submissions,
    maintain_billing_report,
    maintain_daily_totals,
)
from tallyband.streaming.intake import ingest_file_stream
from tallyband.streaming.rentals import maintain_rental_report, emit_band_alerts
from tallyband.streaming.runner import stream_parquet


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(spark, table_path(sf_dir, table_name), SCHEMAS[table_name])


def streamed_rental_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rental report, updated incrementally from the rentals stream."""
    rentals = _read_table_stream(spark, sf_dir, "rentals")
    segments = load_table(spark, sf_dir, "product_segments")
    return maintain_rental_report(rentals, segments, create_scratch_folder(spark))


STREAMED_RENTAL_REPORT_SQL = rental_reports.PUBLISHED_RENTAL_REPORT_SQL


def streamed_band_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert each time a site's running unit count crosses into a higher band."""
    rentals = _read_table_stream(spark, sf_dir, "rentals")
    segments = load_table(spark, sf_dir, "product_segments")
    return emit_band_alerts(rentals, segments, create_scratch_folder(spark))


STREAMED_BAND_ALERTS_SQL = f"""
    WITH sites AS {sql.SITE_UNITS}
    SELECT market_place, customer_site_id, segment, '3-5' AS new_band FROM sites WHERE unit_count >= 3
    UNION ALL SELECT market_place, customer_site_id, segment, '6 or more' FROM sites WHERE unit_count >= 6"""


def streamed_billing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the billing report, republished as bills arrive on the stream."""
    bills = _read_table_stream(spark, sf_dir, "bills")
    age_ranges = load_table(spark, sf_dir, "age_ranges")
    return maintain_billing_report(bills, age_ranges, create_scratch_folder(spark))


STREAMED_BILLING_REPORT_SQL = billing_reports.PUBLISHED_BILLING_REPORT_SQL


def streamed_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate bills by billing day and province, counting those that arrived over a week late separately."""
    return maintain_daily_totals(
        _read_table_stream(spark, sf_dir, "bills"), create_scratch_folder(spark)
    )


STREAMED_DAILY_TOTALS_SQL = f"""
    SELECT billed_at::DATE AS billing_day, province, count(*) FILTER (NOT late) AS on_time_rows,
           coalesce(sum(amount) FILTER (NOT late), 0) AS on_time_amount, count(*) FILTER (late) AS late_rows
    FROM (SELECT *, received_at > billed_at + INTERVAL 168 HOURS AS late FROM {sql.bills(finite=True)})
    WHERE late IS NOT NULL AND province IS NOT NULL GROUP BY 1, 2"""


def streamed_distinct_sendings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the bills stream by dropping unchanged resubmissions."""
    return write_distinct_submissions(
        _read_table_stream(spark, sf_dir, "bills"), create_scratch_folder(spark)
    )


STREAMED_DISTINCT_SENDINGS_SQL = "SELECT DISTINCT bill_id, billed_at, bill_amount FROM bills WHERE bill_id IS NOT NULL"


def streamed_rental_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest records from incoming rental files, skipping invalid and duplicate files."""
    records = ingest_file_stream(
        _read_table_stream(spark, sf_dir, "rental_files"),
        RENTAL_FIELDS,
        create_scratch_folder(spark),
    )
    return with_payment(records).select(
        "market_place", "customer_site_id", "product_code", "payment"
    )
