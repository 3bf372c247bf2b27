"""Queries that write a result to storage and read it back."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc, col, count, lit

from tallyband.functions.dates import is_before
from tallyband.operators import diff_tables, group_size, union_by_name
from tallyband.plans.billing import reportable_bills, with_amount
from tallyband.queries import sql_parts as sql
from tallyband.sinks.publishing import Publisher
from tallyband.sinks.workbooks import read_workbooks, write_workbooks
from tallyband.sources.catalog import load_table
from tallyband.sources.inputs import read_inputs
from tallyband.storage import create_scratch_folder

REPORT_INPUTS = {
    "rental": ["rentals.parquet", "product_segments.parquet"],
    "billing": ["bills.parquet", "age_ranges.parquet"],
}


def report_input_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count of each rental and billing report input, numbered in load order."""
    tables = read_inputs(
        spark, [name for names in REPORT_INPUTS.values() for name in names], sf_dir
    )
    row_counts = (
        df.select(
            lit(input_no).alias("input_no"),
            lit(name).alias("input_name"),
            count("*").alias("row_count"),
        )
        for input_no, (name, df) in enumerate(tables.items(), start=1)
    )
    return union_by_name(*row_counts)


REPORT_INPUT_SIZES_SQL = """
    SELECT 1 AS input_no, 'rentals.parquet' AS input_name, count(*) AS row_count FROM rentals
    UNION ALL SELECT 2, 'product_segments.parquet', count(*) FROM product_segments
    UNION ALL SELECT 3, 'bills.parquet', count(*) FROM bills
    UNION ALL SELECT 4, 'age_ranges.parquet', count(*) FROM age_ranges"""


def year_end_bill_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save bills received before 2025, then all bills, as two versions with the same timestamp, and read both back."""
    bills = load_table(spark, sf_dir, "bills")
    publisher = Publisher(
        spark,
        create_scratch_folder(spark),
        clock=lambda: datetime(2026, 1, 1, tzinfo=timezone.utc),
    )
    publisher.save_version(bills.filter(is_before(col("received_at"), "2025-01-01")))
    publisher.save_version(bills)
    version_dfs = (
        publisher.read_version(name).withColumns(
            {"version_no": lit(version_no), "version_name": lit(name)}
        )
        for version_no, name in enumerate(publisher.versions(), start=1)
    )
    snapshots = union_by_name(*version_dfs)
    return snapshots.select(
        "version_no", "row_no", "version_name", "province", "bill_amount", "received_at"
    )


YEAR_END_BILL_SNAPSHOTS_SQL = """
    SELECT 1 AS version_no, row_no, 'v_20260101_000000' AS version_name, province, bill_amount, received_at
    FROM bills WHERE received_at < '2025-01-01'
    UNION ALL SELECT 2, row_no, 'v_20260101_000000_000001', province, bill_amount, received_at FROM bills"""


def latest_creditworthy_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save all sites to `latest`, overwrite it with those whose credit limit is at least 1,000, and read it back."""
    sites = load_table(spark, sf_dir, "customer_sites")
    publisher = Publisher(spark, create_scratch_folder(spark))
    publisher.save_latest(sites)
    publisher.save_latest(sites.filter(col("credit_limit") >= 1000))
    return publisher.read_latest().select(
        "customer_site_id",
        "site_name",
        "opened_on",
        "credit_limit",
        col("address").isNotNull().alias("has_address"),
        col("address.town").alias("town"),
        array_join("service_tags", "|", "?").alias("tags"),
    )


LATEST_CREDITWORTHY_SITES_SQL = """
    SELECT customer_site_id, site_name, opened_on, credit_limit, address IS NOT NULL AS has_address, address.town,
           CASE WHEN len(service_tags) = 0 THEN ''
                ELSE list_aggregate([coalesce(tag, '?') FOR tag IN service_tags], 'string_agg', '|') END AS tags
    FROM customer_sites WHERE credit_limit >= 1000"""


def published_patient_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish bill counts per patient once and read them back from both the version and `latest`."""
    publisher = Publisher(spark, create_scratch_folder(spark))
    version = publisher.publish(
        group_size(load_table(spark, sf_dir, "bills"), "patient_id", "bill_rows")
    )
    copies = {
        "version": publisher.read_version(version),
        "latest": publisher.read_latest(),
    }
    return union_by_name(
        *(
            df.select(lit(copy_name).alias("copy_name"), "*")
            for copy_name, df in copies.items()
        )
    )


PUBLISHED_PATIENT_COUNTS_SQL = """
    SELECT unnest(['version', 'latest']) AS copy_name, *
    FROM (SELECT patient_id, count(*) AS bill_rows FROM bills WHERE patient_id IS NOT NULL GROUP BY 1)"""


def reportable_bill_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff two stored versions to find reportable bills added, removed or changed since mid-2025."""
    bills = load_table(spark, sf_dir, "bills")
    publisher = Publisher(spark, create_scratch_folder(spark))
    old_version = publisher.save_version(
        reportable_bills(bills.filter(is_before(col("received_at"), "2025-07-01")))
    )
    new_version = publisher.save_version(reportable_bills(bills))
    return diff_tables(
        publisher.read_version(old_version),
        publisher.read_version(new_version),
        ["bill_id"],
        ["amount"],
    )


REPORTABLE_BILL_CHANGES_SQL = f"""
    WITH sendings AS (SELECT * FROM {sql.bills(finite=True)} WHERE bill_id IS NOT NULL),
    earlier AS (
        SELECT * FROM sendings WHERE received_at < '2025-07-01' QUALIFY {sql.IS_LATEST_SUBMISSION} AND amount >= 1000
    ), later AS (SELECT * FROM sendings QUALIFY {sql.IS_LATEST_SUBMISSION} AND amount >= 1000)
    SELECT bill_id,
           CASE WHEN e.amount IS NULL THEN 'added' WHEN l.amount IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           e.amount AS old_amount, l.amount AS new_amount
    FROM earlier e FULL JOIN later l USING (bill_id) WHERE e.amount IS DISTINCT FROM l.amount"""


def province_workbook_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all bills by province to workbooks of up to 2,000 records each, and read them back."""
    bills = with_amount(load_table(spark, sf_dir, "bills"), finite_only=True)
    folder = create_scratch_folder(spark)
    export_df = bills.select("province", "row_no", "hospital", "amount", "insured")
    write_workbooks(
        export_df,
        folder,
        [asc("row_no")],
        group_by=["province"],
        records_per_book=2_000,
        stem="bills",
    )
    records = read_workbooks(spark, folder, export_df.drop("province").dtypes)
    return records.select(
        "row_no", "province", "book_no", "sheet_row", "hospital", "amount", "insured"
    )


PROVINCE_WORKBOOK_RECORDS_SQL = f"""
    SELECT row_no, province, (place // 2000 + 1)::INT AS book_no, (place % 2000 + 2)::INT AS sheet_row,
           hospital, amount, insured
    FROM (SELECT *, row_number() OVER (PARTITION BY province ORDER BY row_no) - 1 AS place
          FROM {sql.bills(finite=True)})"""
