"""The billing report and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyband.functions.dates import is_before
from tallyband.jobs.backfill import backfill_months
from tallyband.jobs.reports import latest_changes, create_report_publisher, run_report
from tallyband.plans import billing, sales
from tallyband.plans.banded import LINE_NO
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import load_tables, table_inputs
from tallyband.storage import create_scratch_folder

_REPORT_HEADERS = ("Province", "Bill_Amt_Cat")


def published_billing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and read back the report of bill counts by province, amount band and age group, with totals."""
    inputs = table_inputs(sf_dir, "bills", "age_ranges")
    return run_report(spark, "billing", inputs, create_scratch_folder(spark))


PUBLISHED_BILLING_REPORT_SQL = sql.report(
    sql.reportable_bills(), "province", _REPORT_HEADERS, sql.AGE_COUNTS
)


def billing_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the billing report in display order, without line numbers."""
    return billing.billing_report(
        *load_tables(spark, sf_dir, "bills", "age_ranges")
    ).drop(LINE_NO)


BILLING_SHEET_SQL = (
    f"SELECT * EXCLUDE (line_no) FROM ({PUBLISHED_BILLING_REPORT_SQL}) ORDER BY line_no"
)


def billing_line_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff two published versions of the billing report and return the rows that changed since mid-2025."""
    (bills, age_ranges), output_dir = load_tables(
        spark, sf_dir, "bills", "age_ranges"
    ), create_scratch_folder(spark)
    publisher = create_report_publisher(spark, "billing", output_dir)
    for snapshot in (bills.filter(is_before(col("received_at"), "2025-07-01")), bills):
        publisher.publish(billing.billing_report(snapshot, age_ranges))
    return latest_changes(spark, "billing", output_dir)


_OLD_AND_NEW_COLUMNS = ", ".join(
    f"earlier.{name} AS old_{name}, later.{name} AS new_{name}"
    for name in ("Adult", "Child", "Elderly", "Grand_Total")
)

BILLING_LINE_CHANGES_SQL = f"""
    WITH counted AS {sql.reportable_bills()},
    earlier AS (SELECT province, band, {sql.AGE_COUNTS} FROM counted WHERE received_at < '2025-07-01' GROUP BY 1, 2),
    later AS (SELECT province, band, {sql.AGE_COUNTS} FROM counted GROUP BY 1, 2)
    SELECT province AS Province, band AS Bill_Amt_Cat,
           CASE WHEN earlier.Grand_Total IS NULL THEN 'added' ELSE 'changed' END AS change_kind, {_OLD_AND_NEW_COLUMNS}
    FROM later LEFT JOIN earlier USING (province, band) WHERE earlier.Grand_Total IS DISTINCT FROM later.Grand_Total"""


def current_sendings_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the billing report after deduplicating resent and corrected bills to their latest submission."""
    return billing.corrected_report(*load_tables(spark, sf_dir, "bills", "age_ranges"))


CURRENT_SENDINGS_REPORT_SQL = sql.report(
    sql.reportable_bills(
        f"(SELECT * FROM bills QUALIFY bill_id IS NULL OR {sql.IS_LATEST_SUBMISSION})"
    ),
    "province",
    _REPORT_HEADERS,
    sql.AGE_COUNTS,
)


def distinct_patients_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the billing report with distinct patient counts instead of bill counts."""
    return billing.patient_report(*load_tables(spark, sf_dir, "bills", "age_ranges"))


DISTINCT_PATIENTS_REPORT_SQL = sql.report(
    sql.reportable_bills("(SELECT * FROM bills WHERE patient_id IS NOT NULL)"),
    "province",
    _REPORT_HEADERS,
    sql.AGE_COUNTS.replace("count(*)", "count(DISTINCT patient_id)"),
)


def backfilled_monthly_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill monthly billing reports into a table partitioned by billing month and read it back."""
    return backfill_months(
        *load_tables(spark, sf_dir, "bills", "age_ranges"), create_scratch_folder(spark)
    )


BACKFILLED_MONTHLY_REPORTS_SQL = f"""
    SELECT billing_month, row_number() OVER (PARTITION BY billing_month ORDER BY g NULLS LAST, b NULLS LAST) AS line_no,
           coalesce(g, 'Grand Total') AS Province, coalesce(b, 'Total') AS Bill_Amt_Cat, * EXCLUDE (billing_month, g, b)
    FROM (SELECT date_trunc('month', billed_at)::DATE AS billing_month, province AS g, band AS b, {sql.AGE_COUNTS}
          FROM {sql.reportable_bills()} WHERE billed_at IS NOT NULL GROUP BY billing_month, ROLLUP (province, band))"""


def bills_by_configured_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bills by province and band for each banding scheme in the rule table, with totals."""
    return billing.scheme_reports(*load_tables(spark, sf_dir, "bills", "band_rules"))


BILLS_BY_CONFIGURED_BANDS_SQL = f"""
    WITH schemes AS (SELECT DISTINCT scheme FROM band_rules), labelled AS (
        SELECT b.scheme, province, coalesce(arg_min(band_label, rule_no), 'unbanded') AS band
        FROM (SELECT *, unnest((SELECT list(scheme) FROM schemes)) AS scheme FROM {sql.bills()}) b
        LEFT JOIN band_rules r ON b.scheme = r.scheme
            AND amount >= coalesce({sql.no_nan("low_value")}, '-inf'::DOUBLE)
            AND amount <= coalesce({sql.no_nan("high_value")}, 'inf'::DOUBLE)
        WHERE province IS NOT NULL GROUP BY b.scheme, province, row_no
    )
    SELECT scheme, grouping(band)::INT AS total_level, province, coalesce(band, 'Total') AS band_label,
           count(*) AS bill_rows
    FROM labelled GROUP BY scheme, province, ROLLUP (band)
    UNION ALL
    SELECT scheme, 2, 'Grand Total', 'Total', (SELECT count(province) FROM bills) FROM schemes"""


def orders_by_price_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count orders by nation, price band and status, using the billing report layout."""
    return sales.orders_report(
        *load_tables(spark, sf_dir, "orders", "customer", "nation")
    )


ORDERS_BY_PRICE_BAND_SQL = sql.report(
    f"""(SELECT *, CASE WHEN o_totalprice <= 100000 THEN '1.low' WHEN o_totalprice <= 250000 THEN '2.middle'
                        ELSE '3.high' END AS band
         FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
         WHERE {sql.no_nan("o_totalprice")} >= 1000 AND o_orderstatus IN ('F', 'O', 'P'))""",
    "n_name",
    ("n_name", "price_band"),
    """count(*) FILTER (o_orderstatus = 'F') AS F, count(*) FILTER (o_orderstatus = 'O') AS O,
       count(*) FILTER (o_orderstatus = 'P') AS P, count(*) AS Grand_Total""",
)
