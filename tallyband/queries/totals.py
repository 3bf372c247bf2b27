"""Queries for pivots, rollups and hierarchical sorting of total rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from tallyband.operators import (
    pivot_conditional,
    pivot_counts,
    rollup,
    row_total,
    sort_hierarchy,
)
from tallyband.operators.rollups import LEVEL
from tallyband.plans.billing import with_amount
from tallyband.plans.rentals import with_payment
from tallyband.queries import joined
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import load_table


def site_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rentals per site, pivoted on the listed contract terms. Duplicate pivot values are counted once."""
    rentals = load_table(spark, sf_dir, "rentals")
    group_keys = ["market_place", "customer_site_id"]
    return pivot_counts(
        rentals, group_keys, "term_months", [36, 12, 72, 24, 12], prefix="term_"
    )


SITE_TERM_COUNTS_SQL = """
    SELECT market_place, customer_site_id,
           count(*) FILTER (term_months = 12) AS term_12, count(*) FILTER (term_months = 24) AS term_24,
           count(*) FILTER (term_months = 36) AS term_36, count(*) FILTER (term_months = 72) AS term_72,
           count(*) AS Grand_Total
    FROM rentals WHERE term_months IN (12, 24, 36, 72) AND market_place IS NOT NULL AND customer_site_id IS NOT NULL
    GROUP BY 1, 2"""


def product_term_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count 12- and 60-month rentals per marketplace and product, with a total over all non-null terms."""
    rentals = load_table(spark, sf_dir, "rentals")
    return pivot_conditional(
        rentals,
        ["market_place", "product_code"],
        "term_months",
        [12, 60],
        prefix="term_",
    )


PRODUCT_TERM_EXTREMES_SQL = """
    SELECT market_place, product_code, count(*) FILTER (term_months = 12) AS term_12,
           count(*) FILTER (term_months = 60) AS term_60, count(term_months) AS Grand_Total
    FROM rentals GROUP BY 1, 2"""


def patient_two_year_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each patient's 2024 and 2025 bill counts and their total, which treats a null count as zero."""
    yearly_counts = joined.patient_bills_by_year(spark, sf_dir).toDF(
        "patient_id", "bills_2024", "bills_2025"
    )
    return row_total(yearly_counts, ["bills_2024", "bills_2025"], "Grand_Total")


PATIENT_TWO_YEAR_TOTALS_SQL = f"""
    SELECT patient_id, bills_x AS bills_2024, bills_y AS bills_2025,
           coalesce(bills_x, 0) + coalesce(bills_y, 0) AS Grand_Total
    FROM ({joined.PATIENT_BILLS_BY_YEAR_SQL})"""


def _load_rental_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    rentals = with_payment(load_table(spark, sf_dir, "rentals"), finite_only=True)
    return rentals.select(
        "market_place", "product_code", lit(1).alias("units"), "payment"
    )


def market_subtotals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one subtotal row of units and monthly payments per marketplace."""
    return rollup(
        _load_rental_measures(spark, sf_dir),
        ["market_place", "product_code"],
        detail=False,
        grand_total=False,
    )


MARKET_SUBTOTALS_SQL = f"""
    SELECT 1 AS total_level, market_place, 'Total' AS product_code, count(*) AS units,
           coalesce(sum(payment), 0) AS payment
    FROM {sql.rentals(finite=True)} WHERE market_place IS NOT NULL GROUP BY market_place"""


def rental_grand_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the grand total row of units and monthly payments."""
    return rollup(
        _load_rental_measures(spark, sf_dir),
        ["market_place", "product_code"],
        detail=False,
        subtotals=False,
    )


RENTAL_GRAND_TOTAL_SQL = f"""
    SELECT 2 AS total_level, 'Grand Total' AS market_place, 'Total' AS product_code, count(*) AS units,
           coalesce(sum(payment), 0) AS payment
    FROM {sql.rentals(finite=True)}"""


def province_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum bill amounts and stay days per province and overall, omitting detail rows."""
    bills = with_amount(load_table(spark, sf_dir, "bills"), finite_only=True)
    detail_df = bills.select("province", "hospital", "insured", "amount", "stay_days")
    totals = rollup(detail_df, ["province", "hospital"], detail=False)
    return totals.select(
        "province",
        "hospital",
        (col(LEVEL) == 2).alias("is_grand"),
        "amount",
        "stay_days",
    )


PROVINCE_TOTALS_SQL = f"""
    SELECT CASE WHEN is_grand THEN 'Grand Total' ELSE g END AS province, 'Total' AS hospital, * EXCLUDE (g)
    FROM (SELECT province AS g, grouping(province) = 1 AS is_grand, coalesce(sum(amount), 0) AS amount,
                 coalesce(sum(stay_days), 0)::BIGINT AS stay_days
          FROM {sql.bills(finite=True)} GROUP BY ROLLUP (province))
    WHERE is_grand OR g IS NOT NULL"""


def site_contract_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum units and contract months per marketplace and site, with subtotals and a grand total."""
    site = col("customer_site_id").alias("site")
    units = lit(1).alias("units")
    rentals = load_table(spark, sf_dir, "rentals").select(
        "market_place", site, units, "term_months"
    )
    return rollup(rentals, ["market_place", "site"])


_UNITS_AND_MONTHS = (
    "count(*) AS units, coalesce(sum(term_months), 0)::BIGINT AS term_months"
)

SITE_CONTRACT_MONTHS_SQL = f"""
    SELECT 0 AS total_level, market_place, customer_site_id::VARCHAR AS site, {_UNITS_AND_MONTHS}
    FROM rentals GROUP BY 2, 3
    UNION ALL SELECT 1, market_place, 'Total', {_UNITS_AND_MONTHS} FROM rentals
              WHERE market_place IS NOT NULL GROUP BY 2
    UNION ALL SELECT 2, 'Grand Total', 'Total', {_UNITS_AND_MONTHS} FROM rentals"""


def rentals_in_report_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number all rentals so that existing subtotal rows follow their marketplace and grand totals come last."""
    rentals = load_table(spark, sf_dir, "rentals").select(
        "market_place", "product_code", "customer_site_id"
    )
    tiebreakers = [asc_nulls_last("customer_site_id")]
    return sort_hierarchy(
        rentals,
        ["market_place", "product_code"],
        then_by=tiebreakers,
        number_as="line_no",
    )


RENTALS_IN_REPORT_ORDER_SQL = """
    SELECT row_number() OVER (ORDER BY market_place IS NOT DISTINCT FROM 'Grand Total', market_place NULLS LAST,
                                       product_code IS NOT DISTINCT FROM 'Total', product_code NULLS LAST,
                                       customer_site_id NULLS LAST) AS line_no,
           market_place, product_code, customer_site_id
    FROM rentals"""
