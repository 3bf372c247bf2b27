"""Row-level cleaning, filtering and labelling queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyband.functions.bands import Bands
from tallyband.functions.dates import is_before
from tallyband.functions.missing import nan_to_null
from tallyband.functions.parsing import strip_separators
from tallyband.operators import (
    case_ranges,
    filter_between,
    filter_in,
    filter_rows,
    numeric_columns,
    select_columns,
    union_by_name,
)
from tallyband.plans.billing import MIN_AMOUNT, with_amount
from tallyband.plans.rentals import MIN_PAYMENT, PAYMENT_TEXT, with_payment
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import load_table

STAY_BANDS = Bands(
    [(0, 0), (1, 5), (5, 14), (21, 365)],
    ["day case", "short", "medium", "long"],
    default="other",
)


def parsed_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip thousands separators from each bill amount and parse it as a number where possible."""
    bills = with_amount(load_table(spark, sf_dir, "bills"))
    return bills.select(
        "row_no", strip_separators(col("bill_amount")).alias("stripped"), "amount"
    )


PARSED_AMOUNTS_SQL = f"SELECT row_no, replace(bill_amount, ',', '') AS stripped, amount FROM {sql.bills()}"


def plain_payment_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rental's raw payment string without thousands separators, for systems that reject commas."""
    payment_text = strip_separators(col(PAYMENT_TEXT)).alias("payment_text")
    return load_table(spark, sf_dir, "rentals").select(
        "customer_site_id", "product_code", payment_text
    )


PLAIN_PAYMENT_TEXTS_SQL = """
    SELECT customer_site_id, product_code, replace(equipment_rental_payment_month, ',', '') AS payment_text
    FROM rentals"""


def billing_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the bill columns required by the billing report, in a fixed order."""
    columns = ["province", "patient_id", "age_range_id", "hospital", "bill_amount"]
    return select_columns(load_table(spark, sf_dir, "bills"), columns)


BILLING_COLUMNS_SQL = (
    "SELECT province, patient_id, age_range_id, hospital, bill_amount FROM bills"
)


def numeric_site_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the `customer_sites` columns that have a numeric data type."""
    sites = load_table(spark, sf_dir, "customer_sites")
    return select_columns(sites, numeric_columns(sites))


NUMERIC_SITE_COLUMNS_SQL = (
    "SELECT customer_site_id, parent_site_id, credit_limit FROM customer_sites"
)


def large_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bills with an amount at or above the billing report's threshold."""
    bills = with_amount(load_table(spark, sf_dir, "bills"))
    return filter_rows(bills, "amount", ">=", MIN_AMOUNT).select(
        "row_no", "province", "amount"
    )


LARGE_BILLS_SQL = (
    f"SELECT row_no, province, amount FROM {sql.bills()} WHERE amount >= 1000"
)


def cheap_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rentals with a payment at or below the rental report's threshold."""
    rentals = filter_rows(
        with_payment(load_table(spark, sf_dir, "rentals")), "payment", "<=", MIN_PAYMENT
    )
    return rentals.select("customer_site_id", "market_place", "product_code", "payment")


CHEAP_RENTALS_SQL = f"""
    SELECT customer_site_id, market_place, product_code, payment FROM {sql.rentals()} WHERE payment <= 25"""


def well_covered_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bills with more than 90% insurance coverage."""
    bills = filter_rows(load_table(spark, sf_dir, "bills"), "covered_share", ">", 0.9)
    return bills.select("row_no", "hospital", "covered_share")


WELL_COVERED_BILLS_SQL = f"SELECT row_no, hospital, covered_share FROM bills WHERE {sql.no_nan('covered_share')} > 0.9"


def refunds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bills with a negative amount."""
    bills = filter_rows(
        with_amount(load_table(spark, sf_dir, "bills")), "amount", "<", 0
    )
    return bills.select("row_no", "patient_id", "hospital", "amount")


REFUNDS_SQL = (
    f"SELECT row_no, patient_id, hospital, amount FROM {sql.bills()} WHERE amount < 0"
)


def three_year_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rentals with a 36-month contract term."""
    rentals = filter_rows(load_table(spark, sf_dir, "rentals"), "term_months", "==", 36)
    return rentals.select(
        "customer_site_id", "product_code", "term_months", "start_date"
    )


THREE_YEAR_RENTALS_SQL = """
    SELECT customer_site_id, product_code, term_months, start_date FROM rentals WHERE term_months = 36"""


def possibly_covered_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bills whose covered share is non-zero or missing."""
    bills = filter_rows(load_table(spark, sf_dir, "bills"), "covered_share", "!=", 0)
    return bills.select(
        "row_no", "insured", nan_to_null(bills, "covered_share").alias("covered_share")
    )


POSSIBLY_COVERED_BILLS_SQL = f"""
    SELECT row_no, insured, {sql.no_nan("covered_share")} AS covered_share
    FROM bills WHERE bills.covered_share IS DISTINCT FROM 0"""


def long_or_open_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rentals whose contract term is 48 months, 60 months or null."""
    rentals = filter_in(
        load_table(spark, sf_dir, "rentals"), "term_months", [48, 60, None]
    )
    return rentals.select("customer_site_id", "product_code", "term_months")


LONG_OR_OPEN_RENTALS_SQL = """
    SELECT customer_site_id, product_code, term_months FROM rentals
    WHERE term_months IN (48, 60) OR term_months IS NULL"""


def partly_covered_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bills with insurance coverage between 50% and 80%, inclusive."""
    bills = filter_between(
        load_table(spark, sf_dir, "bills"), "covered_share", 0.5, 0.8
    )
    return bills.select("row_no", "hospital", "covered_share")


PARTLY_COVERED_BILLS_SQL = "SELECT row_no, hospital, covered_share FROM bills WHERE covered_share BETWEEN 0.5 AND 0.8"


def short_rentals_with_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 12- and 24-month rentals that meet the payment threshold and have uptime between 90% and 98%."""
    return (
        with_payment(load_table(spark, sf_dir, "rentals"))
        .transform(filter_rows, "payment", ">=", MIN_PAYMENT)
        .transform(filter_in, "term_months", [12, 24])
        .transform(filter_between, "uptime", 0.9, 0.98)
        .transform(
            select_columns,
            ["product_code", "customer_site_id", "term_months", "uptime", "payment"],
        )
    )


SHORT_RENTALS_WITH_DOWNTIME_SQL = f"""
    SELECT product_code, customer_site_id, term_months, uptime, payment FROM {sql.rentals()}
    WHERE payment >= 25 AND term_months IN (12, 24) AND uptime BETWEEN 0.9 AND 0.98"""


def stay_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each bill with its length-of-stay band."""
    bills = load_table(spark, sf_dir, "bills")
    return case_ranges(
        bills, "stay_days", STAY_BANDS, "stay_band", keep=["row_no", "stay_days"]
    )


STAY_BANDS_SQL = """
    SELECT row_no, stay_days,
           CASE WHEN stay_days = 0 THEN 'day case' WHEN stay_days BETWEEN 1 AND 5 THEN 'short'
                WHEN stay_days BETWEEN 6 AND 14 THEN 'medium' WHEN stay_days BETWEEN 21 AND 365 THEN 'long'
                ELSE 'other' END AS stay_band
    FROM bills"""


def stacked_rental_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union two rental extracts with different schemas by column name. The extracts overlap in January 2025."""
    rentals = load_table(spark, sf_dir, "rentals")
    loaded_at = col("loaded_at")
    old_extract = rentals.filter(is_before(loaded_at, "2025-02-01"))
    new_extract = rentals.filter(
        loaded_at.isNull() | ~is_before(loaded_at, "2025-01-01")
    )
    return union_by_name(
        old_extract.select(
            "customer_site_id", "market_place", "product_code", "term_months"
        ),
        new_extract.select(
            "product_code", "auto_renew", "market_place", "customer_site_id"
        ),
    )


STACKED_RENTAL_EXTRACTS_SQL = """
    SELECT customer_site_id, market_place, product_code, term_months FROM rentals WHERE loaded_at < '2025-02-01'
    UNION ALL BY NAME
    SELECT product_code, auto_renew, market_place, customer_site_id FROM rentals
    WHERE loaded_at IS NULL OR loaded_at >= '2025-01-01'"""
