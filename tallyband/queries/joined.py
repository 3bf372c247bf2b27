"""Two-table join queries. Each side is pruned to the required columns first because its size is measured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyband.functions.dates import is_before
from tallyband.operators import group_size, join, join_balanced
from tallyband.sources.catalog import load_table, load_tables

_RENTAL_UNIT_COLUMNS = ("customer_site_id", "market_place", "product_code")


def rentals_with_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join rentals to sites, keeping the rental's marketplace (`_x`) and the site's home marketplace (`_y`)."""
    rentals, sites = load_tables(spark, sf_dir, "rentals", "customer_sites")
    site_lookup = sites.select("customer_site_id", "market_place", "site_name")
    return join(rentals.select(*_RENTAL_UNIT_COLUMNS), site_lookup, "customer_site_id")


RENTALS_WITH_SITES_SQL = """
    SELECT customer_site_id, r.market_place AS market_place_x, product_code, s.market_place AS market_place_y, site_name
    FROM rentals r JOIN customer_sites s USING (customer_site_id)"""


def home_market_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the units that sites rent in their home marketplace, using a natural join on all shared columns."""
    rentals, sites = load_tables(spark, sf_dir, "rentals", "customer_sites")
    return join(
        rentals.select(*_RENTAL_UNIT_COLUMNS),
        sites.select("customer_site_id", "market_place", "site_name", "opened_on"),
    )


HOME_MARKET_RENTALS_SQL = """
    SELECT r.customer_site_id, r.market_place, product_code, site_name, opened_on
    FROM rentals r JOIN customer_sites s
      ON r.customer_site_id = s.customer_site_id AND r.market_place IS NOT DISTINCT FROM s.market_place"""


def rentals_with_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join rentals to product segments. The segment is null for products missing from the lookup."""
    rentals, segments = load_tables(spark, sf_dir, "rentals", "product_segments")
    return join(rentals.select(*_RENTAL_UNIT_COLUMNS), segments, "product_code", "left")


RENTALS_WITH_SEGMENTS_SQL = """
    SELECT customer_site_id, market_place, r.product_code, segment
    FROM rentals r LEFT JOIN product_segments s ON r.product_code IS NOT DISTINCT FROM s.product_code"""


def age_ranges_with_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Right join bills to age ranges, keeping age ranges with no matching bills."""
    bills, age_ranges = load_tables(spark, sf_dir, "bills", "age_ranges")
    return join(
        bills.select("row_no", "province", "age_range_id"),
        age_ranges,
        "age_range_id",
        "right",
    )


AGE_RANGES_WITH_BILLS_SQL = """
    SELECT row_no, province, a.age_range_id, age_range_label
    FROM bills b RIGHT JOIN age_ranges a ON b.age_range_id IS NOT DISTINCT FROM a.age_range_id"""


def patient_bills_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each patient's bills in 2024 (`_x`) and 2025 (`_y`). The count is null for a year with no bills."""
    bills = load_table(spark, sf_dir, "bills")
    billed_at = col("billed_at")

    def count_bills_for_year(year: int) -> DataFrame:
        year_bills = bills.filter(
            ~is_before(billed_at, f"{year}-01-01")
            & is_before(billed_at, f"{year + 1}-01-01")
        )
        return group_size(year_bills, "patient_id", "bills", keep_missing_keys=True)

    return join_balanced(
        count_bills_for_year(2024), count_bills_for_year(2025), "patient_id", "outer"
    )


PATIENT_BILLS_BY_YEAR_SQL = """
    SELECT patient_id, nullif(count(*) FILTER (year(billed_at) = 2024), 0) AS bills_x,
           nullif(count(*) FILTER (year(billed_at) = 2025), 0) AS bills_y
    FROM bills WHERE year(billed_at) IN (2024, 2025) GROUP BY 1"""


def bills_with_hospitals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join bills to hospital details on the composite key of hospital name and province."""
    bills, hospitals = load_tables(spark, sf_dir, "bills", "hospitals")
    return join(
        bills.select("row_no", "hospital", "province"),
        hospitals,
        ["hospital", "province"],
        "left",
    )


BILLS_WITH_HOSPITALS_SQL = """
    SELECT row_no, b.hospital, b.province, beds, teaching
    FROM bills b LEFT JOIN hospitals h
      ON b.hospital IS NOT DISTINCT FROM h.hospital AND b.province IS NOT DISTINCT FROM h.province"""


def site_segment_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross join sites with the small set of distinct product segments to build a planning grid."""
    sites, segments = load_tables(spark, sf_dir, "customer_sites", "product_segments")
    distinct_segments = segments.select("segment").dropna().distinct()
    return join(
        sites.select("customer_site_id", "market_place"), distinct_segments, how="cross"
    )


SITE_SEGMENT_GRID_SQL = """
    SELECT customer_site_id, market_place,
           unnest((SELECT list(DISTINCT segment) FROM product_segments WHERE segment IS NOT NULL)) AS segment
    FROM customer_sites"""
