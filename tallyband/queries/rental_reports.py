"""The rental report and related queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyband.jobs.reports import run_report
from tallyband.operators import unify_spellings
from tallyband.plans import rentals, sales
from tallyband.plans.banded import LINE_NO
from tallyband.queries import sql_parts as sql
from tallyband.queries.audits import MARKETPLACE_SPELLINGS_SQL
from tallyband.sources.catalog import load_table, load_tables, table_inputs
from tallyband.storage import create_scratch_folder


def published_rental_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and read back the report of site counts by marketplace, unit band and product segment, with totals."""
    inputs = table_inputs(sf_dir, "rentals", "product_segments")
    return run_report(spark, "rental", inputs, create_scratch_folder(spark))


PUBLISHED_RENTAL_REPORT_SQL = sql.report(
    sql.SITE_UNITS, "market_place", ("MARKET_PLACE", "Category"), sql.SEGMENT_COUNTS
)


def rental_sheet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rental report in display order, without line numbers and with segment names as column headers."""
    layout = replace(
        rentals.RENTAL_LAYOUT,
        headings={segment: segment for segment in rentals.SEGMENTS},
    )
    tables = load_tables(spark, sf_dir, "rentals", "product_segments")
    return rentals.rental_report(*tables, layout=layout).drop(LINE_NO)


RENTAL_SHEET_SQL = f"""
    SELECT MARKET_PLACE, Category, Seg_1_3 AS "Seg 1-3", Seg_4_6 AS "Seg 4-6", Grand_Total
    FROM ({PUBLISHED_RENTAL_REPORT_SQL}) ORDER BY line_no"""


def unified_markets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rental report using each marketplace's most frequent spelling, so variants do not split a group."""
    raw_rentals, segments = load_tables(spark, sf_dir, "rentals", "product_segments")
    return rentals.rental_report(unify_spellings(raw_rentals, "market_place"), segments)


UNIFIED_MARKETS_REPORT_SQL = f"""
    WITH unified AS (
        SELECT r.* REPLACE (coalesce(usual_spelling, r.market_place) AS market_place)
        FROM rentals r LEFT JOIN ({MARKETPLACE_SPELLINGS_SQL}) s ON r.market_place = s.market_place
    )
    FROM (WITH rentals AS (FROM unified) {PUBLISHED_RENTAL_REPORT_SQL})"""


def rental_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the rental report's underlying monthly payments by marketplace, unit band and segment, with totals."""
    return rentals.revenue_report(
        *load_tables(spark, sf_dir, "rentals", "product_segments")
    )


RENTAL_REVENUE_SQL = sql.report(
    f"""(SELECT *, {sql.unit_band("count(*) OVER site")} AS band FROM {sql.reportable_units(finite=True)}
         WINDOW site AS (PARTITION BY market_place, customer_site_id, segment))""",
    "market_place",
    ("MARKET_PLACE", "Category"),
    """coalesce(sum(payment) FILTER (segment = 'Seg 1-3'), 0) AS Seg_1_3,
       coalesce(sum(payment) FILTER (segment = 'Seg 4-6'), 0) AS Seg_4_6, coalesce(sum(payment), 0) AS Grand_Total""",
)


def payment_threshold_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rental report's counts for five minimum payment thresholds."""
    tables = load_tables(spark, sf_dir, "rentals", "product_segments")
    return rentals.threshold_scenarios(*tables, thresholds=[0, 25, 50, 100, 250])


PAYMENT_THRESHOLD_SCENARIOS_SQL = f"""
    SELECT threshold, market_place AS MARKET_PLACE, band AS Category, {sql.SEGMENT_COUNTS}
    FROM (SELECT threshold, market_place, segment, {sql.unit_band("count(*)")} AS band
          FROM (SELECT *, unnest([0, 25, 50, 100, 250]) AS threshold FROM {sql.reportable_units(min_payment=0)})
          WHERE payment >= threshold GROUP BY threshold, market_place, segment, customer_site_id)
    GROUP BY 1, 2, 3"""


def band_moves_since_2025(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count site transitions between unit bands since the start of 2025."""
    return rentals.band_migration(
        *load_tables(spark, sf_dir, "rentals", "product_segments"), since="2025-01-01"
    )


BAND_MOVES_SINCE_2025_SQL = f"""
    SELECT market_place, segment, CASE WHEN earlier = 0 THEN 'none' ELSE {sql.unit_band("earlier")} END AS old_band,
           {sql.unit_band("units")} AS new_band, count(*) AS sites, sum(units - earlier)::BIGINT AS units_added
    FROM (SELECT market_place, segment, count(*) FILTER (start_date < '2025-01-01') AS earlier, count(*) AS units
          FROM {sql.reportable_units()} GROUP BY market_place, segment, customer_site_id)
    GROUP BY 1, 2, 3, 4"""


def ten_largest_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 sites by unit count per marketplace and segment, with site names and unit shares."""
    return rentals.largest_sites(
        *load_tables(spark, sf_dir, "rentals", "product_segments", "customer_sites")
    )


TEN_LARGEST_SITES_SQL = f"""
    SELECT u.market_place, segment, site_rank, customer_site_id, site_name, unit_count, unit_share
    FROM (SELECT *, unit_count / sum(unit_count) OVER peers AS unit_share,
                 (row_number() OVER (peers ORDER BY unit_count DESC, customer_site_id))::INT AS site_rank
          FROM {sql.SITE_UNITS} WINDOW peers AS (PARTITION BY market_place, segment)) u
    LEFT JOIN customer_sites USING (customer_site_id) WHERE site_rank <= 10"""


def ownership_heads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the root of each site's ownership hierarchy, handling arbitrary depth and cycles."""
    return rentals.find_root_sites(load_table(spark, sf_dir, "customer_sites"))


OWNERSHIP_HEADS_SQL = """
    WITH RECURSIVE walks AS (
        SELECT customer_site_id, [customer_site_id] AS visited, parent_site_id AS upcoming FROM customer_sites
        UNION ALL
        SELECT w.customer_site_id, list_append(visited, upcoming), s.parent_site_id
        FROM walks w JOIN customer_sites s ON s.customer_site_id = upcoming WHERE NOT list_contains(visited, upcoming)
    ), longest AS (
        SELECT *, list_position(visited, upcoming) AS loop_start FROM walks
        QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY customer_site_id)
    )
    SELECT customer_site_id, coalesce(list_min(visited[loop_start:]), visited[-1]) AS head_site_id,
           (list_position(visited, head_site_id) - 1)::INT AS depth, loop_start IS NOT NULL AS looped
    FROM longest"""


def customer_group_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rental report's counts for customer groups, rolling up each site's units to its root owner."""
    return rentals.customer_group_cells(
        *load_tables(spark, sf_dir, "rentals", "product_segments", "customer_sites")
    )


CUSTOMER_GROUP_COUNTS_SQL = f"""
    SELECT market_place AS MARKET_PLACE, band AS Category, {sql.SEGMENT_COUNTS}
    FROM (SELECT market_place, segment, {sql.unit_band("count(*)")} AS band
          FROM {sql.reportable_units()} LEFT JOIN ({OWNERSHIP_HEADS_SQL}) USING (customer_site_id)
          GROUP BY market_place, segment, coalesce(head_site_id, customer_site_id))
    GROUP BY 1, 2"""


def returning_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count customers by nation, band of returned line items and part size class, using the rental report layout."""
    return sales.returns_report(
        *load_tables(spark, sf_dir, "lineitem", "orders", "customer", "nation", "part")
    )


RETURNING_CUSTOMERS_SQL = sql.report(
    f"""(SELECT n_name, p_size <= 25 AS is_small, {sql.unit_band("count(*)")} AS band
         FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
         JOIN nation ON c_nationkey = n_nationkey JOIN part ON l_partkey = p_partkey
         WHERE l_returnflag = 'R' AND {sql.no_nan("l_quantity")} >= 25 AND p_size IS NOT NULL
         GROUP BY n_name, is_small, c_custkey)""",
    "n_name",
    ("n_name", "Category"),
    "count(*) FILTER (is_small) AS small_size, count(*) FILTER (NOT is_small) AS large_size, count(*) AS Grand_Total",
)
