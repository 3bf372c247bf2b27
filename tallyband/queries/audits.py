"""Data quality and reconciliation queries for the reports and their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyband.jobs.intake import validate_rentals
from tallyband.operators import lookup_coverage, profile_columns, spelling_variants
from tallyband.plans import billing_audits
from tallyband.plans.rentals import PAYMENT_TEXT
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import load_table, load_tables
from tallyband.storage import create_scratch_folder


def quarantined_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rentals that the rental report would silently drop, with the rejection reason for each."""
    tables = load_tables(spark, sf_dir, "rentals", "product_segments")
    quarantined = validate_rentals(*tables, create_scratch_folder(spark)).quarantined
    return quarantined.select(
        "customer_site_id", "market_place", "product_code", PAYMENT_TEXT, "reason"
    )


_SEGMENT_MATCH_SUBQUERY = "SELECT 1 FROM product_segments s WHERE s.product_code IS NOT DISTINCT FROM r.product_code"

QUARANTINED_RENTALS_SQL = f"""
    SELECT customer_site_id, market_place, product_code, equipment_rental_payment_month, reason
    FROM (SELECT *, CASE WHEN payment IS NULL THEN 'bad_amount'
                         WHEN NOT EXISTS ({_SEGMENT_MATCH_SUBQUERY}) THEN 'unknown_product'
                         WHEN payment < 25 THEN 'below_threshold'
                         WHEN market_place IS NULL OR customer_site_id IS NULL THEN 'missing_key'
                         WHEN NOT EXISTS ({_SEGMENT_MATCH_SUBQUERY} AND segment IN ('Seg 1-3', 'Seg 4-6')) THEN 'other_segment'
                    END AS reason
          FROM {sql.rentals()} r)
    WHERE reason IS NOT NULL"""


def reconciled_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile input bill counts with the billing report totals for each province."""
    return billing_audits.reconciliation(
        *load_tables(spark, sf_dir, "bills", "age_ranges")
    )


_AGE_RANGE_MATCH_CLAUSE = (
    "FROM age_ranges a WHERE a.age_range_id IS NOT DISTINCT FROM b.age_range_id"
)

RECONCILED_BILLS_SQL = f"""
    WITH matched AS (
        SELECT *, (SELECT count(*) {_AGE_RANGE_MATCH_CLAUSE}) AS matches,
               (SELECT count(*) {_AGE_RANGE_MATCH_CLAUSE} AND age_range_label IN ('Adult', 'Child', 'Elderly')) AS listed
        FROM {sql.bills()} b
    ), classed AS (
        SELECT *, CASE WHEN amount IS NULL THEN 1 WHEN matches = 0 THEN 2 WHEN amount < 1000 THEN 3
                       WHEN province IS NULL THEN 4 WHEN listed = 0 THEN 5 ELSE 6 END AS fate
        FROM matched
    )
    SELECT province, count(*) AS rows_in, count(*) FILTER (fate = 1) AS bad_amount,
           count(*) FILTER (fate = 2) AS unknown_age, count(*) FILTER (fate = 3) AS below_threshold,
           count(*) FILTER (fate = 4) AS no_province, count(*) FILTER (fate = 5) AS other_label,
           count(*) FILTER (fate = 6) AS counted, coalesce(sum(listed) FILTER (fate = 6), 0)::BIGINT AS report_total
    FROM classed GROUP BY province"""


def bills_between_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the bills per province that default to the top band because they fall in a gap between ranges."""
    return billing_audits.band_gaps(*load_tables(spark, sf_dir, "bills", "age_ranges"))


BILLS_BETWEEN_BANDS_SQL = f"""
    SELECT province, count(*) AS top_band, count(*) FILTER (amount < 5001) AS lower_gap,
           count(*) FILTER (amount > 9999 AND amount < 10000) AS upper_gap,
           count(*) FILTER (amount < 10000) / count(*) AS gap_share
    FROM {sql.reportable_bills()} WHERE band = '3.10k +' GROUP BY province"""


def bills_drawn_for_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of up to 20 bills per province and amount band."""
    return billing_audits.audit_sample(load_table(spark, sf_dir, "bills"))


BILLS_DRAWN_FOR_AUDIT_SQL = f"""
    SELECT row_no, province, Bill_Amt_Cat,
           (row_number() OVER (stratum ORDER BY sha256('audit:' || row_no)))::INT AS draw_no,
           amount, count(*) OVER stratum AS stratum_rows
    FROM (SELECT *, {sql.AMOUNT_BAND} AS Bill_Amt_Cat FROM {sql.bills()} WHERE amount >= 1000 AND province IS NOT NULL)
    WINDOW stratum AS (PARTITION BY province, Bill_Amt_Cat) QUALIFY draw_no <= 20"""


def lookup_key_statuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the join keys of both fact/lookup pairs as unmapped, conflicting, repeated, unused or ok."""

    def compute_coverage(
        fact_table: str, lookup_table: str, join_key: str, label_col: str
    ) -> DataFrame:
        coverage = lookup_coverage(
            *load_tables(spark, sf_dir, fact_table, lookup_table), join_key, label_col
        )
        return coverage.select(lit(lookup_table).alias("lookup_name"), "*")

    product_coverage = compute_coverage(
        "rentals", "product_segments", "product_code", "segment"
    )
    return product_coverage.unionByName(
        compute_coverage("bills", "age_ranges", "age_range_id", "age_range_label")
    )


LOOKUP_KEY_STATUSES_SQL = """
    SELECT lookup_name, key_text, count(*) FILTER (is_fact) AS fact_rows, count(*) FILTER (NOT is_fact) AS lookup_rows,
           count(DISTINCT meaning) AS label_count,
           CASE WHEN lookup_rows = 0 THEN 'unmapped' WHEN label_count > 1 THEN 'conflicting'
                WHEN lookup_rows > 1 THEN 'repeated' WHEN fact_rows = 0 THEN 'unused' ELSE 'ok' END AS status
    FROM (SELECT 'product_segments', product_code, segment, false FROM product_segments
          UNION ALL SELECT 'product_segments', product_code, NULL, true FROM rentals
          UNION ALL SELECT 'age_ranges', age_range_id::VARCHAR, age_range_label, false FROM age_ranges
          UNION ALL SELECT 'age_ranges', age_range_id::VARCHAR, NULL, true FROM bills
         ) AS t(lookup_name, key_text, meaning, is_fact)
    GROUP BY lookup_name, key_text"""


def marketplace_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return marketplace spelling variants that split a report group, with the most frequent spelling of each."""
    variants = spelling_variants(load_table(spark, sf_dir, "rentals"), "market_place")
    return variants.withColumnRenamed("rows", "rental_rows")


MARKETPLACE_SPELLINGS_SQL = """
    SELECT *, first(market_place) OVER (alike ORDER BY rental_rows DESC, market_place) AS usual_spelling
    FROM (SELECT market_place, count(*) AS rental_rows FROM rentals WHERE market_place IS NOT NULL GROUP BY 1)
    WINDOW alike AS (PARTITION BY lower(nfc_normalize(trim(market_place, ' ')))) QUALIFY count(*) OVER alike > 1"""


def rental_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each rentals column: missing count, distinct count and frequency of the most common value."""
    return profile_columns(load_table(spark, sf_dir, "rentals"))


RENTAL_COLUMN_PROFILE_SQL = f"""
    WITH texts AS (
        SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE ({sql.no_nan("uptime")} + 0 AS uptime) FROM rentals)
    ), counts AS (
        SELECT column_name, cell, count(*) AS n
        FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY 1, 2
    )
    SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(max(n) FILTER (cell IS NULL), 0) AS missing_count,
           count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
    FROM (DESCRIBE rentals) LEFT JOIN counts USING (column_name) GROUP BY 1"""
