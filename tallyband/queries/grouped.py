"""Aggregation queries grouped by site, patient, hospital or marketplace."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, floor, when

from tallyband.functions.dates import month_start
from tallyband.functions.parsing import finite_or_null
from tallyband.operators import (
    SortedRule,
    aggregate,
    aggregate_ranked,
    approx_distinct_rollup,
    approx_percentiles,
    group_size,
    heavy_hitters,
    number_rows,
)
from tallyband.operators.ranks import RankedValue, median, value_count
from tallyband.plans.billing import MIN_AMOUNT, with_amount
from tallyband.plans.rentals import with_payment
from tallyband.queries import sql_parts as sql
from tallyband.sources.catalog import load_table

# Multiplying many fractions underflows into the subnormal range, where the result depends on multiplication order.
UNDERFLOW_THRESHOLD = 1e-300

_HOSPITAL_KEYS = ("province", "hospital")
_GROUP_BY_HOSPITAL = (
    "WHERE province IS NOT NULL AND hospital IS NOT NULL GROUP BY province, hospital"
)
_GROUP_BY_SITE = "WHERE customer_site_id IS NOT NULL GROUP BY customer_site_id"
_GROUP_BY_PATIENT = "WHERE patient_id IS NOT NULL GROUP BY patient_id"


def _load_finite_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_amount(load_table(spark, sf_dir, "bills"), finite_only=True)


def _load_finite_rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_payment(load_table(spark, sf_dir, "rentals"), finite_only=True)


def site_product_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rental units per site and product."""
    return group_size(
        load_table(spark, sf_dir, "rentals"),
        ["customer_site_id", "product_code"],
        "units",
    )


SITE_PRODUCT_UNITS_SQL = """
    SELECT customer_site_id, product_code, count(*) AS units FROM rentals
    WHERE customer_site_id IS NOT NULL AND product_code IS NOT NULL GROUP BY 1, 2"""


def hospital_field_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure completeness per hospital: total bills and counts of non-missing patient IDs and covered shares."""
    aggregations = {
        "bill_rows": ("hospital", "count"),
        "with_patient": ("patient_id", "count"),
        "with_cover": ("covered_share", "count"),
    }
    return aggregate(load_table(spark, sf_dir, "bills"), _HOSPITAL_KEYS, aggregations)


HOSPITAL_FIELD_COUNTS_SQL = f"""
    SELECT province, hospital, count(*) AS bill_rows, count(patient_id) AS with_patient,
           count({sql.no_nan("covered_share")}) AS with_cover
    FROM bills {_GROUP_BY_HOSPITAL}"""


def site_payment_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and sum monthly payments per marketplace and site."""
    aggregations = {
        "payment_count": ("payment", "count"),
        "payment_total": ("payment", "sum"),
    }
    return aggregate(
        _load_finite_rentals(spark, sf_dir),
        ["market_place", "customer_site_id"],
        aggregations,
    )


SITE_PAYMENT_TOTALS_SQL = f"""
    SELECT market_place, customer_site_id, count(payment) AS payment_count, coalesce(sum(payment), 0) AS payment_total
    FROM {sql.rentals(finite=True)} WHERE market_place IS NOT NULL AND customer_site_id IS NOT NULL GROUP BY 1, 2"""


def hospital_age_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean amount and mean covered share per hospital and age range."""
    bills = _load_finite_bills(spark, sf_dir).withColumn(
        "covered_share", finite_or_null(col("covered_share"))
    )
    aggregations = {
        "mean_amount": ("amount", "mean"),
        "mean_covered": ("covered_share", "mean"),
    }
    return aggregate(bills, [*_HOSPITAL_KEYS, "age_range_id"], aggregations)


HOSPITAL_AGE_MEANS_SQL = f"""
    SELECT province, hospital, age_range_id, avg(amount) AS mean_amount,
           avg(covered_share) FILTER (isfinite(covered_share)) AS mean_covered
    FROM {sql.bills(finite=True)}
    WHERE province IS NOT NULL AND hospital IS NOT NULL AND age_range_id IS NOT NULL GROUP BY 1, 2, 3"""


def site_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum uptime, start date and product code per site."""
    aggregations = {
        "min_uptime": ("uptime", "min"),
        "max_uptime": ("uptime", "max"),
        "first_start": ("start_date", "min"),
        "last_start": ("start_date", "max"),
        "min_code": ("product_code", "min"),
        "max_code": ("product_code", "max"),
    }
    return aggregate(
        load_table(spark, sf_dir, "rentals"), "customer_site_id", aggregations
    )


SITE_EXTREMES_SQL = f"""
    SELECT customer_site_id, min({sql.no_nan("uptime")}) AS min_uptime, max({sql.no_nan("uptime")}) AS max_uptime,
           min(start_date) AS first_start, max(start_date) AS last_start,
           min(product_code) AS min_code, max(product_code) AS max_code
    FROM rentals {_GROUP_BY_SITE}"""


def hospital_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact distinct counts of patients and bills per hospital."""
    aggregations = {
        "patients": ("patient_id", "nunique"),
        "distinct_bills": ("bill_id", "nunique"),
    }
    return aggregate(load_table(spark, sf_dir, "bills"), _HOSPITAL_KEYS, aggregations)


HOSPITAL_DISTINCT_COUNTS_SQL = f"""
    SELECT province, hospital, count(DISTINCT patient_id) AS patients, count(DISTINCT bill_id) AS distinct_bills
    FROM bills {_GROUP_BY_HOSPITAL}"""


def market_median_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median payment per marketplace, regardless of group size."""
    aggregations = {"payment_count": value_count, "median_payment": median}
    return aggregate_ranked(
        _load_finite_rentals(spark, sf_dir), ["market_place"], "payment", aggregations
    )


MARKET_MEDIAN_PAYMENTS_SQL = f"""
    SELECT market_place, count(payment) AS payment_count, median(payment) AS median_payment
    FROM {sql.rentals(finite=True)} WHERE market_place IS NOT NULL GROUP BY 1"""


def hospital_amount_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sample variance, standard deviation and standard error of bill amounts per hospital."""
    aggregations = {
        f"amount_{agg_name}": ("amount", agg_name)
        for agg_name in ("count", "var", "std", "sem")
    }
    return aggregate(_load_finite_bills(spark, sf_dir), _HOSPITAL_KEYS, aggregations)


HOSPITAL_AMOUNT_SPREAD_SQL = f"""
    SELECT province, hospital, count(amount) AS amount_count, var_samp(amount) AS amount_var,
           stddev_samp(amount) AS amount_std, stddev_samp(amount) / sqrt(count(amount)) AS amount_sem
    FROM {sql.bills(finite=True)} {_GROUP_BY_HOSPITAL}"""


def hospital_amount_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the bias-corrected skewness of bill amounts per hospital."""
    aggregations = {
        "amount_count": ("amount", "count"),
        "amount_skew": ("amount", "skew"),
    }
    return aggregate(_load_finite_bills(spark, sf_dir), _HOSPITAL_KEYS, aggregations)


HOSPITAL_AMOUNT_SKEW_SQL = f"""
    SELECT province, hospital, count(amount) AS amount_count,
           CASE WHEN count(amount) < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0
                ELSE skewness(amount) END AS amount_skew
    FROM {sql.bills(finite=True)} {_GROUP_BY_HOSPITAL}"""


def site_joint_uptime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the joint probability that all units at a site are up, ignoring uptimes outside [0, 1]."""
    uptime = col("uptime")
    joint_uptime = col("joint_uptime")
    rentals = load_table(spark, sf_dir, "rentals").withColumn(
        "factor", when(uptime.between(0, 1), uptime)
    )
    aggregations = {
        "factor_count": ("factor", "count"),
        "joint_uptime": ("factor", "prod"),
    }
    sites = aggregate(rentals, "customer_site_id", aggregations)
    return sites.withColumn(
        "joint_uptime",
        when(joint_uptime < UNDERFLOW_THRESHOLD, 0.0).otherwise(joint_uptime),
    )


SITE_JOINT_UPTIME_SQL = f"""
    SELECT customer_site_id, count(factor) AS factor_count,
           CASE WHEN product(factor) < 1e-300 THEN 0 ELSE coalesce(product(factor), 1) END AS joint_uptime
    FROM (SELECT *, CASE WHEN uptime BETWEEN 0 AND 1 THEN uptime END AS factor FROM rentals) {_GROUP_BY_SITE}"""


def site_renewals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether any and whether all of each site's contracts auto-renew."""
    aggregations = {
        "any_renews": ("auto_renew", "any"),
        "all_renew": ("auto_renew", "all"),
    }
    return aggregate(
        load_table(spark, sf_dir, "rentals"), "customer_site_id", aggregations
    )


SITE_RENEWALS_SQL = f"""
    SELECT customer_site_id, count(*) FILTER (auto_renew) > 0 AS any_renews,
           count(*) FILTER (NOT auto_renew) = 0 AS all_renew
    FROM rentals {_GROUP_BY_SITE}"""


def patient_first_and_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first and last non-missing hospital and covered share per patient, in source row order."""
    aggregations = {
        "first_hospital": ("hospital", "first"),
        "last_hospital": ("hospital", "last"),
        "first_covered": ("covered_share", "first"),
        "last_covered": ("covered_share", "last"),
    }
    return aggregate(
        load_table(spark, sf_dir, "bills"),
        "patient_id",
        aggregations,
        order_by="row_no",
    )


PATIENT_FIRST_AND_LAST_SQL = f"""
    SELECT patient_id, first(hospital ORDER BY row_no) FILTER (hospital IS NOT NULL) AS first_hospital,
           last(hospital ORDER BY row_no) FILTER (hospital IS NOT NULL) AS last_hospital,
           first(covered_share ORDER BY row_no) FILTER (NOT isnan(covered_share)) AS first_covered,
           last(covered_share ORDER BY row_no) FILTER (NOT isnan(covered_share)) AS last_covered
    FROM bills {_GROUP_BY_PATIENT}"""


def patient_extreme_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row numbers of each patient's minimum and maximum bill amounts."""
    aggregations = {
        "min_row_no": ("amount", "idxmin"),
        "max_row_no": ("amount", "idxmax"),
    }
    return aggregate(
        with_amount(load_table(spark, sf_dir, "bills")),
        "patient_id",
        aggregations,
        order_by="row_no",
    )


PATIENT_EXTREME_BILLS_SQL = f"""
    SELECT patient_id, first(row_no ORDER BY amount, row_no) FILTER (amount IS NOT NULL) AS min_row_no,
           first(row_no ORDER BY amount DESC, row_no) FILTER (amount IS NOT NULL) AS max_row_no
    FROM {sql.bills()} {_GROUP_BY_PATIENT}"""


def _trimmed_mean(amount: RankedValue) -> Column:
    trim_count = floor(amount.size / 10)
    retained_count = amount.copies_between(trim_count, amount.size - trim_count)
    return F.sum(amount.value * retained_count) / F.sum(retained_count)


def hospital_trimmed_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean amount per hospital with a custom aggregation that trims 10% from each tail."""
    aggregation = SortedRule(_trimmed_mean, "double")
    return aggregate(
        _load_finite_bills(spark, sf_dir),
        _HOSPITAL_KEYS,
        {"trimmed_mean": ("amount", aggregation)},
    )


HOSPITAL_TRIMMED_MEANS_SQL = f"""
    SELECT province, hospital, avg(amount) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean
    FROM (SELECT *, row_number() OVER (PARTITION BY province, hospital ORDER BY amount NULLS LAST) AS place,
                 count(amount) OVER (PARTITION BY province, hospital) AS n
          FROM {sql.bills(finite=True)}) {_GROUP_BY_HOSPITAL}"""


def ordered_patient_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bills per province and patient, and assign row numbers ordered by those keys."""
    counts = group_size(
        load_table(spark, sf_dir, "bills"), ["province", "patient_id"], "bill_rows"
    )
    return number_rows(counts, [asc("province"), asc("patient_id")])


ORDERED_PATIENT_COUNTS_SQL = """
    SELECT row_number() OVER (ORDER BY province, patient_id) AS line_no, province, patient_id, count(*) AS bill_rows
    FROM bills WHERE province IS NOT NULL AND patient_id IS NOT NULL GROUP BY province, patient_id"""


def estimated_patient_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct patient counts per province and month, with province and grand totals."""
    bills = load_table(spark, sf_dir, "bills").withColumn(
        "billing_month", month_start(col("billed_at"))
    )
    totals = approx_distinct_rollup(bills, ["province", "billing_month"], "patient_id")
    return totals.withColumnsRenamed(
        {"rows": "bill_rows", "distinct_values": "approx_patients"}
    )


def estimated_band_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of reportable amounts per province as candidate band boundaries."""
    bills = _load_finite_bills(spark, sf_dir).filter(col("amount") >= MIN_AMOUNT)
    percentiles = approx_percentiles(
        bills, ["province"], "amount", [25, 50, 75, 90, 99]
    )
    return percentiles.select("province", "percent", "rows", "value").toDF(
        "province", "pct", "bill_rows", "edge"
    )


def dominant_site_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the site and product pairs that account for at least 0.2% of all units, with approximate counts."""
    frequent_pairs = heavy_hitters(
        load_table(spark, sf_dir, "rentals"),
        ["customer_site_id", "product_code"],
        0.002,
    )
    return frequent_pairs.withColumnsRenamed(
        {"approx_rows": "approx_units", "total_rows": "total_units"}
    )
