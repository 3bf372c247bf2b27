"""Queries that fit a model to the data and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyband.models.amounts import estimate_amounts
from tallyband.models.outliers import score_bills
from tallyband.models.segments import predict_segments
from tallyband.models.tiers import refit_bands, site_tiers
from tallyband.plans.billing import MIN_AMOUNT, with_amount
from tallyband.sources.catalog import load_table, load_tables

# Rows that arrived on or after this date are held out of training.
HOLDOUT_START_DATE = "2025-07-01"

# A typical amount for each of the billing report's manually defined bands.
TYPICAL_AMOUNTS = (3_000, 7_500, 15_000)


def refitted_amount_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the billing report's three amount bands to the distribution of reportable amounts."""
    bills = with_amount(load_table(spark, sf_dir, "bills"), finite_only=True).filter(
        col("amount") >= MIN_AMOUNT
    )
    bands = refit_bands(bills, "amount", TYPICAL_AMOUNTS)
    return bands.toDF(
        "band_no", "centre_amount", "bill_rows", "low_amount", "high_amount"
    )


def customer_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster sites into three tiers by unit count and payment level."""
    return site_tiers(load_table(spark, sf_dir, "rentals"))


def predicted_bill_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict amounts for bills with an unparseable amount and for the holdout set."""
    return estimate_amounts(load_table(spark, sf_dir, "bills"), HOLDOUT_START_DATE)


def proposed_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict segments for rentals that the product lookup cannot resolve and for the holdout set."""
    return predict_segments(
        *load_tables(spark, sf_dir, "rentals", "product_segments"), HOLDOUT_START_DATE
    )


def bill_oddness_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute outlier scores from each bill's amount, length of stay and coverage, given its hospital and age range."""
    return score_bills(load_table(spark, sf_dir, "bills"))
