"""Predict the segment of rentals whose product is missing or ambiguous in the lookup table.

The model is a logistic regression on the log payment and the target-encoded contract term. Rentals with the same
term and a payment in the same 1% bucket are aggregated into one weighted example per label, so training iterates
over a small table. The fitted coefficients are applied as a plain column expression.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, rint, when

from tallyband.functions.dates import is_before
from tallyband.models.effects import fit_effects
from tallyband.operators import aggregate, filter_in, group_size, join
from tallyband.plans.rentals import PAYMENT_TEXT, SEGMENTS, with_payment
from tallyband.storage import stage_table

LOG_PAYMENT_STEP = 0.01

# A small L2 penalty keeps the coefficients finite when the payment alone perfectly separates the segments.
PENALTY = 1e-4


def get_unambiguous_products(segments: DataFrame) -> DataFrame:
    """Return the product codes that map to exactly one reported segment, with that segment as `known_segment`."""
    aggregations = {"known_segment": ("segment", "min"), "other": ("segment", "max")}
    products = aggregate(
        filter_in(segments, "segment", SEGMENTS), "product_code", aggregations
    )
    return products.filter(col("known_segment") == col("other")).drop("other")


def _with_prediction(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add `predicted_segment` to `scoring_df`. If `train_df` contains only one segment, always predict it."""
    negative_class, positive_class = SEGMENTS
    payment_bucket = (rint(log("payment") / LOG_PAYMENT_STEP) * LOG_PAYMENT_STEP).alias(
        "log_payment"
    )
    is_positive = (col("known_segment") == positive_class).cast("double").alias("label")
    examples = stage_table(
        train_df.groupBy(payment_bucket, "term_months", is_positive).agg(
            count("*").alias("units")
        )
    )
    label, units = col("label"), col("units")
    (positive_rate,) = examples.agg(F.sum(label * units) / F.sum(units)).first()
    if positive_rate in (None, 0, 1):
        return scoring_df.withColumn(
            "predicted_segment",
            lit(positive_class if positive_rate else negative_class),
        )

    effects = fit_effects(
        examples, ["term_months"], label - positive_rate, units, "leaning"
    )
    assembler = VectorAssembler(
        inputCols=["log_payment", effects.name], outputCol="features"
    )
    regression = LogisticRegression(weightCol="units", regParam=PENALTY, tol=1e-4)
    model = regression.fit(assembler.transform(effects.add_to(examples)))
    payment_weight, term_weight = model.coefficients.toArray().tolist()
    margin = (
        model.intercept
        + payment_weight * log("payment")
        + term_weight * col(effects.name)
    )
    return effects.add_to(scoring_df).withColumn(
        "predicted_segment", when(margin > 0, positive_class).otherwise(negative_class)
    )


def predict_segments(
    rentals: DataFrame, segments: DataFrame, train_before: str
) -> DataFrame:
    """Train on rentals with a known segment loaded before the ISO date `train_before` and predict the rest.

    Returns one row per product code, payment text and term, with its `units` and `predicted_segment`. Rows with a
    `known_segment` were held out from training and can be used to measure accuracy.
    """
    paying = with_payment(rentals, finite_only=True).filter(col("payment") > 0)
    paying = paying.withColumnRenamed(PAYMENT_TEXT, "payment_text")
    joined = join(paying, get_unambiguous_products(segments), "product_code", "left")
    is_train = (
        col("known_segment").isNotNull() & is_before(col("loaded_at"), train_before)
    ).eqNullSafe(True)
    keys = ["product_code", "payment_text", "term_months"]
    scoring_df = group_size(
        joined.filter(~is_train),
        [*keys, "payment", "known_segment"],
        "units",
        keep_missing_keys=True,
    )
    return _with_prediction(joined.filter(is_train), scoring_df).select(
        *keys, "units", "known_segment", "predicted_segment"
    )
