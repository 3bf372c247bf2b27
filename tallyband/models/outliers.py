"""Compute an outlier score for each bill relative to its peers in the same hospital and age range.

Amount, stay and cover are each converted to a z-score within the peer group. Peer statistics are leave-one-out, so
an extreme bill cannot mask itself by inflating the variance. They are also shrunk toward the global statistics, so a
bill with very few peers is effectively compared with all bills.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    when,
)

from tallyband.functions.parsing import finite_or_null
from tallyband.operators import join
from tallyband.plans.billing import with_amount
from tallyband.storage import stage_table

PEER_KEYS = ("province", "hospital", "age_range_id")
ASPECTS = ("amount", "stay", "cover")
PRIOR_BILLS = 10

# A variance below this is treated as floating-point noise among equal values.
MIN_VARIANCE = 1e-9


def _signed_log(value: Column) -> Column:
    """Apply a signed log transform, which compresses long tails and keeps refunds well separated from charges."""
    return signum(value) * log1p(F.abs(value))


def _deviation(feature: str, totals: dict[str, float]) -> Column:
    count_col, sum_col, squares_col = (
        f"{feature}_{moment}" for moment in ("count", "sum", "squares")
    )
    if not totals[count_col]:
        return lit(None).cast("double")
    value = col(f"{feature}_value")
    n_peers = col(count_col) - 1 + PRIOR_BILLS
    mean = (
        col(sum_col) - value + PRIOR_BILLS * totals[sum_col] / totals[count_col]
    ) / n_peers
    mean_square = (
        col(squares_col)
        - value * value
        + PRIOR_BILLS * totals[squares_col] / totals[count_col]
    ) / n_peers
    return (value - mean) / sqrt(greatest(mean_square - mean * mean, lit(MIN_VARIANCE)))


def score_bills(bills: DataFrame) -> DataFrame:
    """Return each bill's three z-scores, its overall `score` and its `most_unusual` feature.

    The score is the Euclidean norm of the z-scores. A missing value has a null z-score and does not contribute.
    """
    features = {
        "amount_value": _signed_log(col("amount")),
        "stay_value": _signed_log(col("stay_days").cast("double")),
        "cover_value": finite_or_null(col("covered_share")),
    }
    df = (
        with_amount(bills, finite_only=True)
        .withColumns(features)
        .select("row_no", *PEER_KEYS, "amount", *features)
    )
    moments = {}
    for feature in ASPECTS:
        value = col(f"{feature}_value")
        moments |= {
            f"{feature}_count": count(value),
            f"{feature}_sum": F.sum(value),
            f"{feature}_squares": F.sum(value * value),
        }
    peer_stats = stage_table(
        df.groupBy(*PEER_KEYS).agg(
            *(moment.alias(name) for name, moment in moments.items())
        )
    )
    totals = (
        peer_stats.agg(*(F.sum(name).alias(name) for name in moments)).first().asDict()
    )

    z_scores = {
        f"{feature}_deviation": _deviation(feature, totals) for feature in ASPECTS
    }
    abs_z_scores = [F.abs(name) for name in z_scores]
    max_abs_z = greatest(*abs_z_scores)
    most_unusual = coalesce(
        *(when(z == max_abs_z, feature) for feature, z in zip(ASPECTS, abs_z_scores))
    )
    return (
        join(df, peer_stats, PEER_KEYS)
        .withColumns(z_scores)
        .select(
            "row_no",
            *PEER_KEYS,
            "amount",
            *z_scores,
            sqrt(sum(coalesce(z * z, lit(0.0)) for z in abs_z_scores)).alias("score"),
            most_unusual.alias("most_unusual"),
        )
    )
