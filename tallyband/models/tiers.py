"""Fit bands and tiers with k-means, initialized from the manually defined ones.

Spark's KMeans does not accept initial centroids, and initializing from the current bands keeps the fit reproducible
and never worse than that baseline. Each iteration is a single aggregation that returns one row per centroid.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    struct,
    when,
)

from tallyband.functions.bands import Bands
from tallyband.functions.names import col
from tallyband.operators import aggregate, group_size
from tallyband.plans.rentals import MIN_PAYMENT, UNIT_BANDS, with_payment
from tallyband.storage import stage_table

Centres = Mapping[int, Sequence[float]]


def nearest_centre(features: Sequence[Column], centroids: Centres) -> Column:
    """Return the cluster ID of the nearest centroid, breaking ties by lowest ID."""
    cluster_ids = sorted(centroids)
    distances = [
        reduce(add, ((x - c) * (x - c) for x, c in zip(features, centroids[i])))
        for i in cluster_ids
    ]
    min_distance = least(*distances, lit(math.inf))
    return coalesce(
        *(
            when(distance == min_distance, i)
            for i, distance in zip(cluster_ids, distances)
        )
    )


def refit_bands(
    df: DataFrame, column: str, initial_centroids: Sequence[float], passes: int = 10
) -> DataFrame:
    """Refit band centroids with k-means on a log scale. `initial_centroids` are given on the original scale.

    The column must be positive and finite. Returns each band's `centre`, plus the `rows`, `low` and `high` of the
    values assigned to it in the last iteration. An empty band keeps its previous centroid.
    """
    if passes < 1:
        raise ValueError("Refitting takes at least one pass")
    value = col(column)
    log_value = F.col("_log")
    weight = F.col("_copies")
    value_counts = stage_table(
        group_size(df, column, "_copies").withColumn("_log", log(value))
    )

    def compute_band_stats(centroids: Centres) -> DataFrame:
        return value_counts.groupBy(
            nearest_centre([log_value], centroids).alias("band_no")
        ).agg(
            (F.sum(log_value * weight) / F.sum(weight)).alias("mean_log"),
            F.sum(weight).alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )

    centroids = {
        band_no: [math.log(amount)]
        for band_no, amount in enumerate(initial_centroids, start=1)
    }
    for _ in range(passes - 1):
        new_centroids = centroids | {
            band.band_no: [band.mean_log]
            for band in compute_band_stats(centroids).collect()
        }
        if new_centroids == centroids:
            break
        centroids = new_centroids

    band_array = array(
        *(
            struct(lit(band_no), lit(centroid))
            for band_no, (centroid,) in centroids.items()
        )
    )
    all_bands = df.sparkSession.tvf.inline(band_array).toDF("band_no", "old_log")
    return all_bands.join(compute_band_stats(centroids), "band_no", "left").select(
        "band_no",
        exp(coalesce("mean_log", "old_log")).alias("centre"),
        coalesce("rows", lit(0)).alias("rows"),
        "low",
        "high",
    )


def refine_tiers(
    points: DataFrame,
    features: Sequence[Column],
    tier: Column,
    *,
    tolerance: float = 0.01
) -> Column:
    """Refine a tier assignment with k-means until at most a `tolerance` fraction of points would be reassigned.

    Each iteration reduces the within-cluster sum of squares, so the loop is guaranteed to converge.
    """

    def update_centroids(new_tier: Column, old_tier: Column) -> tuple[Centres, bool]:
        """Return the centroids of the new tiers and whether the reassigned fraction is within tolerance."""
        aggs = array(*map(avg, features)).alias("mean"), count("*").alias("size")
        stats = (
            points.groupBy(new_tier.alias("number"))
            .agg(*aggs, count_if(new_tier != old_tier).alias("moved"))
            .collect()
        )
        within_tolerance = sum(row.moved for row in stats) <= tolerance * sum(
            row.size for row in stats
        )
        return {row.number: row.mean for row in stats}, within_tolerance

    centroids, _ = update_centroids(tier, tier)
    while centroids:
        nearest_tier = nearest_centre(features, centroids)
        centroids, converged = update_centroids(nearest_tier, tier)
        if converged:
            break
        tier = nearest_tier
    return tier


def site_tiers(rentals: DataFrame) -> DataFrame:
    """Cluster sites by log unit count and log mean payment, with one tier per unit band."""
    paid_rentals = with_payment(rentals, finite_only=True).filter(
        F.col("payment") >= MIN_PAYMENT
    )
    measures = {"units": ("payment", "size"), "mean_payment": ("payment", "mean")}
    sites = aggregate(paid_rentals, "customer_site_id", measures)
    points = stage_table(
        sites.withColumns({"_x": log("units"), "_y": log("mean_payment")})
    )
    num_ranges = len(UNIT_BANDS.ranges)
    initial_tier = Bands(
        UNIT_BANDS.ranges, range(1, num_ranges + 1), num_ranges + 1
    ).label(F.col("units"))
    return points.select(
        *sites.columns,
        refine_tiers(points, [F.col("_x"), F.col("_y")], initial_tier).alias("tier")
    )
