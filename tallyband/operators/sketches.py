"""Approximate aggregations using fixed-size sketches. Only the sketches are shuffled, regardless of group size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    call_function,
    count,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from tallyband.functions.names import col, cols
from tallyband.operators.filters import drop_missing
from tallyband.operators.rollups import LEVEL, append_null_row

# 2^14 registers give a standard error of 0.8%.
REGISTER_BITS = 14

# Number of tasks that merge per-partition sketches before the final merge.
MERGE_TASKS = 64


def approx_distinct_rollup(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return exact `rows` and approximate `distinct_values` counts per group and at every rollup level.

    Totals merge the groups' HyperLogLog sketches, so a value that appears in several groups is counted once.
    Rows with a missing key or value are excluded. The grand total is always present.
    """
    group_sketches = (
        drop_missing(df, [*keys, column])
        .groupBy(*cols(keys))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(col(column), REGISTER_BITS).alias("_sketch"),
        )
    )
    rollup_df = (
        append_null_row(group_sketches, rows=0)
        .rollup(*cols(keys))
        .agg(
            bit_count(grouping_id()).alias(LEVEL),
            F.sum("rows").alias("rows"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("distinct_values"),
        )
    )
    filtered_df = rollup_df.filter((F.col("rows") > 0) | (F.col(LEVEL) == len(keys)))
    return filtered_df.select(LEVEL, *cols(keys), "rows", "distinct_values")


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    *,
    rank_error: float = 0.001
) -> DataFrame:
    """Return each group's exact `rows` and, per `percent`, an observed `value` within `rank_error` of that rank."""
    percentile_expr = percentile_approx(
        col(column),
        [percent / 100 for percent in percentiles],
        math.ceil(1 / rank_error),
    )
    grouped = drop_missing(df, [*keys, column]).groupBy(*cols(keys))
    summary_df = grouped.agg(
        count("*").alias("rows"),
        lit(list(percentiles)).alias("percent"),
        percentile_expr.alias("value"),
    )
    return summary_df.select(
        *cols(keys), "rows", inline(arrays_zip("percent", "value"))
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Find keys that account for at least `min_share` of the rows, with `approx_rows` and the exact `total_rows`.

    The frequent-items sketch's error is below a quarter of `min_share`, so every such key is returned and no key
    below half of `min_share` is. Rows with a missing key are excluded.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1")
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    keys_df = drop_missing(df, keys).select(cols(keys))
    items_df = keys_df.select(
        to_json(struct("*")).alias("item"),
        (spark_partition_id() % MERGE_TASKS).alias("task"),
    )
    partial_sketches = items_df.groupBy("task").agg(
        call_function(
            "approx_top_k_accumulate", F.col("item"), lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    merged_sketch = call_function(
        "approx_top_k_combine", F.col("sketch"), lit(max_items_tracked)
    )
    # The merge fails in a task with no input sketches. Grouping by a constant stops such tasks from emitting one.
    summary_df = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = summary_df.select(inline("top"), "total_rows").filter(
        F.col("count") >= 0.75 * min_share * F.col("total_rows")
    )
    parsed_df = frequent_items.withColumn("item", from_json("item", keys_df.schema))
    return parsed_df.select("item.*", F.col("count").alias("approx_rows"), "total_rows")
