"""Exact order statistics, such as medians, for groups of any size.

Rows are first aggregated to value counts. The distinct values are then sorted into blocks regardless of group
boundaries, so a large group spans many tasks. A value's rank is its rank within the block plus the size of the
preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, least, when

from tallyband.functions.missing import nan_to_null
from tallyband.functions.names import cols
from tallyband.operators.grouping import filter_missing_keys
from tallyband.operators.joins import join_balanced
from tallyband.operators.ordering import BLOCK, sort_into_blocks


class RankedValue(NamedTuple):
    """A distinct value occupying zero-based sorted positions `start` to `end - 1` in a group of `size` values."""

    value: Column
    start: Column
    end: Column
    size: Column

    def at(self, position: Column) -> Column:
        """Return an aggregate expression that selects the group's value at `position`."""
        return F.max(when((self.start <= position) & (position < self.end), self.value))

    def copies_between(self, start: Column, end: Column) -> Column:
        """Count this value's occurrences in positions `start` to `end - 1`, or return null if there are none."""
        overlap = least(self.end, end) - greatest(self.start, start)
        return when(overlap > 0, overlap)


RankRule = Callable[[RankedValue], Column]


def value_count(ranked: RankedValue) -> Column:
    """Return the number of non-missing values in the group."""
    return F.max(ranked.size)


def quantile(probability: float) -> RankRule:
    """Return a rule that computes a quantile by linear interpolation between the two nearest values."""
    if not 0 <= probability <= 1:
        raise ValueError("A quantile lies between 0 and 1")

    def compute_quantile(ranked: RankedValue) -> Column:
        position = (ranked.size - 1) * float(probability)
        lower = ranked.at(floor(position)).cast("double")
        upper = ranked.at(ceil(position)).cast("double")
        weight = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return compute_quantile


median = quantile(0.5)


def aggregate_ranked(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules: Mapping[str, RankRule],
    *,
    keep_missing_keys: bool = False
) -> DataFrame:
    """Return one row per group with a column per rule. Missing values are not ranked, but their groups are kept."""
    group_cols = cols(keys)
    block_cols = cols([*keys, BLOCK])
    values_df = filter_missing_keys(
        df, keys, keep_missing_keys=keep_missing_keys
    ).withColumn("_value", nan_to_null(df, column))
    value_counts = values_df.groupBy(*group_cols, "_value").agg(
        count("_value").alias("_copies")
    )
    blocks = sort_into_blocks(value_counts, [*group_cols, col("_value")])

    group_window = Window.partitionBy(*group_cols)
    block_stats = blocks.groupBy(*block_cols).agg(F.sum("_copies").alias("_held"))
    block_stats = block_stats.select(
        *block_cols,
        (F.sum("_held").over(group_window.orderBy(BLOCK)) - col("_held")).alias(
            "_earlier"
        ),
        F.sum("_held").over(group_window).alias("_size"),
    )

    running_window = (
        Window.partitionBy(*block_cols)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = join_balanced(blocks, block_stats, [*keys, BLOCK])
    ranked_df = ranked_df.withColumn(
        "_end", col("_earlier") + F.sum("_copies").over(running_window)
    )
    ranked = RankedValue(
        col("_value"), col("_end") - col("_copies"), col("_end"), col("_size")
    )
    return ranked_df.groupBy(*group_cols).agg(
        *(rule(ranked).alias(name) for name, rule in rules.items())
    )
