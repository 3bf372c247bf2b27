"""Distributed sorting and row numbering that never move a whole table or group into a single task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tallyband.functions.missing import is_present, nan_to_null
from tallyband.functions.names import col, cols
from tallyband.operators.joins import join
from tallyband.operators.rollups import GRAND_TOTAL, TOTAL
from tallyband.storage import checkpoint

BLOCK = "_block"
_POSITION_IN_BLOCK = "_place_in_block"
_INPUT_PARTITION = "_origin"

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def _with_input_partition(df: DataFrame) -> DataFrame:
    """Add each row's input partition ID. As the last sort key, it lets identical rows span multiple partitions."""
    return df.withColumn(_INPUT_PARTITION, spark_partition_id())


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort into numbered blocks of similar size, checkpointing to keep the boundaries stable."""
    blocks = (
        _with_input_partition(df)
        .repartitionByRange(*order_by, _INPUT_PARTITION)
        .drop(_INPUT_PARTITION)
        .sortWithinPartitions(*order_by)
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        blocks.withColumns({BLOCK: spark_partition_id(), _POSITION_IN_BLOCK: position})
    )


def _with_table_offsets(blocks: DataFrame) -> DataFrame:
    """Add the total row count of all preceding blocks. Only one count per block is collected to the driver."""
    num_blocks = blocks.rdd.getNumPartitions()
    if num_blocks <= 1:
        return blocks.withColumn("_offset", lit(0))
    block_sizes = dict(blocks.groupBy(BLOCK).count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(num_blocks)), initial=0
        )
    )
    return blocks.withColumn(
        "_offset", get(from_json(lit(json.dumps(offsets)), "array<bigint>"), BLOCK)
    )


def _with_group_offsets(blocks: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the offset that converts a block position to a group position, using one summary row per group and block."""
    stats = blocks.groupBy(*cols(within), BLOCK).agg(
        count("*").alias("_rows"), F.min(_POSITION_IN_BLOCK).alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*cols(within)).orderBy(BLOCK)
    ) - F.col("_rows")
    offsets = stats.select(
        *cols(within), BLOCK, (preceding_rows - F.col("_first")).alias("_offset")
    )
    return join(blocks, checkpoint(offsets), [*within, BLOCK])


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str = "line_no",
    *,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers in the given order, either globally or per `within` group."""
    blocks = sort_into_blocks(df, [*cols(within), *order_by])
    with_offsets = (
        _with_group_offsets(blocks, within) if within else _with_table_offsets(blocks)
    )
    return with_offsets.select(
        (F.col("_offset") + F.col(_POSITION_IN_BLOCK) + 1).alias(output_col),
        *cols(df.columns),
    )


def top_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    Up to the window group limit threshold, Spark limits each group to `n` rows per input partition before
    the shuffle, so even a skewed group shuffles few rows. Larger limits fall back to block-based numbering.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*cols(within)).orderBy(*order_by))
        return df.select(rank.alias(output_col), "*").filter(col(output_col) <= n)
    numbered = number_rows(df, order_by, output_col, within=within)
    return numbered.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("int")
    )


def sort_hierarchy(
    df: DataFrame,
    keys: Sequence[str],
    *,
    then_by: Sequence[Column] = (),
    number_as: str | None = None,
    total_label: str = TOTAL,
    grand_total_label: str = GRAND_TOTAL,
) -> DataFrame:
    """Sort so that each subtotal follows its group and grand totals come last. Totals are identified by label only.

    Each key sorts ascending, followed by missing values and then the total label. `then_by` breaks ties.
    If `number_as` is set, a 1-based row number column with that name is added.
    """
    row_type_cols, sort_keys = {}, []
    for depth, key in enumerate(keys):
        is_total = col(key).cast("string") == (
            total_label if depth else grand_total_label
        )
        # Precompute the row type as a column so it is not re-evaluated in every sort comparison.
        row_type_cols[f"_kind_{depth}"] = (
            when(is_total, 2).when(is_present(df, key), 0).otherwise(1)
        )
        sort_keys += [F.col(f"_kind_{depth}"), nan_to_null(df, key)]
    tagged_df = df.withColumns(row_type_cols)
    if number_as:
        return number_rows(tagged_df, [*sort_keys, *then_by], number_as).drop(
            *row_type_cols
        )
    return (
        _with_input_partition(tagged_df)
        .orderBy(*sort_keys, *then_by, _INPUT_PARTITION)
        .drop(*row_type_cols, _INPUT_PARTITION)
    )
