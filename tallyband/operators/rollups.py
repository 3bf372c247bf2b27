"""Subtotals and grand totals, computed for all levels in one pass and one shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, grouping_id, lit, when

from tallyband.functions.missing import nan_to_null
from tallyband.functions.names import col, cols
from tallyband.operators.columns import numeric_columns, union_by_name

TOTAL = "Total"
GRAND_TOTAL = "Grand Total"
LEVEL = "total_level"


def append_null_row(df: DataFrame, **values: int) -> DataFrame:
    """Append a row that is null except for `values`. Without it, Spark emits no grand total for empty input."""
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    return union_by_name(df, placeholder_df)


def sum_levels(
    df: DataFrame,
    keys: Sequence[str],
    *,
    levels: Iterable[int] | None = None,
    within: Sequence[str] = (),
    sections: DataFrame | None = None,
) -> DataFrame:
    """Sum every numeric non-key column at the requested rollup levels (all levels by default).

    `total_level` is the number of rolled-up keys, which are null: 0 is detail and `len(keys)` is the grand total.
    Rows with a missing key are included in the detail and higher-level totals, but that key gets no subtotal.
    An empty sum is 0, and empty input still produces a grand total. With `within`, totals are computed per
    section, and `sections` can list the sections that get a grand total even if they have no rows.
    """
    num_keys = len(keys)
    group_keys = [*within, *keys]
    measures = [
        name
        for name in numeric_columns(df)
        if name.lower() not in {key.lower() for key in group_keys}
    ]
    input_df = df.select(
        *(nan_to_null(df, name).alias(name) for name in group_keys + measures),
        lit(True).alias("_data"),
    )
    if not within:
        input_df = append_null_row(input_df)
    elif sections is not None:
        input_df = union_by_name(input_df, sections)

    grouping_sets = [
        cols([*within, *keys[: num_keys - level]])
        for level in (range(num_keys + 1) if levels is None else levels)
    ]
    totals_df = input_df.groupingSets(grouping_sets, *cols(group_keys)).agg(
        bit_count(grouping_id()).alias(LEVEL),
        F.max("_data").alias("_data"),
        *(coalesce(F.sum(col(name)), lit(0)).alias(name) for name in measures),
    )
    level = F.col(LEVEL)
    has_required_keys = reduce(
        and_,
        (col(key).isNotNull() | (level >= num_keys - i) for i, key in enumerate(keys)),
    )
    filtered_df = totals_df.filter(
        (level == num_keys) | (F.col("_data") & ((level == 0) | has_required_keys))
    )
    return filtered_df.select(*cols(within), LEVEL, *cols(keys), *cols(measures))


def label_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    total_label: str = TOTAL,
    grand_total_label: str = GRAND_TOTAL,
) -> DataFrame:
    """Cast the keys to strings and replace rolled-up keys with total labels, based on `total_level`."""
    return df.withColumns(
        {
            key: when(
                F.col(LEVEL) >= len(keys) - i, total_label if i else grand_total_label
            ).otherwise(col(key).cast("string"))
            for i, key in enumerate(keys)
        }
    )


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    *,
    detail: bool = True,
    subtotals: bool = True,
    grand_total: bool = True,
    total_label: str = TOTAL,
    grand_total_label: str = GRAND_TOTAL,
) -> DataFrame:
    """Return labelled detail, subtotal and grand total rows.

    `total_level` distinguishes total rows from data whose keys happen to match the total labels.
    """
    level_flags = [detail, *[subtotals] * (len(keys) - 1), grand_total]
    levels = [level for level, is_enabled in enumerate(level_flags) if is_enabled]
    if not keys or not levels:
        raise ValueError("A rollup needs at least one key and one level")
    totals_df = sum_levels(df, keys, levels=levels)
    return label_totals(
        totals_df, keys, total_label=total_label, grand_total_label=grand_total_label
    )
