"""Pivots over explicit values. Conditional aggregation needs one shuffle, whereas `DataFrame.pivot` needs two."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, when

from tallyband.functions.missing import nan_to_null
from tallyband.functions.names import col, require_distinct_names
from tallyband.operators.columns import row_total
from tallyband.operators.filters import filter_in
from tallyband.operators.grouping import group_by

ROW_TOTAL = "Grand_Total"


def _pivot_column_names(
    values: Iterable[Any] | Mapping[Any, str], prefix: str, reserved: Sequence[str]
) -> dict[Any, str]:
    pivot_names = (
        values
        if isinstance(values, Mapping)
        else {value: str(value) for value in sorted(set(values))}
    )
    if not pivot_names:
        raise ValueError("List at least one value to pivot")
    pivot_names = {value: prefix + name for value, name in pivot_names.items()}
    require_distinct_names([*reserved, *pivot_names.values()])
    return pivot_names


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Iterable[Any] | Mapping[Any, str],
    *,
    weight: str | None = None,
    prefix: str = "",
    total: str = ROW_TOTAL,
) -> DataFrame:
    """Pivot `values` into zero-filled count columns per group and add a row total.

    A list produces columns in sorted order; a mapping sets their names and order. If `weight` is given, that
    column is summed instead. Rows with an unlisted value or a missing key are dropped, as are groups left empty.
    """
    pivot_names = _pivot_column_names(values, prefix, [*keys, total])

    def build_agg(value: Any) -> Column:
        if weight is None:
            return count_if(col(column) == value)
        return coalesce(
            F.sum(when(col(column) == value, nan_to_null(df, weight))), lit(0)
        )

    pivoted_df = group_by(filter_in(df, column, pivot_names), keys).agg(
        *(build_agg(v).alias(name) for v, name in pivot_names.items())
    )
    return row_total(pivoted_df, list(pivot_names.values()), total)


def pivot_conditional(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Iterable[Any] | Mapping[Any, str],
    *,
    prefix: str = "",
    total: str = ROW_TOTAL,
) -> DataFrame:
    """Count each of `values` per group, including groups with missing keys. The total also counts unlisted values."""
    pivot_names = _pivot_column_names(values, prefix, [*keys, total])
    return group_by(df, keys, keep_missing_keys=True).agg(
        *(
            count_if(col(column) == value).alias(name)
            for value, name in pivot_names.items()
        ),
        count(nan_to_null(df, column)).alias(total),
    )
