"""Named group-by aggregations. Missing values are skipped, and partial aggregation runs before the shuffle."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    nanvl,
    product,
    skewness,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)
from pyspark.sql.types import BooleanType

from tallyband.functions.missing import get_column_type, nan_to_null
from tallyband.functions.names import col, cols, as_name_list, require_distinct_names
from tallyband.operators.group_rules import GroupRule
from tallyband.operators.grouping import group_by, filter_missing_keys
from tallyband.operators.joins import join_balanced
from tallyband.operators.ranks import RankRule, aggregate_ranked, median


def _zero_if_constant(value: Column, statistic: Column, min_count: int) -> Column:
    """Force the statistic to 0 for constant groups, since merging partial moments introduces floating-point error."""
    return when(
        count(value) >= min_count,
        when(F.min(value) == F.max(value), 0.0).otherwise(statistic),
    )


def _variance(value: Column) -> Column:
    return nanvl(_zero_if_constant(value, var_samp(value), 2), lit(None))


def _skewness(value: Column) -> Column:
    n = count(value).cast("double")
    bias_corrected = try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    return nanvl(_zero_if_constant(value, bias_corrected, 3), lit(None))


PLAIN_REDUCERS: dict[str, Callable[[Column], Column]] = {
    "size": lambda value: count("*"),
    "count": count,
    "nunique": count_distinct,
    "sum": lambda value: coalesce(F.sum(value), lit(0)),
    "prod": lambda value: coalesce(product(value), lit(1.0)),
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "var": _variance,
    "std": lambda value: sqrt(_variance(value)),
    "sem": lambda value: sqrt(try_divide(_variance(value), count(value))),
    "skew": _skewness,
    "any": lambda value: coalesce(bool_or(value.cast("boolean")), lit(False)),
    "all": lambda value: coalesce(bool_and(value.cast("boolean")), lit(True)),
}

# These reducers take the value and the row number. Ties for the min or max value resolve to the earliest row.
ORDERED_REDUCERS: dict[str, Callable[[Column, Column], Column]] = {
    "first": lambda value, idx: min_by(value, when(value.isNotNull(), idx)),
    "last": lambda value, idx: max_by(value, when(value.isNotNull(), idx)),
    "idxmin": lambda value, idx: min_by(
        idx, when(value.isNotNull(), struct(value, idx))
    ),
    "idxmax": lambda value, idx: max_by(
        idx, when(value.isNotNull(), struct(value, bitwise_not(idx)))
    ),
}

RANKED_REDUCERS: dict[str, RankRule] = {"median": median, "quantile": median}

_ARITHMETIC_REDUCERS = ("sum", "prod", "mean", "var", "std", "sem", "skew")


def _builtin_aggregate(
    df: DataFrame, column: str, reducer: str, order_by: str | None
) -> Column:
    value = nan_to_null(df, column)
    if reducer in ORDERED_REDUCERS:
        if order_by is None:
            raise ValueError(
                f"Tables have no row order of their own, so {reducer!r} needs order_by"
            )
        return ORDERED_REDUCERS[reducer](value, col(order_by))
    if reducer in _ARITHMETIC_REDUCERS and get_column_type(df, column) == BooleanType():
        value = value.cast("int")
    return PLAIN_REDUCERS[reducer](value)


def aggregate(
    df: DataFrame,
    keys: str | Sequence[str],
    measures: Mapping[str, tuple[str, str | GroupRule]],
    *,
    order_by: str | None = None,
    keep_missing_keys: bool = False,
    sort: bool = False,
) -> DataFrame:
    """Aggregate to one row per group, with a column for each `name: (column, reducer)` in `measures`.

    A reducer is either the name of a built-in reducer above or a `GroupRule`. `order_by` names the integer column
    that defines row order. If `sort` is set, the result is sorted by the grouping keys.
    """
    keys = as_name_list(keys)
    supported = [*PLAIN_REDUCERS, *ORDERED_REDUCERS, *RANKED_REDUCERS]
    if not measures:
        raise ValueError("Name at least one measure")
    for _, reducer in measures.values():
        if not isinstance(reducer, GroupRule) and reducer not in supported:
            raise ValueError(
                f"{reducer!r} does not reduce a group to one value; use a GroupRule or one of {supported}"
            )
    require_distinct_names([*keys, *measures])

    valid_df = filter_missing_keys(df, keys, keep_missing_keys=keep_missing_keys)
    agg_dfs, single_pass_aggs = [], []
    for name, (column, reducer) in measures.items():
        if isinstance(reducer, GroupRule):
            agg_dfs.append(reducer.reduce(valid_df, keys, column, name, order_by))
        elif reducer in RANKED_REDUCERS:
            agg_dfs.append(
                aggregate_ranked(
                    valid_df,
                    keys,
                    column,
                    {name: RANKED_REDUCERS[reducer]},
                    keep_missing_keys=True,
                )
            )
        else:
            single_pass_aggs.append(
                _builtin_aggregate(valid_df, column, reducer, order_by).alias(name)
            )
    if single_pass_aggs:
        agg_dfs.append(valid_df.groupBy(*cols(keys)).agg(*single_pass_aggs))
    result = reduce(lambda a, b: join_balanced(a, b, keys), agg_dfs).select(
        cols([*keys, *measures])
    )
    return (
        result.orderBy(*(key.asc_nulls_last() for key in cols(keys)))
        if sort
        else result
    )


def group_size(
    df: DataFrame,
    keys: str | Sequence[str],
    output_col: str,
    *,
    keep_missing_keys: bool = False,
) -> DataFrame:
    """Count the rows in each group."""
    return group_by(df, as_name_list(keys), keep_missing_keys=keep_missing_keys).agg(
        count("*").alias(output_col)
    )
