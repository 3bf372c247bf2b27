"""Row filters that treat both null and NaN as missing. Chain them to combine conditions with AND."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyband.functions.missing import is_present
from tallyband.functions.names import col

COMPARISONS = {
    ">=": operator.ge,
    "<=": operator.le,
    ">": operator.gt,
    "<": operator.lt,
    "==": operator.eq,
    "!=": operator.ne,
}


def _is_missing(value: Any) -> bool:
    return value is None or value != value


def filter_rows(df: DataFrame, column: str, comparison: str, value: Any) -> DataFrame:
    """Keep rows that satisfy `column <comparison> value`.

    Missing values compare unequal to everything, so `!=` keeps them and the other five comparisons drop them.
    """
    if comparison not in COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; use one of {', '.join(COMPARISONS)}"
        )
    if _is_missing(value):
        return df.filter(lit(comparison == "!="))
    predicate = COMPARISONS[comparison](col(column), lit(value))
    has_value = is_present(df, column)
    return df.filter(
        predicate | ~has_value if comparison == "!=" else predicate & has_value
    )


def filter_in(df: DataFrame, column: str, values: Iterable[Any]) -> DataFrame:
    """Keep rows where `column` is in `values`. Include None to also match missing values."""
    values = list(values)
    predicate = col(column).isin([value for value in values if not _is_missing(value)])
    return df.filter(
        predicate | ~is_present(df, column)
        if any(map(_is_missing, values))
        else predicate
    )


def filter_between(df: DataFrame, column: str, low: Any, high: Any) -> DataFrame:
    """Keep rows where `column` is between `low` and `high`, inclusive."""
    return filter_rows(filter_rows(df, column, ">=", low), column, "<=", high)


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.filter(
        reduce(operator.and_, (is_present(df, name) for name in columns), lit(True))
    )
