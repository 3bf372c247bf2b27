"""Grouping key semantics: NaN keys are treated as missing, and rows with a missing key are dropped by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from tallyband.functions.missing import is_float_column, nan_to_null
from tallyband.functions.names import cols
from tallyband.operators.filters import drop_missing


def filter_missing_keys(
    df: DataFrame, keys: Sequence[str], *, keep_missing_keys: bool = False
) -> DataFrame:
    """Drop rows with a missing key or, with `keep_missing_keys`, keep them and normalize NaN keys to null."""
    if not keys:
        raise ValueError("Name at least one key to group by")
    if not keep_missing_keys:
        return drop_missing(df, keys)
    float_keys = {key: nan_to_null(df, key) for key in keys if is_float_column(df, key)}
    return df.withColumns(float_keys) if float_keys else df


def group_by(
    df: DataFrame, keys: Sequence[str], *, keep_missing_keys: bool = False
) -> GroupedData:
    """Apply `DataFrame.groupBy` with this module's handling of missing keys."""
    return filter_missing_keys(df, keys, keep_missing_keys=keep_missing_keys).groupBy(
        *cols(keys)
    )
