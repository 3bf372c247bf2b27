"""Missing-value handling. Spark orders NaN above all other numbers, whereas reports treat it as missing."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DataType, DoubleType, FloatType

from tallyband.functions.names import col

# Strings that spreadsheets and statistics tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, raising a descriptive `ValueError` if the column does not exist."""
    for field in df.schema:
        if field.name.lower() == name.lower():
            return field.dataType
    raise ValueError(f"No column named {name!r} among {df.columns}")


def is_float_column(df: DataFrame, name: str) -> bool:
    return isinstance(get_column_type(df, name), (DoubleType, FloatType))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return a column of `df` with NaN replaced by null."""
    return (
        when(~isnan(col(name)), col(name)) if is_float_column(df, name) else col(name)
    )


def is_present(df: DataFrame, name: str) -> Column:
    """Return whether the column is neither null nor NaN, in a form that supports Parquet predicate pushdown."""
    is_not_null = col(name).isNotNull()
    return is_not_null & ~isnan(col(name)) if is_float_column(df, name) else is_not_null


def markers_to_null(text: Column, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace strings that exactly match one of `markers` with null."""
    markers = list(markers)
    return when(~text.isin(markers), text) if markers else text
