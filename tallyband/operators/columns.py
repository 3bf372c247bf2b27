"""Rename, select and derive columns. None of these operators shuffles or triggers a Spark job."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, NumericType, StringType

from tallyband.functions.bands import Bands
from tallyband.functions.missing import is_present, get_column_type, nan_to_null
from tallyband.functions.names import clean_name, col, cols, require_distinct_names
from tallyband.functions.parsing import finite_or_null, parse_as, parse_number


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces and slashes in column names with underscores, raising if the new names collide."""
    names = [clean_name(name) for name in df.columns]
    require_distinct_names(names)
    return df if names == df.columns else df.toDF(*names)


def bind_columns(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Normalize column names and rename matches to the exact names in `required_cols`, raising if any are missing.

    Matching ignores case and underscores, so an export's `Bill Amount` or `BillAmount` resolves to `bill_amount`.
    """

    def to_match_key(name: str) -> str:
        return name.replace("_", "").lower()

    df = normalize_columns(df)
    rename_map = {
        to_match_key(name): name for name in required_cols if name not in df.columns
    }
    names = [rename_map.get(to_match_key(name), name) for name in df.columns]
    require_distinct_names(names)
    missing_cols = [name for name in required_cols if name not in names]
    if missing_cols:
        raise ValueError(f"Missing columns {missing_cols}; the input has {df.columns}")
    return df.toDF(*names) if rename_map else df


def conform(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Resolve the columns in `schema` and cast them to their SQL types. A value that cannot be cast fails the job."""
    df = bind_columns(df, list(schema))

    def cast_or_fail(name: str, dtype: str) -> Column:
        value = (
            parse_as(col(name), dtype)
            if get_column_type(df, name) == StringType()
            else nan_to_null(df, name).try_cast(dtype)
        )
        error_msg = format_string(
            "%s holds %s, which is no %s",
            lit(name),
            col(name).cast("string"),
            lit(dtype),
        )
        return coalesce(value, when(is_present(df, name), raise_error(error_msg)))

    return df.withColumns(
        {
            name: cast_or_fail(name, dtype)
            for name, dtype in schema.items()
            if dict(df.dtypes)[name] != dtype
        }
    )


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, without deduplicating rows."""
    return df.select(cols(names))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding booleans."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def to_numeric(
    df: DataFrame,
    column: str,
    output_col: str | None = None,
    *,
    dtype: str = "double",
    finite_only: bool = False,
    nan_as_null: bool = False,
) -> DataFrame:
    """Parse amounts such as '1,200.50' in place or into a new column; unparsable values become null.

    Integer and double columns are only cast, which preserves predicate pushdown. For the same reason, NaN in a double
    column is left unchanged unless `nan_as_null` is set. Every operator in this package treats NaN as missing.
    """
    output_col = output_col or column
    if isinstance(get_column_type(df, column), (IntegralType, DoubleType)):
        value = nan_to_null(df, column) if nan_as_null else col(column)
        parsed = df.withColumn(
            output_col,
            value.cast(dtype) if dtype == "double" else value.try_cast(dtype),
        )
    else:
        # Spark inlines a plain expression into every downstream filter, which would parse each string several times.
        # Generators are not inlined, and exploding a single-element array yields exactly one row.
        parsed = df.withColumn(
            output_col, explode(array(parse_number(col(column), dtype)))
        )
    return (
        parsed.withColumn(output_col, finite_or_null(col(output_col)))
        if finite_only
        else parsed
    )


def case_ranges(
    df: DataFrame,
    column: str,
    bands: Bands,
    output_col: str,
    *,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Select the `keep` columns (all by default) and add the label of the band that `column` falls into."""
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() != output_col.lower()
    ]
    return df.select(
        *cols(passthrough_cols), bands.label(col(column)).alias(output_col)
    )


def row_total(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Sum the given columns row-wise, skipping missing values."""
    return df.withColumn(
        output_col,
        reduce(add, (coalesce(nan_to_null(df, name), lit(0)) for name in columns)),
    )


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )
