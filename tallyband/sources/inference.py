"""Infer column types for schemaless exports, taking every value into account.

Each value maps to a bitmask of compatible types, and a column's mask is the bitwise AND of those. This is an
ordinary aggregate, so inference takes one pass and shuffles one integer per column. Dates remain strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, count, when

from tallyband.functions.names import col
from tallyband.functions.parsing import NUMBER_PATTERN, parse_boolean, parse_integer
from tallyband.sources.deliveries import SourceFiles

INFERENCE_SAMPLE_SIZE = 1_000

_BOOLEAN, _BIGINT, _DOUBLE = 1, 2, 4


def inferred_type(column: Column) -> Column:
    """Build an aggregate that returns the first of boolean, bigint, double and string to fit all non-null values.

    An all-null column is inferred as double.
    """
    type_mask = (
        when(
            parse_integer(column).isNotNull() & ~column.contains("."), _BIGINT | _DOUBLE
        )
        .when(column.rlike(NUMBER_PATTERN), _DOUBLE)
        .when(parse_boolean(column).isNotNull(), _BOOLEAN)
        .when(column.isNotNull(), 0)
    )
    common_mask = bit_and(type_mask)
    return (
        when(common_mask == _BOOLEAN, "boolean")
        .when(common_mask == (_BIGINT | _DOUBLE), "bigint")
        .when(common_mask == 0, "string")
        .otherwise("double")
    )


def _infer_column_types(texts: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    row_count, *types = texts.agg(
        count("*"), *(inferred_type(col(name)) for name in columns)
    ).first()
    return dict(zip(columns, types)) if row_count else dict.fromkeys(columns, "void")


def infer_types(texts: DataFrame) -> dict[str, str]:
    """Infer the column types of an all-string DataFrame. Empty input gives 'void', which coerces to any type.

    A single plain-text value makes a column a string, so columns inferred as string from a sample skip the full scan.
    """
    types = _infer_column_types(texts.limit(INFERENCE_SAMPLE_SIZE), texts.columns)
    unresolved_columns = [name for name, dtype in types.items() if dtype != "string"]
    return (
        types | _infer_column_types(texts, unresolved_columns)
        if unresolved_columns
        else types
    )


def infer_file_types(source_files: SourceFiles) -> DataFrame:
    """Infer column types per accepted file, with counts of each column's present and missing values."""
    return (
        source_files.cells()
        .groupBy("file_name", "column_no", "column_name")
        .agg(
            inferred_type(F.col("value")).alias("inferred_type"),
            count("value").alias("present_cells"),
            (F.max("record_count") - count("value")).alias("missing_cells"),
        )
    )
