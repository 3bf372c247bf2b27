"""Data profiling checks that diagnose dropped rows, join fan-out and split groups in a report."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    get,
    lit,
    min_by,
    pandas_udf,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyband.functions.missing import is_float_column, get_column_type, nan_to_null
from tallyband.functions.names import col
from tallyband.operators.aggregates import aggregate, group_size
from tallyband.operators.joins import join, join_balanced
from tallyband.storage import stage_table


def _as_text(df: DataFrame, name: str) -> Column:
    """Serialize a column to strings that are equal if and only if the original values are equal."""
    value = nan_to_null(df, name)
    if isinstance(get_column_type(df, name), (ArrayType, MapType, StructType)):
        return to_json(value)
    # Adding zero normalizes -0.0 to 0.0.
    return (value + 0.0 if is_float_column(df, name) else value).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, missing count, distinct count and mode frequency in a single scan."""
    unpivoted_df = df.select(
        posexplode(array(*(_as_text(df, name) for name in df.columns))).alias(
            "column_no", "value"
        )
    )
    value_counts = unpivoted_df.groupBy("column_no", "value").agg(
        count("*").alias("rows")
    )
    placeholder_df = df.sparkSession.range(0, len(df.columns), 1, 1).select(
        F.col("id").cast("int").alias("column_no"), lit(0).alias("rows")
    )
    is_missing = F.col("value").isNull()
    row_count = F.col("rows")
    return (
        value_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "column_no").alias("column_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_missing, row_count).otherwise(0)).alias("missing_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_missing, 0).otherwise(row_count)).alias("top_count"),
        )
    )


def lookup_coverage(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Return the lookup coverage status of every join key in either table, including null.

    'unmapped' keys drop fact rows from a report, 'conflicting' and 'repeated' keys duplicate them, and 'unused'
    keys are harmless. Both sides are aggregated by key before the join.
    """
    fact_counts = group_size(fact_df, key, "fact_rows", keep_missing_keys=True)
    lookup_counts = aggregate(
        lookup_df,
        key,
        {"lookup_rows": (label, "size"), "label_count": (label, "nunique")},
        keep_missing_keys=True,
    )
    counts = join_balanced(fact_counts, lookup_counts, key, "outer").select(
        col(key).cast("string").alias("key_text"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("fact_rows", "lookup_rows", "label_count")
        ),
    )
    status = (
        when(F.col("lookup_rows") == 0, "unmapped")
        .when(F.col("label_count") > 1, "conflicting")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("fact_rows") == 0, "unused")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def _normalize_spellings(spellings: pd.Series) -> pd.Series:
    return spellings.map(
        lambda text: unicodedata.normalize("NFC", text.strip(" ")).lower()
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find labels that differ from another only in leading or trailing spaces, case or Unicode form.

    Each variant is returned with its `rows` count and `usual_spelling`, the most frequent variant.
    Spark has no Unicode normalization, so a pandas UDF normalizes the labels after they are deduplicated.
    """
    spelling_counts = group_size(df, column, "rows").withColumn(
        "_folded", pandas_udf(_normalize_spellings, "string")(col(column))
    )
    variant_window = Window.partitionBy("_folded")
    variants_df = spelling_counts.withColumns(
        {
            "usual_spelling": min_by(
                col(column), struct(-F.col("rows"), col(column))
            ).over(variant_window),
            "_spellings": count("*").over(variant_window),
        }
    )
    return variants_df.where(F.col("_spellings") > 1).select(
        col(column), "rows", "usual_spelling"
    )


def unify_spellings(df: DataFrame, column: str) -> DataFrame:
    """Standardize each label to its most frequent spelling variant without dropping or duplicating rows."""
    spelling_lookup = stage_table(
        spelling_variants(df, column).select(
            col(column), F.col("usual_spelling").alias("_usual")
        )
    )
    return (
        join(df, spelling_lookup, column, "left")
        .withColumn(column, coalesce("_usual", col(column)))
        .drop("_usual")
    )
