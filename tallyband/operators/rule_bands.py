"""Banding driven by a rules table, so bands can be updated without a code change."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log1p,
    min_by,
    sequence,
    signum,
    struct,
    when,
)

from tallyband.functions.bands import Bands
from tallyband.functions.missing import nan_to_null
from tallyband.functions.names import cols
from tallyband.operators.columns import bind_columns
from tallyband.operators.joins import join, join_balanced
from tallyband.storage import stage_table

RULE_COLUMNS = ("rule_no", "scheme", "low_value", "high_value", "band_label")

# Maximum number of rules to inline as CASE expressions; more would exceed Spark's codegen size limits.
INLINE_RULES = 250


def _count_by_interval(
    rows: DataFrame, keys: Sequence[str], rules: list[Row]
) -> DataFrame:
    """Count rows per key and interval between consecutive rule boundaries. `_value` is the interval's lower bound."""
    boundaries = {rule.low_value for rule in rules} | {
        math.nextafter(rule.high_value, math.inf) for rule in rules
    }
    splits = sorted({-math.inf, 0.0, math.inf} | boundaries)
    value = col("_value")
    # Adding zero normalizes -0.0 to 0.0. Infinity gets its own index, as the last bucket also holds finite values.
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(rows.withColumn("_value", value + 0.0))
    interval_index = when(value == math.inf, len(splits) - 1).otherwise(
        col("_bucket").cast("int")
    )
    counts = bucketed_df.groupBy(*cols(keys), interval_index.alias("_stretch")).agg(
        count("*").alias("_rows")
    )
    return counts.withColumn("_value", get(lit(splits), "_stretch"))


def _count_inline(
    rows: DataFrame, keys: Sequence[str], rules: list[Row], default: str
) -> DataFrame:
    """Pre-aggregate rows once for all schemes, then label the counts with one CASE expression per scheme."""
    rules_by_scheme = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: rule.rule_no):
        rules_by_scheme[rule.scheme].append(rule)
    label_exprs = []
    for scheme, scheme_rules in rules_by_scheme.items():
        bands = Bands(
            [(rule.low_value, rule.high_value) for rule in scheme_rules],
            [rule.band_label for rule in scheme_rules],
            default,
        )
        label_exprs.append(
            struct(
                lit(scheme).alias("scheme"),
                bands.label(col("_value")).alias("band_label"),
            )
        )
    return _count_by_interval(rows, keys, rules).select(
        *cols(keys), "_rows", inline(array(*label_exprs))
    )


def _cell(value: Column) -> Column:
    """Map a value to a logarithmic bin. Bins preserve value order, and there are fewer than 1,000 of them."""
    return floor(signum(value) * log1p(least(F.abs(value), lit(1e12))) * 16)


def _count_by_join(
    rows: DataFrame, keys: Sequence[str], rules: DataFrame, default: str
) -> DataFrame:
    """Count rows per band using a binned range join on distinct values. Unmatched values get the default band."""
    value_counts = stage_table(
        rows.groupBy(*cols(keys), "_value").agg(count("*").alias("_rows"))
    )
    valid_rules = rules.filter(col("low_value") <= col("high_value"))
    binned_rules = valid_rules.withColumn(
        "_cell", explode(sequence(_cell(col("low_value")), _cell(col("high_value"))))
    )
    candidates = join(
        value_counts.withColumn("_cell", _cell(col("_value"))),
        binned_rules,
        "_cell",
        match_missing=False,
    )
    labelled_df = (
        candidates.filter(col("_value").between(col("low_value"), col("high_value")))
        .groupBy("scheme", *cols(keys), "_value", "_rows")
        .agg(min_by("band_label", "rule_no").alias("band_label"))
    )
    band_counts = stage_table(
        labelled_df.groupBy("scheme", *cols(keys), "band_label").agg(
            F.sum("_rows").alias("_rows")
        )
    )

    group_sizes = value_counts.groupBy(*cols(keys)).agg(F.sum("_rows").alias("_size"))
    matched_counts = band_counts.groupBy("scheme", *cols(keys)).agg(
        F.sum("_rows").alias("_taken")
    )
    scheme_groups = join(group_sizes, rules.select("scheme").distinct(), how="cross")
    unmatched_counts = join_balanced(
        scheme_groups, matched_counts, ["scheme", *keys], "left"
    ).select(
        "scheme",
        *cols(keys),
        lit(default).alias("band_label"),
        (col("_size") - coalesce("_taken", lit(0))).alias("_rows"),
    )
    return band_counts.unionByName(unmatched_counts.filter(col("_rows") > 0))


def count_by_rules(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules: DataFrame,
    output_col: str,
    *,
    default: str = "unbanded"
) -> DataFrame:
    """Count rows per scheme, key and band. Every row is counted exactly once per scheme.

    A row's band comes from the scheme's lowest `rule_no` whose inclusive range contains the value; a missing
    bound is treated as unbounded. Missing and unmatched values get the default band.
    """
    rules = bind_columns(rules, RULE_COLUMNS).select(*RULE_COLUMNS)
    rules = rules.withColumns(
        {
            "low_value": coalesce(nan_to_null(rules, "low_value"), lit(-math.inf)),
            "high_value": coalesce(nan_to_null(rules, "high_value"), lit(math.inf)),
        }
    )
    rows = df.select(
        *cols(keys), nan_to_null(df, column).cast("double").alias("_value")
    )
    collected_rules = rules.take(INLINE_RULES + 1)
    if 0 < len(collected_rules) <= INLINE_RULES:
        counts = _count_inline(rows, keys, collected_rules, default)
    else:
        counts = _count_by_join(rows, keys, rules, default)
    return counts.groupBy("scheme", *cols(keys), "band_label").agg(
        F.sum("_rows").alias(output_col)
    )
