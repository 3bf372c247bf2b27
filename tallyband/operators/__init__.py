"""Table operators: plain functions from DataFrames to a DataFrame, which compose with `DataFrame.transform`."""

from tallyband.operators.aggregates import aggregate, group_size
from tallyband.operators.changes import diff_tables, latest_per_key
from tallyband.operators.columns import (
    bind_columns,
    case_ranges,
    conform,
    normalize_columns,
    numeric_columns,
    row_total,
    select_columns,
    to_numeric,
    union_by_name,
)
from tallyband.operators.filters import (
    drop_missing,
    filter_between,
    filter_in,
    filter_rows,
)
from tallyband.operators.group_rules import GroupRule, MergeRule, SeriesRule, SortedRule
from tallyband.operators.hierarchy import resolve_heads
from tallyband.operators.joins import join, join_balanced
from tallyband.operators.ordering import number_rows, sort_hierarchy, top_per_group
from tallyband.operators.pivots import pivot_conditional, pivot_counts
from tallyband.operators.profiling import (
    lookup_coverage,
    profile_columns,
    spelling_variants,
    unify_spellings,
)
from tallyband.operators.ranks import aggregate_ranked
from tallyband.operators.rollups import label_totals, rollup, sum_levels
from tallyband.operators.rule_bands import count_by_rules
from tallyband.operators.sketches import (
    approx_distinct_rollup,
    approx_percentiles,
    heavy_hitters,
)

__all__ = [
    "GroupRule",
    "MergeRule",
    "SeriesRule",
    "SortedRule",
    "aggregate",
    "aggregate_ranked",
    "approx_distinct_rollup",
    "approx_percentiles",
    "bind_columns",
    "case_ranges",
    "conform",
    "count_by_rules",
    "diff_tables",
    "drop_missing",
    "filter_between",
    "filter_in",
    "filter_rows",
    "group_size",
    "heavy_hitters",
    "join",
    "join_balanced",
    "label_totals",
    "latest_per_key",
    "lookup_coverage",
    "normalize_columns",
    "number_rows",
    "numeric_columns",
    "pivot_conditional",
    "pivot_counts",
    "profile_columns",
    "resolve_heads",
    "rollup",
    "row_total",
    "select_columns",
    "sort_hierarchy",
    "spelling_variants",
    "sum_levels",
    "to_numeric",
    "top_per_group",
    "unify_spellings",
    "union_by_name",
]
