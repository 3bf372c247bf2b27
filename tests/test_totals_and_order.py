import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, nullif, when

from tallyband.operators import (
    count_by_rules,
    number_rows,
    pivot_conditional,
    pivot_counts,
    rollup,
    rule_bands,
    sort_hierarchy,
    sum_levels,
    top_per_group,
)
from tallyband.operators.ordering import BLOCK, sort_into_blocks
from tallyband.sources.catalog import SCHEMAS
from tests.compare import assert_rows, get_query_plan, collect_rows

GROUP_KEYS = ["g1", "g2"]


@pytest.fixture(scope="module")
def choices(table):
    return table(
        "g1 string, g2 string, v string",
        ("a", "x", "p"),
        ("b", "x", "r"),
        (None, "x", "p"),
        ("c", "x", None),
    )


def test_pivot_has_one_sorted_column_per_requested_value(choices):
    pivot_df = pivot_counts(choices, GROUP_KEYS, "v", ["q.1", "p", "p"])
    assert pivot_df.columns == ["g1", "g2", "p", "q.1", "Grand_Total"]
    assert_rows(pivot_df, [("a", "x", 1, 0, 1)])


def test_conditional_pivot_keeps_all_groups(choices):
    expected = [
        ("a", "x", 1, 0, 1),
        ("b", "x", 0, 0, 1),
        (None, "x", 1, 0, 1),
        ("c", "x", 0, 0, 0),
    ]
    assert_rows(pivot_conditional(choices, GROUP_KEYS, "v", ["p", "q"]), expected)


@pytest.mark.parametrize("values", [[], ["p", "P"], ["g1"]])
def test_pivot_rejects_empty_value_list_and_column_name_collisions(choices, values):
    with pytest.raises(ValueError):
        pivot_counts(choices, GROUP_KEYS, "v", values)


def test_null_key_is_included_in_grand_total_but_has_no_subtotal(table):
    df = table(
        "g1 string, g2 int, flag boolean, n int, x double",
        ("a", 7, True, 1, math.nan),
        (None, 8, True, 2, 0.5),
    )
    totals_df = rollup(
        df, GROUP_KEYS, detail=False, total_label="Sum", grand_total_label="All"
    )
    assert (
        totals_df.schema.simpleString()
        == "struct<total_level:int,g1:string,g2:string,n:bigint,x:double>"
    )
    assert_rows(totals_df, [(1, "a", "Sum", 1, 0.0), (2, "All", "Sum", 3, 0.5)])


def test_detail_rows_preserve_null_keys_and_keys_matching_total_labels(table):
    df = table(
        "g1 string, g2 string, n int", (None, None, 1), ("Grand Total", "Total", 2)
    )
    total_label_rows = [
        (0, "Grand Total", "Total", 2),
        (1, "Grand Total", "Total", 2),
        (2, "Grand Total", "Total", 3),
    ]
    assert_rows(rollup(df, GROUP_KEYS), [(0, None, None, 1), *total_label_rows])


def test_rollup_of_empty_input_has_zero_grand_total(table):
    assert_rows(
        rollup(table("g1 string, g2 string, n int"), GROUP_KEYS),
        [(2, "Grand Total", "Total", 0)],
    )


def test_rollup_with_three_keys_has_two_subtotal_levels(table):
    df = table("a int, b int, c int, n int", (1, 1, 1, 1), (1, None, 1, 10))
    expected = [
        (1, "1", "1", "Total", 1),
        (2, "1", "Total", "Total", 11),
        (3, "Grand Total", "Total", "Total", 11),
    ]
    assert_rows(rollup(df, ["a", "b", "c"], detail=False), expected)


def test_sum_levels_emits_grand_total_for_empty_section(table):
    df = table("s string, k string, n int", ("x", "a", 2))
    sections_df = table("s string", ("x",), ("y",), ("y",))
    expected = [("x", 0, "a", 2), ("x", 1, None, 2), ("y", 1, None, 0)]
    assert_rows(sum_levels(df, ["k"], within=["s"], sections=sections_df), expected)


def test_totals_sort_after_values_and_nulls(table, as_if_large):
    sorted_rows = [
        ("A", "z"),
        ("Z", "z"),
        ("Z", None),
        ("Z", "Total"),
        ("a", "b"),
        (None, "x"),
        ("Grand Total", "Total"),
    ]
    assert (
        collect_rows(
            sort_hierarchy(
                table("g1 string, g2 string", *reversed(sorted_rows)), GROUP_KEYS
            )
        )
        == sorted_rows
    )


def test_sort_hierarchy_supports_custom_labels_tiebreaker_and_row_numbers(
    table, as_if_large
):
    sorted_rows = [
        ("b", "Total", 2),
        ("b", "Total", 1),
        ("b", None, 0),
        ("b", "Sum", 3),
        ("All", "Sum", 3),
    ]
    df = table("g1 string, g2 string, n int", *reversed(sorted_rows))
    sorted_df = sort_hierarchy(
        df,
        GROUP_KEYS,
        then_by=[desc("n")],
        number_as="no",
        total_label="Sum",
        grand_total_label="All",
    )
    assert collect_rows(sorted_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are identical."""
    is_duplicate = col("id") % 2 == 0
    group_key = when(is_duplicate, 1).otherwise(nullif(col("id") % 5, lit(0)))
    return spark.range(0, 8_000, 1, 16).select(
        group_key.alias("g"), when(is_duplicate, 0).otherwise(F.hash("id")).alias("v")
    )


def test_rows_are_numbered_in_order_across_blocks(skewed, as_if_large):
    numbered_rows = collect_rows(number_rows(skewed.select("v"), [desc("v")]))
    assert numbered_rows == list(
        enumerate(sorted((v for _, v in collect_rows(skewed)), reverse=True), start=1)
    )


def test_row_numbers_restart_per_group_across_blocks(skewed, as_if_large):
    rows = collect_rows(skewed)
    expected = [
        (row_number, group_key, value)
        for group_key in {g for g, _ in rows}
        for row_number, value in enumerate(
            sorted(v for g, v in rows if g == group_key), start=1
        )
    ]
    assert_rows(number_rows(skewed, [asc("v")], within=["g"]), expected)


def test_duplicate_rows_are_split_across_blocks(skewed, as_if_large):
    block_sizes = dict(
        sort_into_blocks(skewed, [col("g"), col("v")]).groupBy(BLOCK).count().collect()
    )
    assert max(block_sizes.values()) < 8_000 / 4


def test_number_rows_handles_empty_input(skewed, as_if_large):
    assert number_rows(skewed.filter("g > 99"), [asc("v")]).isEmpty()
    assert number_rows(skewed.filter("g > 99"), [asc("v")], within=["g"]).isEmpty()


@pytest.mark.parametrize("count", [3, 1_500])
def test_returns_top_n_rows_per_group(skewed, as_if_large, count):
    rows = collect_rows(skewed)
    expected = [
        (rank, group_key, value)
        for group_key in {g for g, _ in rows}
        for rank, value in enumerate(
            sorted(v for g, v in rows if g == group_key)[:count], start=1
        )
    ]
    assert_rows(top_per_group(skewed, ["g"], [asc("v")], count, "rank"), expected)


def test_small_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_per_group(skewed, ["g"], [asc("v")], 3, "rank")
    )


@pytest.mark.parametrize("inline_rules", [250, 0])
def test_count_by_rules_matches_reference_implementation(
    table, monkeypatch, as_if_large, inline_rules
):
    monkeypatch.setattr(rule_bands, "INLINE_RULES", inline_rules)
    rules = [
        (30, "a", 700.0, 2_500.0, "wide"),
        (20, "a", 0.0, 800.0, "low"),
        (10, "a", 900.0, 400.0, "reversed"),
        (40, "a", -5.0, -1.0, "low"),
        (50, "b", None, -0.5, "refund"),
        (60, "b", 2e15, math.nan, "huge"),
        (70, "b", 5.0, 5.0, "unbanded"),
        (80, "c", 2.0, 1.0, "never"),
        (81, "c", math.inf, None, "infinite"),
        (82, "c", None, -math.inf, "bottomless"),
        (83, "c", -0.0, -0.0, "zero"),
    ]
    rng = random.Random(3)
    edge_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        5.0,
        700.0,
        800.0,
        2_500.0,
        2_500.01,
        1e15,
        3e15,
        -1.0,
    ]
    rows = [
        (rng.choice("xy"), value)
        for value in edge_values * 2 + [rng.uniform(-10, 3_000) for _ in range(300)]
    ]

    def get_expected_band(scheme, value):
        for _, rule_scheme, lower, upper, label in sorted(rules):
            if rule_scheme == scheme and value is not None and value == value:
                if not (lower is not None and value < lower) and not (
                    upper is not None and value > upper
                ):
                    return label
        return "unbanded"

    expected = Counter(
        (scheme, key, get_expected_band(scheme, value))
        for scheme in "abc"
        for key, value in rows
    )
    counts_df = count_by_rules(
        table("k string, v double", *rows),
        ["k"],
        "v",
        table(SCHEMAS["band_rules"], *rules),
        "n",
    )
    assert_rows(counts_df, [(*key, n) for key, n in expected.items()])
