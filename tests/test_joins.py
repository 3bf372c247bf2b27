import math
import random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tallyband.operators import balance, join, join_balanced
from tests.compare import assert_rows, get_query_plan


def compute_reference_join(left, right, how, match_missing=True):
    def keys_match(a, b):
        return a == b and (match_missing or a is not None)

    rows = [(a, x, y) for a, x in left for b, y in right if keys_match(a, b)]
    if how in ("left", "outer"):
        rows += [
            (a, x, None) for a, x in left if not any(keys_match(a, b) for b, _ in right)
        ]
    if how in ("right", "outer"):
        rows += [
            (b, None, y) for b, y in right if not any(keys_match(a, b) for a, _ in left)
        ]
    return rows


@pytest.fixture(params=["broadcast", "salted", "balanced"])
def any_join(request, monkeypatch, as_if_large):
    """Return the join function for each strategy: broadcast, salted and balanced."""
    if request.param == "salted":
        monkeypatch.setattr(balance, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(balance, "SAMPLE_SHARE", 1.0)
        monkeypatch.setattr(balance, "HOT_KEY_MIN_ROWS", 0)
    return join_balanced if request.param == "balanced" else join


@pytest.mark.parametrize("match_missing", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_joins_match_nested_loop_reference(table, any_join, how, match_missing):
    rng = random.Random(1)
    left_rows = [(rng.choice([1, 1, 1, None, None, 2, 3, 4, 5]), i) for i in range(200)]
    right_rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (2, None),
        (9, "d"),
        (9, "d"),
    ]
    input_dfs = table("k int, x int", *left_rows), table(
        "k bigint, y string", *right_rows
    )
    assert_rows(
        any_join(*input_dfs, "k", how, match_missing=match_missing),
        compute_reference_join(left_rows, right_rows, how, match_missing),
    )


def test_nan_key_matches_null_and_negative_zero_matches_zero(table, any_join):
    left_df = table("k double, x int", (math.nan, 1), (-0.0, 2))
    right_df = table("k double, y int", (None, 3), (0.0, 4))
    assert_rows(any_join(left_df, right_df, "k"), [(None, 1, 3), (0.0, 2, 4)])


def test_null_matches_only_null_in_composite_key(table, any_join):
    left_df = table(
        "a string, b string, x int", ("p", None, 1), (None, "p", 2), ("p", "", 3)
    )
    right_df = table("b string, a string, y int", (None, "p", 4))
    assert_rows(any_join(left_df, right_df, ["a", "b"]), [("p", None, 1, 4)])


def test_suffixes_overlapping_columns_and_preserves_join_key_position(table):
    joined_df = join(
        table("v int, `k.1` int", (1, 7)),
        table("`k.1` int, v int, w int", (7, 2, 3)),
        "k.1",
    )
    assert joined_df.columns == ["v_x", "k.1", "v_y", "w"]
    assert_rows(joined_df, [(1, 7, 2, 3)])


def test_join_key_defaults_to_common_columns(table):
    joined_df = join(
        table("a int, b int, x int", (1, 1, 5), (1, 2, 6)),
        table("b int, a int, y int", (2, 1, 7)),
    )
    assert_rows(joined_df, [(1, 2, 6, 7)])


@pytest.mark.parametrize(
    ("right", "arguments", "message"),
    [
        ("k string", {"on": "k"}, "numeric in one table and text"),
        ("other int", {}, "share no column"),
        ("other int", {"on": "k"}, "No column named"),
        ("k int", {"on": "k", "how": "cross"}, "takes no join key"),
        ("k int", {"on": "k", "how": "semi"}, "Unknown kind"),
        ("k int, v int, v_x int", {"on": "k"}, "More than one"),
    ],
)
def test_rejects_invalid_joins(table, right, arguments, message):
    with pytest.raises(ValueError, match=message):
        join(table("k int, v int"), table(right), **arguments)


def test_cross_join_returns_cartesian_product(table):
    left_df = table("v int", (1,), (None,))
    right_df = table("v string", ("a",), ("a",), (None,))
    joined_df = join(left_df, right_df, how="cross")
    assert joined_df.columns == ["v_x", "v_y"]
    assert_rows(joined_df, [(a, b) for a in (1, None) for b in ("a", "a", None)])
    assert join(left_df, table("w int"), how="cross").isEmpty()


def test_cross_join_handles_inputs_above_broadcast_threshold(spark, table):
    row_count = balance.BROADCAST_ROWS + 1
    large_df = spark.range(0, row_count, 1, 3)
    assert (
        join(table("v int", (1,), (2,)), large_df, how="cross").count() == 2 * row_count
    )
    joined_df = join(large_df, large_df, how="cross")
    assert "Broadcast" not in get_query_plan(joined_df)
    assert tuple(
        joined_df.agg(count("*"), count_if(col("id_x") == col("id_y"))).first()
    ) == (row_count**2, row_count)


def test_is_small_accounts_for_row_size(spark):
    assert balance.is_small(spark.range(balance.BROADCAST_ROWS))
    large_string = repeat(lit("x"), 2**20)
    assert not balance.is_small(spark.range(9).select(large_string.alias("text")))
    assert not balance.is_small(
        spark.range(9).select(array(large_string).alias("texts"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("facts_first", [True, False])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, facts_first, how):
    row_count = 600_000
    key = when(col("id") % 2 == 0, 7).otherwise(floor(col("id") / 2) % 50_000)
    facts_df = spark.range(0, row_count, 1, 16).select(key.alias("k"))
    lookup_df = spark.range(50_000).select(col("id").alias("k"), col("id").alias("v"))
    joined_df = (
        join(facts_df, lookup_df, "k", how)
        if facts_first
        else join(lookup_df, facts_df, "k", how)
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert sum(partition_sizes) == row_count
    assert max(partition_sizes) < row_count / 3


@pytest.mark.parametrize("match_missing", [True, False])
def test_left_row_appears_once_on_hash_collision_with_hot_key(
    table, any_join, match_missing
):
    left_df = table("a string, b string", ("p", None), (None, "p"))
    right_df = table("a string, b string, y int", *(("p", None, i) for i in range(3)))
    hot_key_rows = (
        [("p", None, i) for i in range(3)] if match_missing else [("p", None, None)]
    )
    assert_rows(
        any_join(left_df, right_df, ["a", "b"], "left", match_missing=match_missing),
        [*hot_key_rows, (None, "p", None)],
    )


def test_hot_key_salt_count_is_proportional_to_row_count(spark, configure):
    num_partitions = 200
    configure("spark.sql.shuffle.partitions", str(num_partitions))
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    keys_by_salt_count = balance.find_hot_keys(spark.range(6_000_000), key)
    assert sum(map(len, keys_by_salt_count.values())) == 101
    assert (
        keys_by_salt_count[max(keys_by_salt_count)] == [-1]
        and max(keys_by_salt_count) >= num_partitions
    )
    assert (
        sum(salt_count * len(keys) for salt_count, keys in keys_by_salt_count.items())
        <= 12 * num_partitions
    )
