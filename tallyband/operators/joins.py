"""Joins with spreadsheet semantics.

Joins are null-safe by default, each join key appears once in the output, and overlapping non-key columns get a suffix.
The result has the left table's columns followed by the right table's non-key columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from tallyband.functions.missing import get_column_type, nan_to_null
from tallyband.functions.names import (
    col,
    cols,
    as_name_list,
    require_distinct_names,
    unused_prefix,
)
from tallyband.operators.balance import find_hot_keys, is_small, salt_count

JOIN_KINDS = ("inner", "left", "right", "outer")
SUFFIXES = ("_x", "_y")


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str] | None, how: str
) -> list[str]:
    if how not in JOIN_KINDS:
        raise ValueError(f"Unknown kind of join {how!r}")
    keys = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else as_name_list(on)
    )
    if not keys:
        raise ValueError("No key is given and the tables share no column name")
    for key in keys:
        types = (get_column_type(left, key), get_column_type(right, key))
        if any(isinstance(t, NumericType) for t in types) and any(
            isinstance(t, StringType) for t in types
        ):
            raise ValueError(
                f"Key {key!r} is numeric in one table and text in the other"
            )
    return keys


def _result_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[dict[str, str]]:
    """Map each side's non-key columns to their output names."""
    key_names = {key.lower() for key in keys}
    common_cols = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    rename_maps = []
    for df, suffix in zip((left, right), SUFFIXES):
        non_key_cols = [name for name in df.columns if name.lower() not in key_names]
        rename_maps.append(
            {
                name: name + suffix if name.lower() in common_cols else name
                for name in non_key_cols
            }
        )
    require_distinct_names([*keys, *rename_maps[0].values(), *rename_maps[1].values()])
    return rename_maps


class _JoinSides:
    """Both tables renamed so that they share no column, with keys of one type in which NaN is null."""

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        match_missing: bool,
    ):
        types = [get_column_type(left, key) for key in keys]
        if types != [get_column_type(right, key) for key in keys]:
            types = [
                field.dataType
                for field in left.select(cols(keys))
                .union(right.select(cols(keys)))
                .schema
            ]

        self.prefix = unused_prefix([*left.columns, *right.columns])

        def prepare_side(
            df: DataFrame, side: str, rename_map: dict[str, str]
        ) -> DataFrame:
            return df.select(
                *(
                    nan_to_null(df, key)
                    .cast(types[i])
                    .alias(f"{self.prefix}{side}_{i}")
                    for i, key in enumerate(keys)
                ),
                *(col(name).alias(new_name) for name, new_name in rename_map.items()),
            )

        self._left_names, self._right_names = _result_names(left, right, keys)
        self._left_columns = left.columns
        self._key_number = {key.lower(): i for i, key in enumerate(keys)}
        self.left = prepare_side(left, "left", self._left_names)
        self.right = prepare_side(right, "right", self._right_names)
        self.left_keys = [F.col(f"{self.prefix}left_{i}") for i in range(len(keys))]
        self.right_keys = [F.col(f"{self.prefix}right_{i}") for i in range(len(keys))]
        self.equal_keys = reduce(
            and_,
            (
                a.eqNullSafe(b) if match_missing else a == b
                for a, b in zip(self.left_keys, self.right_keys)
            ),
        )

    def result(self, joined: DataFrame, how: str) -> DataFrame:
        def resolve_left_column(name: str) -> Column:
            if name in self._left_names:
                return col(self._left_names[name])
            i = self._key_number[name.lower()]
            key = (
                self.left_keys[i]
                if how in ("inner", "left")
                else coalesce(self.left_keys[i], self.right_keys[i])
            )
            return key.alias(name)

        return joined.select(
            *map(resolve_left_column, self._left_columns),
            *cols(self._right_names.values()),
        )


def _partition_salt(key_hash: Column, hot_keys: dict[int, list[int]]) -> Column:
    """Derive the salt from the input partition ID, which, unlike a random salt, is stable across task retries."""
    return spark_partition_id() % salt_count(key_hash, hot_keys)


def _explode_salts(key_hash: Column, hot_keys: dict[int, list[int]]) -> Column:
    return explode(sequence(lit(0), salt_count(key_hash, hot_keys) - 1))


def _salted_join(sides: _JoinSides, how: str) -> DataFrame:
    """Run a shuffle join, salting hot keys on the skewed side and replicating the matching rows on the other side."""
    if sides.left.isStreaming:
        return sides.left.join(sides.right, sides.equal_keys, how)
    left_hash = xxhash64(*sides.left_keys)
    right_hash = xxhash64(*sides.right_keys)
    left_hot_keys = find_hot_keys(sides.left, left_hash)
    right_hot_keys = find_hot_keys(sides.right, right_hash)
    left = sides.left
    right = sides.right
    condition = sides.equal_keys
    left_salt_col = f"{sides.prefix}left_piece"
    right_salt_col = f"{sides.prefix}right_piece"
    if left_hot_keys:
        left = left.withColumn(left_salt_col, _partition_salt(left_hash, left_hot_keys))
        right = right.withColumn(
            f"{left_salt_col}_met", _explode_salts(right_hash, left_hot_keys)
        )
        condition &= F.col(left_salt_col) == F.col(f"{left_salt_col}_met")
    if right_hot_keys:
        right = right.withColumn(
            right_salt_col, _partition_salt(right_hash, right_hot_keys)
        )
        left = left.withColumn(
            f"{right_salt_col}_met", _explode_salts(left_hash, right_hot_keys)
        )
        condition &= F.col(right_salt_col) == F.col(f"{right_salt_col}_met")
    joined = left.join(right, condition, how)
    if how == "left" and right_hot_keys:
        # One replica of a left row may be unmatched while another matches, so find unmatched rows with an anti join.
        is_replicated = salt_count(left_hash, right_hot_keys) > 1
        salted_keys = (
            sides.right.filter(salt_count(right_hash, right_hot_keys) > 1)
            .select(sides.right_keys)
            .distinct()
        )
        unmatched = sides.left.filter(is_replicated).join(
            broadcast(salted_keys), sides.equal_keys, "anti"
        )
        matched = joined.filter(~is_replicated | F.col(right_salt_col).isNotNull())
        return matched.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product of both inputs without a shuffle.

    A side small enough to broadcast is collected into an array and exploded. Otherwise each partition pair is one task.
    """
    left_names, right_names = _result_names(left, right, [])
    left = left.toDF(*left_names.values())
    right = right.toDF(*right_names.values())
    for large_df, small_df in ((left, right), (right, left)):
        if is_small(small_df):
            small_rows = small_df.agg(
                collect_list(struct(*cols(small_df.columns)))
            ).scalar()
            return large_df.select("*", inline(small_rows)).select(
                cols(left.columns + right.columns)
            )
    return left.crossJoin(right.hint("shuffle_replicate_nl"))


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | None = None,
    how: str = "inner",
    *,
    match_missing: bool = True,
) -> DataFrame:
    """Join two DataFrames of any size, handling key skew on either side.

    `how` is inner, left, right, outer or cross. If `on` is omitted, all common columns are used as join keys.
    The right side's size is checked first: if small it is broadcast, and otherwise hot keys on both sides are salted.
    """
    if how == "cross":
        if on is not None:
            raise ValueError("A grid of all combinations takes no join key")
        return _cross_join(left, right)
    sides = _JoinSides(
        left, right, _validate_join_keys(left, right, on, how), match_missing
    )
    base_join_type = "left" if how in ("left", "outer") else "inner"
    left_keys_df = sides.left.select(sides.left_keys)
    if is_small(sides.right):
        lookup = broadcast(sides.right)
        joined = sides.left.join(lookup, sides.equal_keys, base_join_type)
        left_keys_df = left_keys_df.join(lookup, sides.equal_keys, "semi")
    else:
        joined = _salted_join(sides, base_join_type)
    if how in ("right", "outer"):
        # One replica of a right row may be unmatched while another matches, so find unmatched rows with an anti join.
        unmatched = sides.right.join(left_keys_df.distinct(), sides.equal_keys, "anti")
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return sides.result(joined, how)


def join_balanced(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | None = None,
    how: str = "inner",
    *,
    match_missing: bool = True,
) -> DataFrame:
    """Join unskewed inputs, such as aggregates. Skips the size and skew checks of `join`, so no job is triggered."""
    sides = _JoinSides(
        left, right, _validate_join_keys(left, right, on, how), match_missing
    )
    return sides.result(sides.left.join(sides.right, sides.equal_keys, how), how)
