"""Broadcast size checks and hot key (skew) detection, used to choose a join strategy."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    desc,
    lit,
    octet_length,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyband.functions.names import col

BROADCAST_ROWS = 10_000
BROADCAST_BYTES = 8 * 2**20

SAMPLE_SHARE = 0.01
HOT_KEY_MIN_ROWS = 10_000

# Salt buckets for a key just above the hot key threshold, so that a few buckets can share a task without causing skew.
MIN_PIECES = 4


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _variable_length_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return octet_length(col(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return octet_length(to_json(col(field.name)))
    return None


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the row and byte limits for a broadcast.

    Only row sizes are collected, and the scan stops one row past the limit, so this is cheap even on large tables.
    """
    row_bytes = lit(8 * len(df.columns)).cast("bigint")
    for field_bytes in map(_variable_length_bytes, df.schema):
        if field_bytes is not None:
            row_bytes += coalesce(field_bytes, lit(0))
    row_sizes = df.select(row_bytes).take(BROADCAST_ROWS + 1)
    return (
        len(row_sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in row_sizes) <= BROADCAST_BYTES
    )


def find_hot_keys(df: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of the hot keys, grouped by the number of salt buckets each one needs.

    A key is hot if a sample suggests it would fill more than half a shuffle partition. Its bucket count is
    proportional to its row count, so the partition count bounds both the number of hot keys and the total buckets.
    Salting only affects partitioning, so sampling error never changes a result.
    """
    max_keys = 2 * shuffle_partitions(df.sparkSession)
    sample = df.select(key_hash.alias("key")).sample(SAMPLE_SHARE, seed=0)
    counts = (
        sample.rollup("key")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key"))
        .take(max_keys + 1)
    )
    if not counts:
        return {}
    (_, sample_size), *key_counts = counts
    threshold = max(sample_size / max_keys, HOT_KEY_MIN_ROWS * SAMPLE_SHARE)
    hot_keys = defaultdict(list)
    for key, row_count in key_counts:
        if row_count > threshold:
            hot_keys[MIN_PIECES * 2 ** round(math.log2(row_count / threshold))].append(
                key
            )
    return dict(hot_keys)


def salt_count(key_hash: Column, hot_keys: dict[int, list[int]]) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_salts)
            for num_salts, hashes in hot_keys.items()
        ),
        lit(1),
    )
