"""Find 64-bit fingerprints within a given Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints within some distance share a variant that is within half that distance of both. Each distinct
fingerprint emits all such variants, which are shuffled by value, and collisions yield the candidate pairs to verify.

A fingerprint has 2,081 variants within two bits, so they are shuffled in compact form. A variant's high bits are its
bucket key, `place`. Each row is a bundle of fingerprints that reach one bucket with the same number of flips left for
the remaining free bits, and the receiving task expands them. This costs eight bytes per bucket a fingerprint reaches:
16 buckets in a small corpus, and under 300 with 50 billion fingerprints. Buckets skewed by near-duplicates are split
on additional bits, down to single variants if necessary, so the work per task is bounded.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
)

from tallyband.llm.words import ranges
from tallyband.operators.balance import shuffle_partitions
from tallyband.operators.joins import join
from tallyband.storage import stage_table

VARIANTS_PER_PLACE = 2**26
VARIANTS_IN_MEMORY = 2**17

_BITS = 64
_BITS_PER_SPLIT = 5
_PRINTS_PER_BUNDLE = 2**12
_PAIRS_IN_MEMORY = 2**21

# Minimum load per fingerprint, in variants: a task holds all of a bucket's fingerprints but only some of its variants.
_LEAST_LOAD = 8


def _ball_sizes(bits: int, radius: int) -> list[int]:
    """Return the size of the Hamming ball over `bits` bits for each radius from 0 to `radius`."""
    return [
        sum(math.comb(bits, flips) for flips in range(max_flips + 1))
        for max_flips in range(radius + 1)
    ]


def _bit_range_mask(low: int, high: int) -> int:
    """Return a signed 64-bit mask with the bits in [`low`, `high`) set."""
    return int(np.uint64(2**high - 2**low).view(np.int64))


def _flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` bits in [`low`, `high`), ordered by number of flips."""
    bits = [1 << bit for bit in range(low, high)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bits, flips)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _lookup_by_flips_left(values: list[int]) -> Column:
    return lit(values)[col("flips_left")]


def _expand_to_buckets(
    groups: DataFrame, low: int, high: int, radius: int
) -> DataFrame:
    """Replicate each group of fingerprints sharing `own_bits` in [`low`, `high`) to every sub-bucket it reaches."""
    masks = lit(_flip_masks(low, high, radius).tolist()).cast("array<bigint>")
    exploded = groups.withColumn(
        "mask",
        explode(
            F.slice(masks, 1, _lookup_by_flips_left(_ball_sizes(high - low, radius)))
        ),
    )
    bucket_cols = {
        "place": col("place").bitwiseOR(col("own_bits").bitwiseXOR(col("mask"))),
        "free_bits": lit(low),
        "flips_left": col("flips_left") - bit_count("mask"),
    }
    return exploded.withColumns(bucket_cols).drop("own_bits", "mask")


def build_variant_bundles(
    fingerprints: DataFrame, radius: int, max_load: int = VARIANTS_PER_PLACE
) -> DataFrame:
    """Bundle all fingerprint variants into buckets of at most `max_load` variants, unless those are identical."""
    num_buckets = 4 * fingerprints.count() * _ball_sizes(_BITS, radius)[-1] // max_load
    low = max(_BITS - max(num_buckets.bit_length(), _BITS_PER_SPLIT), 0)
    high = _BITS
    # Adjacent fingerprints in sort order share their high bits, so they reach the same buckets.
    run = floor(monotonically_increasing_id() / _PRINTS_PER_BUNDLE)
    initial_cols = {
        "run": run,
        "place": lit(0).cast("bigint"),
        "flips_left": lit(radius),
    }
    pending = (
        fingerprints.select("fingerprint")
        .orderBy("fingerprint")
        .withColumns(initial_cols)
    )
    completed = []
    while True:
        keys = (
            "place",
            "flips_left",
            col("fingerprint").bitwiseAND(_bit_range_mask(low, high)).alias("own_bits"),
        )
        # A bundle can fan out to hundreds of buckets, so this shuffle's size must not determine the task count.
        runs = pending.repartition(
            shuffle_partitions(fingerprints.sparkSession), "place", "run"
        ).groupBy("run", *keys)
        bundles = _expand_to_buckets(
            runs.agg(collect_list("fingerprint").alias("prints")), low, high, radius
        )

        load = F.sum(
            col("count")
            * greatest(
                _lookup_by_flips_left(_ball_sizes(low, radius)), lit(_LEAST_LOAD)
            )
        )
        loads = (
            _expand_to_buckets(pending.groupBy(*keys).count(), low, high, radius)
            .groupBy("place")
            .agg(load.alias("load"))
        )
        if (
            low == 0
            or (
                skewed_buckets := stage_table(loads.filter(col("load") > max_load))
            ).isEmpty()
        ):
            return reduce(DataFrame.unionByName, completed, bundles)
        with_load = join(bundles, skewed_buckets, "place", "left", match_missing=False)
        completed.append(with_load.filter("load IS NULL").drop("load"))
        skewed_bundles = stage_table(with_load.filter("load IS NOT NULL"))
        pending = skewed_bundles.select(
            "run", "place", "flips_left", explode("prints").alias("fingerprint")
        )
        low, high = max(low - _BITS_PER_SPLIT, 0), low


class _Bucket:
    """The fingerprints in one bucket. Each candidate pair is encoded as a single integer from its two indices."""

    def __init__(self, bundles: pa.Table, masks: np.ndarray, radius: int):
        self.prints = pc.list_flatten(bundles["prints"]).to_numpy()
        sizes = pc.list_value_length(bundles["prints"])
        self.flips_left = np.repeat(
            bundles["flips_left"].to_numpy().astype(np.int8), sizes.to_numpy()
        )
        self.free_bits = bundles["free_bits"][0].as_py()
        self.masks = masks
        self.radius = radius

    def _parts(self, max_variants: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Repeatedly split the bucket on its highest free bit until each part's variants fit in memory."""
        parts = [(np.arange(len(self.prints)), self.flips_left, self.free_bits)]
        while parts:
            indices, flips_left, free_bits = parts.pop()
            if (
                free_bits
                and np.take(_ball_sizes(free_bits, self.radius), flips_left).sum()
                > max_variants
            ):
                is_set = (
                    self.prints[indices] & _bit_range_mask(free_bits - 1, free_bits)
                ) != 0
                halves = (
                    (flips, flips >= 0)
                    for flips in (flips_left - is_set, flips_left - ~is_set)
                )
                parts += [
                    (indices[valid], flips[valid], free_bits - 1)
                    for flips, valid in halves
                    if valid.sum() > 1
                ]
            else:
                yield indices, flips_left, free_bits

    def _collisions(
        self, indices: np.ndarray, flips_left: np.ndarray, free_bits: int
    ) -> pa.Array:
        """Expand a part's variants and pair each colliding fingerprint with the one nearest to the shared variant."""
        free_mask = _bit_range_mask(0, free_bits)
        sizes = _ball_sizes(free_bits, self.radius)
        fingerprints = self.prints[indices]
        counts = np.take(sizes, flips_left)
        masks = self.masks[(self.masks & ~free_mask) == 0][ranges(0, counts)]
        variants = np.repeat(fingerprints & free_mask, counts) ^ masks
        ordered = np.sort(variants)
        colliding = np.flatnonzero(
            pc.is_in(variants, pa.array(ordered[1:][ordered[1:] == ordered[:-1]]))
        )

        owners = np.searchsorted(np.cumsum(counts), colliding, "right")
        flips_unused = flips_left[owners] - np.bitwise_count(masks[colliding])
        order = np.lexsort((fingerprints[owners], -flips_unused, variants[colliding]))
        owners = indices[owners[order]]
        _, group_starts, group_sizes = np.unique(
            variants[colliding[order]], return_index=True, return_counts=True
        )
        hubs = np.repeat(owners[group_starts], group_sizes)
        return pc.unique(
            (np.maximum(owners, hubs) * len(self.prints) + np.minimum(owners, hubs))[
                owners != hubs
            ]
        )

    def _decoded(self, codes: list[pa.Array]) -> pa.RecordBatch:
        endpoints = self.prints[
            np.stack(
                np.divmod(
                    pc.unique(pa.chunked_array(codes)).to_numpy(), len(self.prints)
                )
            )
        ]
        return pa.record_batch({"a": endpoints.max(axis=0), "b": endpoints.min(axis=0)})

    def pairs(self, max_variants: int) -> Iterator[pa.RecordBatch]:
        codes, num_buffered = [], 0
        for part in self._parts(max_variants):
            codes.append(self._collisions(*part))
            if (num_buffered := num_buffered + len(codes[-1])) >= _PAIRS_IN_MEMORY:
                yield self._decoded(codes)
                codes, num_buffered = [], 0
        if num_buffered:
            yield self._decoded(codes)


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    variants_per_place: int = VARIANTS_PER_PLACE,
    variants_in_memory: int = VARIANTS_IN_MEMORY,
) -> DataFrame:
    """Return distinct pairs `a`, `b` within `max_distance` bits, given a materialized table of unique `fingerprint`s.

    Instead of generating all pairs, each colliding fingerprint is paired with the one nearest to the shared variant.
    Any two within the distance are either paired directly or both paired with a third, so connectivity is preserved.
    The two variant limits only control how the work is partitioned and do not affect the result.
    """
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    radius = (max_distance + 1) // 2
    masks = _flip_masks(0, _BITS, radius)

    def find_candidates(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _Bucket(pa.Table.from_batches(bundles), masks, radius).pairs(
            variants_in_memory
        )

    bundles = build_variant_bundles(fingerprints, radius, variants_per_place).drop(
        "run"
    )
    partitioned = bundles.repartition(
        shuffle_partitions(fingerprints.sparkSession), "place", "free_bits"
    )
    pairs = (
        partitioned.groupBy("place", "free_bits")
        .applyInArrow(find_candidates, "a bigint, b bigint")
        .distinct()
    )
    return pairs.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)
