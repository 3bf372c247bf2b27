import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyband.llm import ball_hashing, simhash
from tallyband.llm.ball_hashing import find_fingerprint_edges, build_variant_bundles
from tallyband.llm.components import find_component_roots
from tallyband.llm.frames import salted_left_join
from tests.compare import assert_rows, get_query_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    document,
    lowercase_ascii,
    make_documents,
    generate_text,
    split_words,
)


def to_signed_int64(number):
    return (number + 2**63) % 2**64 - 2**63


def compute_reference_fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, distance):
    return {
        (b, a)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def compute_reference_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@pytest.fixture(scope="module")
def crowded_prints():
    """Return fingerprints clustered around a few centres, plus a chain with Hamming distance 4 between neighbours."""
    rng = random.Random(4)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        flip_random_bits(centre, rng.randint(0, 6))
        for centre in (0, 2**64 - 1, 0xABC << 40)
        for _ in range(100)
    ]
    for _ in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], 4))
    return sorted(set(map(to_signed_int64, fingerprints)))


def test_fingerprints_match_reference(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        generate_text(1),
        generate_text(1).upper(),
    ]
    result_df = simhash.with_fingerprints(documents(make_documents(texts))).select(
        "doc_id", "fingerprint"
    )
    assert_rows(result_df, enumerate(map(compute_reference_fingerprint, texts)))


@pytest.fixture(scope="module")
def stored_prints(table, crowded_prints):
    return table(
        "fingerprint bigint", *((value,) for value in crowded_prints)
    ).coalesce(2)


@pytest.mark.parametrize("distance", [4, 3, 2, 0])
def test_edges_yield_same_components_as_brute_force(
    stored_prints, crowded_prints, distance
):
    edges = collect_rows(find_fingerprint_edges(stored_prints, distance))
    assert set(edges) <= find_near_duplicate_pairs(crowded_prints, distance)
    assert compute_reference_roots(edges) == compute_reference_roots(
        find_near_duplicate_pairs(crowded_prints, distance)
    )


@pytest.mark.parametrize(
    ("distance", "per_place", "in_memory"),
    [(4, 20_000, 2**17), (4, 2**26, 500), (2, 30, 1)],
)
def test_edges_are_independent_of_partitioning(
    stored_prints, monkeypatch, distance, per_place, in_memory
):
    expected = collect_rows(find_fingerprint_edges(stored_prints, distance))
    monkeypatch.setattr(ball_hashing, "_PAIRS_IN_MEMORY", 10)
    monkeypatch.setattr(ball_hashing, "_PRINTS_PER_BUNDLE", 7)
    limits = {"variants_per_place": per_place, "variants_in_memory": in_memory}
    assert_rows(find_fingerprint_edges(stored_prints, distance, **limits), expected)


def test_bundles_cover_all_variants_within_bucket_size_limit(
    stored_prints, crowded_prints
):
    free_bits = col("free_bits")
    flips_left = col("flips_left")
    variant_count = (
        1
        + when(flips_left > 0, free_bits).otherwise(0)
        + when(flips_left > 1, free_bits * (free_bits - 1) / 2).otherwise(0)
    )
    buckets = build_variant_bundles(stored_prints, 2, 30_000).groupBy(
        "free_bits", "place"
    )
    total_variants, max_bucket_size = (
        buckets.agg(F.sum(F.size("prints") * variant_count).alias("load"))
        .agg(F.sum("load"), F.max("load"))
        .first()
    )
    assert total_variants == 2_081 * len(crowded_prints) and max_bucket_size <= 30_000


def test_fingerprints_with_same_buckets_are_bundled_into_few_rows(spark):
    fingerprints_df = spark.range(0, 50_000, 1, 4).select(
        xxhash64("id").alias("fingerprint")
    )
    row_count, fingerprint_count = (
        build_variant_bundles(fingerprints_df, 2)
        .agg(count("*"), F.sum(F.size("prints")))
        .first()
    )
    assert fingerprint_count == 16 * 50_000 and row_count < fingerprint_count / 500


def test_finds_chain_and_star_components_across_partitions(
    table, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    nodes = random.Random(2).sample(range(-500, 500), 600)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:500]),
        (7_000, 7_001),
    ] * 2
    edges_df = table("a bigint, b bigint", *edges, (None, 1)).repartition(5)
    assert_rows(
        find_component_roots(edges_df, links_in_memory=30),
        compute_reference_roots(edges).items(),
    )


def test_near_duplicate_groups_match_brute_force(documents):
    originals = [generate_text(seed, 800) for seed in range(6)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(f"{text} and {edit}" for text in originals for edit in range(4)),
        originals[0],
    ]
    fingerprints = list(map(compute_reference_fingerprint, texts))
    roots = compute_reference_roots(find_near_duplicate_pairs(fingerprints, 4))
    groups = [roots.get(value, value) for value in fingerprints]
    assert roots
    expected = [
        (doc_id, fingerprints[doc_id], groups.index(group))
        for doc_id, group in enumerate(groups)
    ]
    assert_rows(
        simhash.near_duplicate_groups(documents(make_documents(texts))), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(documents):
    a, b, c, d = (generate_text(seed, 3_000) for seed in range(4))
    expected = [
        document(1, f"{a} more"),
        document(5, b),
        document(5, c),
        document(None, d),
        document(8, ""),
    ]
    duplicates = [
        document(2, a),
        document(None, a),
        document(5, b),
        document(None, d),
        document(9, None),
    ]
    assert_rows(
        simhash.drop_near_duplicates(documents(duplicates + expected)), expected
    )


def test_deduplication_shuffles_text_column_only_once(documents, as_if_large):
    plan = get_query_plan(
        simhash.drop_near_duplicates(
            documents(
                make_documents([generate_text(1), generate_text(1), generate_text(2)])
            )
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1


def test_salted_left_join_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 40_000, 1, 2).withColumn(
        "k", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    joined_df = salted_left_join(
        skewed_df, spark.range(30_000).selectExpr("id AS k", "-id AS v"), "k", col("id")
    )
    partition_stats = collect_rows(
        joined_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if(col("v") == -col("k"))
        )
    )
    assert [sum(row[column] for row in partition_stats) for column in (1, 2)] == [
        40_000,
        35_000,
    ]
    assert max(size for _, size, _ in partition_stats) < 10_000
