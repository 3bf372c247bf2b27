import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyband.llm.mixing import mix_sources, compute_repetition_rates, replicate
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import document


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of equal-length documents: 16,000 from the web, 3,600 from books and 400 with a null source."""
    source = when(col("id") % 50 < 40, "web").when(col("id") % 50 < 49, "books")
    return spark.range(0, 20_000, 1, 3).withColumns(
        {"doc_id": col("id"), "text": lit("text"), "source": source}
    )


def test_default_weight_is_proportional_to_square_root_of_source_size(documents):
    docs = documents(
        [
            document(1, "x" * 15),
            document(2, None, source=None),
            document(3, "é", source=None),
        ]
    )
    assert_rows(
        compute_repetition_rates(docs),
        [("web", 16, 2 / 3, 5 / 6), (None, 4, 1 / 3, 5 / 3)],
    )


def test_mix_matches_target_weights_and_size(corpus):
    mixed = mix_sources(corpus, {"books": 3, None: 1, "unknown": 9}, epochs=2)
    assert dict(collect_rows(mixed.groupBy("source").count())) == pytest.approx(
        {"books": 30_000, None: 10_000}, rel=0.04
    )


@pytest.mark.parametrize("rate", [0.3, 2.5, 5_000.0])
def test_copy_count_is_poisson_quantile_of_document_hash(corpus, table, rate):
    def poisson_quantile(probability):
        count, cdf = -1, 0.0
        while cdf <= probability:
            count += 1
            cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        return count

    docs = corpus.filter("source = 'web' AND doc_id < 50")
    hashes = collect_rows(
        docs.select("doc_id", xxhash64(xxhash64(lit(0), "doc_id", "text")))
    )
    counts = {
        doc_id: poisson_quantile((doc_hash % 2**64 >> 11) / 2**53)
        for doc_id, doc_hash in hashes
    }
    copies = replicate(
        docs, table("source string, rate double", ("web", rate))
    ).groupBy("doc_id")
    actual = copies.agg(F.count("*"), count_distinct("copy_no"), F.max("copy_no"))
    assert_rows(
        actual,
        [
            (doc_id, count, count, count - 1)
            for doc_id, count in counts.items()
            if count
        ],
    )


def test_output_is_globally_sorted_balanced_and_independent_of_partitioning(corpus):
    mixed = mix_sources(corpus).select("position", "doc_id", spark_partition_id())
    rows = collect_rows(mixed)
    assert rows == sorted(rows)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < 1.1 * len(rows) / 8
    )
    assert collect_rows(
        mix_sources(corpus.repartition(5)).select("position", "doc_id")
    ) == [row[:2] for row in rows]
    assert mix_sources(corpus, seed=1).first().position != rows[0][0]


def test_heavily_duplicated_row_does_not_skew_partitions(spark, as_if_large):
    doc_id = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("doc_id")
    docs = spark.range(0, 60_000, 1, 16).select(
        doc_id, lit("a").alias("text"), lit("web").alias("source")
    )
    by_partition = mix_sources(docs, epochs=3, seed=1).groupBy(spark_partition_id())
    _, sizes, duplicate_counts = zip(
        *collect_rows(by_partition.agg(F.count("*"), count_if(col("doc_id") == 0)))
    )
    assert sum(duplicate_counts) >= 30_000 and max(sizes) < 1.3 * sum(sizes) / 8


@pytest.mark.parametrize(
    "arguments",
    [{"weights": {"web": -1}}, {"weights": {"web": math.nan}}, {"temperature": 0}],
)
def test_rejects_invalid_weights_and_temperature(corpus, arguments):
    with pytest.raises(ValueError):
        mix_sources(corpus, **arguments)
