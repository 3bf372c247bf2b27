"""Mix sources to target weights by Poisson replication, and shuffle the result globally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyband.functions.missing import get_column_type
from tallyband.functions.names import col
from tallyband.llm.frames import unused_column_name
from tallyband.llm.sampling import uniform
from tallyband.operators.balance import find_hot_keys, shuffle_partitions
from tallyband.operators.joins import join, join_balanced
from tallyband.storage import stage_table

# Beyond this many standard deviations from the mean, the Poisson tail mass is too small for a 53-bit draw to resolve.
_DEVIATIONS = 9
_COPIES_PER_ARRAY = 4096


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[object, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each `source` with its `size`, its target `share` of the mix, and the repetition `rate` to reach it.

    Size is measured as bytes of text plus one per document. The mix is `epochs` times the size of the corpus.
    `weights` need not sum to 1, and omitted sources get weight 0. Without `weights`, each source is weighted by
    size ** (1 / `temperature`), which upsamples small sources. Null is treated as a regular source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or not all(0 <= weight < float("inf") for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    doc_size = coalesce(octet_length(col(text)), lit(0)).cast("bigint") + 1
    source_sizes = docs.groupBy(col(source).alias("source")).agg(
        F.sum(doc_size).alias("size")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        schema = (
            StructType()
            .add("source", get_column_type(docs, source))
            .add("weight", "double")
        )
        weights_df = docs.sparkSession.createDataFrame(
            [(name, float(value)) for name, value in weights.items()], schema
        )
        weighted = join_balanced(source_sizes, weights_df, "source", "left").fillna(
            {"weight": 0.0}
        )
    weighted = stage_table(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build a `poisson` struct per source: the minimum count that can be drawn (`least`) and the `cdf` from there."""
    rate, count = F.col("rate"), F.col("count")
    half_width = _DEVIATIONS * (sqrt(rate) + 2)
    lower_bounds = rates.filter(rate > 0).withColumn(
        "least", greatest(floor(rate - half_width), lit(0))
    )
    counts = lower_bounds.withColumn(
        "count", explode(sequence("least", ceil(rate + half_width)))
    )
    source_window = Window.partitionBy("source")
    log_ratio = when(count > F.col("least"), log(rate / count)).otherwise(0.0)
    unnormalized_pmf = counts.withColumn(
        "odds", exp(F.sum(log_ratio).over(source_window.orderBy(count)))
    )
    cdf = unnormalized_pmf.withColumn(
        "cdf",
        F.sum("odds").over(source_window.orderBy(count))
        / F.sum("odds").over(source_window),
    )
    poisson_table = struct(
        F.min("least").alias("least"), sort_array(collect_list("cdf")).alias("cdf")
    )
    return cdf.groupBy("source").agg(poisson_table.alias("poisson"))


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times, with its source's rate as the mean.

    Adds a zero-based `copy_no` and a `position` uniform in [0, 1). Both derive from a hash of the seed, key and text,
    so they are deterministic across runs and retries, and identical for rows with the same key and text. Requires no
    shuffle.
    """
    poisson_col, hash_col, num_copies_col, chunk_start_col = (
        unused_column_name(docs, stem)
        for stem in ("poisson", "identity", "copies", "first")
    )
    sampled = join(
        docs, stage_table(_poisson_tables(rates)).toDF(source, poisson_col), source
    )
    sampled = sampled.withColumn(hash_col, xxhash64(lit(seed), col(key), col(text)))
    cdf_prefix = F.filter(
        col(poisson_col).cdf, lambda cum_prob: cum_prob <= uniform(col(hash_col))
    )
    sampled = sampled.withColumn(
        num_copies_col, col(poisson_col).least + size(cdf_prefix)
    )

    # Explode in two steps to keep array sizes bounded at high rates.
    last_copy_no = col(num_copies_col) - 1
    chunks = sampled.withColumn(
        chunk_start_col,
        explode(
            when(
                last_copy_no >= 0,
                sequence(lit(0), last_copy_no, lit(_COPIES_PER_ARRAY)),
            )
        ),
    )
    copy_no = explode(
        sequence(
            col(chunk_start_col),
            least(col(chunk_start_col) + _COPIES_PER_ARRAY - 1, last_copy_no),
        )
    )
    replicated = chunks.withColumn("copy_no", copy_no).withColumn(
        "position", uniform(col(hash_col), F.col("copy_no"))
    )
    return replicated.drop(poisson_col, hash_col, num_copies_col, chunk_start_col)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[object, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate documents at the rates from `compute_repetition_rates` and sort them globally by `position`.

    Positions are uniform, so equal-width ranges give balanced partitions regardless of source sizes. This avoids the
    extra pass over the corpus that a sort needs to sample range boundaries. Only when there is a hot key, so that many
    rows may share a position, are the boundaries sampled and those rows spread across several tasks.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, source=source, text=text
    )
    replicated = replicate(docs, rates, seed=seed, key=key, source=source, text=text)
    if find_hot_keys(docs, xxhash64(col(key))):
        partition_id_col = unused_column_name(replicated, "origin")
        return (
            replicated.withColumn(partition_id_col, spark_partition_id())
            .orderBy("position", partition_id_col)
            .drop(partition_id_col)
        )
    num_partitions = shuffle_partitions(docs.sparkSession)
    return replicated.repartitionById(
        num_partitions, (F.col("position") * num_partitions).cast("int")
    ).sortWithinPartitions("position")
