"""Hash-based random draws that are deterministic across runs and task retries, and bounded training samples."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substr,
    xxhash64,
)

from tallyband.llm.frames import text_or_empty
from tallyband.operators.joins import join
from tallyband.operators.ordering import top_per_group
from tallyband.storage import stage_table

# The first scan oversamples by this factor, and each rescan multiplies the sampling threshold by it again.
_OVERSAMPLING_FACTOR = 4


def uniform(*seeds: Column) -> Column:
    """Return a uniform value in [0, 1) determined only by the seeds."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def excerpt(text_col: str, max_chars: int) -> Column:
    """Return a substring of at most `max_chars` characters, starting at an offset derived from the text's hash."""
    text = text_or_empty(text_col)
    start = pmod(xxhash64(text), greatest(length(text) - max_chars + 1, lit(1))).cast(
        "int"
    )
    return substr(text, start + 1, lit(max_chars))


def sample_by_label(
    examples: DataFrame, sample_size: int, max_chars: int | None = None
) -> DataFrame:
    """Sample at most `sample_size` distinct `text` values per `label`, with a zero-based rank in `place`.

    The texts with the lowest hash-based draws are selected, so the sample depends only on the set of texts. If
    `max_chars` is set, each text is replaced by its `excerpt`. Nulls are ignored.

    Row counts give a sampling threshold for each label, and only rows below it are shuffled, regardless of table size.
    A label is undersampled only if it is mostly duplicates or nulls, and is then rescanned with a higher threshold.
    """
    if sample_size < 1:
        raise ValueError("A sample needs at least one text")
    examples = examples.filter("label IS NOT NULL")
    text = col("text")
    draws = examples.filter(text.isNotNull()).select(
        "label", text, uniform(text).alias("draw")
    )
    pending_labels = stage_table(
        examples.groupBy("label").agg(
            (_OVERSAMPLING_FACTOR * sample_size / count("*")).alias("reach")
        )
    )
    completed_samples = []
    while True:
        candidates = join(draws, pending_labels, "label", match_missing=False).filter(
            "draw < reach"
        )
        excerpts = (
            candidates.withColumn(
                "text", excerpt("text", max_chars) if max_chars else text
            )
            .drop("reach")
            .distinct()
        )
        ranked = top_per_group(excerpts, ["label"], [col("draw")], sample_size, "rank")
        sample = stage_table(
            ranked.select("label", text, (col("rank") - 1).alias("place"))
        )
        undersampled_labels = pending_labels.filter("reach < 1").join(
            sample.filter(col("place") == sample_size - 1), "label", "anti"
        )
        if undersampled_labels.isEmpty():
            return reduce(DataFrame.unionByName, completed_samples, sample)
        pending_labels = stage_table(
            undersampled_labels.withColumn("reach", _OVERSAMPLING_FACTOR * col("reach"))
        )
        completed_samples.append(sample.join(pending_labels, "label", "anti"))
