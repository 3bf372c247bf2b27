"""Near-duplicate detection using SimHash fingerprints, paired by `ball_hashing` and clustered by `components`.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs the same as a single text.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64

from tallyband.functions.missing import get_column_type
from tallyband.functions.names import col, cols
from tallyband.llm.ball_hashing import find_fingerprint_edges
from tallyband.llm.components import find_component_roots
from tallyband.llm.frames import annotate, salted_left_join, unused_column_name
from tallyband.llm.words import TokenizedTexts, sizes_to_run_ids, ranges
from tallyband.storage import stage_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, lower=True)
    widths = np.minimum(words.word_counts, shingle_words)
    counts = np.where(widths > 0, words.word_counts - widths + 1, 0)
    first_tokens = ranges(words.text_bounds[:-1], counts)
    starts = words.token_bounds[first_tokens] + 1
    ends = words.token_bounds[first_tokens + np.repeat(widths, counts)]
    stream = words.stream.tobytes()
    shingles = (
        stream[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_tokens),
    )

    # Deriving bit counts from per-text byte histograms takes an eighth of the steps of counting bits directly.
    bins = sizes_to_run_ids(counts) * 256
    histograms = (
        np.bincount(bins + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`, where each bit is set if it is set in over half the text's shingle hashes.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. A shorter text is a single shingle.
    Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"fingerprint": _compute_fingerprints(texts, shingle_words)}

    return annotate(docs, text, lambda: fingerprint_batch, "fingerprint bigint")


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `id` (as `first`) and its connected component's `root`."""
    distinct = stage_table(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    roots = find_component_roots(
        find_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum key in its near-duplicate component.

    Texts without words form one group. Rows that share a key are grouped independently, each by its own text. Rows
    with a null key still connect other rows, and a group with only null keys gets a null id.
    """
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    fingerprints = stage_table(
        with_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )
    members = stage_table(_with_component_roots(fingerprints, max_distance))
    min_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = salted_left_join(members, min_ids, "root", F.col("fingerprint")).select(
        "fingerprint", "component_id"
    )
    grouped = salted_left_join(fingerprints, groups, "fingerprint", F.col("id"))
    return grouped.select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group found by `near_duplicate_groups`, preserving all columns.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by a hash of the text, and then
    arbitrarily.
    """
    row_id = struct(
        col(key).isNull().alias("last"),
        col(key).alias("key"),
        xxhash64(col(text)).alias("text"),
    )
    texts = docs.select(row_id.alias("id"), col(text).alias("text"))
    fingerprints = with_fingerprints(texts, shingle_words=shingle_words)
    id_col = unused_column_name(docs, "identity")
    rank_col = unused_column_name(docs, "copy")
    min_ids = (
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias(id_col))
        .select(id_col)
    )

    # Spark also applies the window group limit before the shuffle, so few copies of a repeated row are shuffled.
    row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    # Match the exact type of the staged ids so that the join needs no cast and reuses the window's shuffle.
    ranked = docs.withColumn(
        id_col, row_id.cast(get_column_type(min_ids, id_col))
    ).withColumn(rank_col, row_number)
    return (
        ranked.filter(col(rank_col) == 1)
        .join(min_ids.hint("merge"), id_col, "semi")
        .select(cols(docs.columns))
    )
