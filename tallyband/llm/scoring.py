"""Score texts with a context-mixing language model and a baseline unigram word model with add-one smoothing.

Both models tokenise a text into ASCII-lowercased words followed by an end token. Both are trained on counts over all
training texts, pre-aggregated before the shuffle and never pruned. For scoring, the most frequent tokens and contexts
are broadcast and the rest are looked up with joins, so the models can be of any size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count_if,
    explode,
    floor,
    listagg,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    nvl,
    octet_length,
    struct,
    xxhash64,
)

from tallyband.functions.names import col, cols
from tallyband.llm.context_mixing import (
    BitPredictors,
    ContextMixer,
    MixerSettings,
    bit_contexts,
    iter_gram_chunks,
)
from tallyband.llm.frames import TextFunction, annotate, iter_text_slices, text_or_empty
from tallyband.llm.words import TokenizedTexts, sizes_to_offsets, to_utf8_buffers
from tallyband.operators.joins import join
from tallyband.storage import stage_table

# Broadcast limits: number of tokens, bytes per token, and number of contexts (16 bytes each).
COMMON_TOKENS = 2**19
COMMON_TOKEN_BYTES = 32
COMMON_CONTEXTS = 2**22

# Counts are pre-aggregated in Python over this many bytes of text, then by Spark over the whole task.
_COUNTING_BYTES = 8 * 2**20

# Each byte of text needs tens of bytes of working memory.
_WORKING_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """Fitted counts: `vocabulary` holds the `count` per `token`, and `contexts` the `zeros` and `ones` per `context`.

    Both are plain DataFrames that can be saved and reloaded to score other corpora.
    """

    vocabulary: DataFrame
    contexts: DataFrame
    settings: MixerSettings


def _count_tokens_and_grams(texts: DataFrame, order: int) -> DataFrame:
    """Count tokens and n-grams in a single scan. Each row has either a `token` or a `gram`, and its `count`."""
    schema = pa.schema({"token": pa.string(), "gram": pa.int64(), "count": pa.int64()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], _COUNTING_BYTES):
                tokens, gram_counts = [], []
                for tokenized in (
                    TokenizedTexts(subslice, lower=True)
                    for subslice in iter_text_slices(text_slice, _WORKING_BYTES)
                ):
                    tokens.append(tokenized.tokens().cast(pa.string()))
                    gram_counts += [
                        np.unique(chunk, return_counts=True)
                        for chunk, *_ in iter_gram_chunks(tokenized, order)
                    ]
                token, counts = pc.value_counts(pa.chunked_array(tokens)).flatten()
                yield pa.record_batch(
                    [token, pa.nulls(len(token), pa.int64()), counts], schema
                )
                gram, inverse = np.unique(
                    np.concatenate([gram for gram, _ in gram_counts]),
                    return_inverse=True,
                )
                counts = np.bincount(
                    inverse, np.concatenate([counts for _, counts in gram_counts])
                ).astype(np.int64)
                yield pa.record_batch(
                    [pa.nulls(len(gram), pa.string()), gram.view(np.int64), counts],
                    schema,
                )
        pa.default_memory_pool().release_unused()

    partial_counts = texts.mapInArrow(
        count_partition, "token string, gram bigint, count bigint"
    )
    return partial_counts.groupBy("token", "gram").agg(F.sum("count").alias("count"))


def _count_contexts(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    def expand_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram, counts = (
                batch["gram"].to_numpy().view(np.uint64),
                batch["count"].to_numpy()[:, None],
            )
            for order in orders:
                contexts, bits = bit_contexts(gram, order)
                context, inverse = np.unique(contexts.ravel(), return_inverse=True)
                zeros, ones = (
                    np.bincount(inverse, (counts * mask).ravel()).astype(np.int64)
                    for mask in (~bits, bits)
                )
                yield pa.record_batch(
                    {"context": context, "zeros": zeros, "ones": ones}
                )

    partial_counts = grams.mapInArrow(
        expand_contexts, "context bigint, zeros bigint, ones bigint"
    )
    return partial_counts.groupBy("context").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")
    )


def fit_language_model(
    docs: DataFrame, settings: MixerSettings = MixerSettings(), *, text: str = "text"
) -> LanguageModel:
    """Fit token and context counts on all texts. Null texts are treated as empty, and rows are not deduplicated."""
    counts = stage_table(
        _count_tokens_and_grams(
            docs.select(text_or_empty(text).alias("text")), settings.orders[-1]
        )
    )
    contexts = _count_contexts(
        counts.filter("gram IS NOT NULL").drop("token"), settings.orders
    )
    return LanguageModel(
        counts.filter("token IS NOT NULL").drop("gram"), stage_table(contexts), settings
    )


class _CountSummary(NamedTuple):
    total: int
    distinct: int
    common: DataFrame


def _summarize_counts(
    df: DataFrame, count: Column, max_rows: int, *, may_be_common: Column
) -> _CountSummary:
    """Return the total count, the row count, and the eligible rows meeting a count threshold set to fit `max_rows`."""
    buckets = df.groupBy(floor(8 * log2(count))).agg(
        F.min(count).alias("least"),
        F.sum(count).alias("total"),
        F.count("*").alias("distinct"),
        count_if(may_be_common).alias("eligible"),
    )
    buckets = sorted(buckets.collect(), key=lambda row: -row.least)
    thresholds = [
        row.least
        for row, cum_rows in zip(buckets, accumulate(row.eligible for row in buckets))
        if cum_rows <= max_rows
    ]
    common = df.filter(may_be_common & (count >= min(thresholds, default=math.inf)))
    return _CountSummary(
        sum(row.total for row in buckets), sum(row.distinct for row in buckets), common
    )


def _to_predictor_schema(contexts: DataFrame) -> DataFrame:
    return contexts.select(
        "context", F.col("zeros").cast("float"), F.col("ones").cast("float")
    )


def _make_rare_gram_finder(
    settings: MixerSettings, common_contexts: Broadcast
) -> TextFunction:
    order = settings.orders[-1]
    predictors = BitPredictors(settings, common_contexts.value)

    def find_rare_grams(texts: pa.Array) -> dict[str, list[np.ndarray]]:
        rare_by_text = [[] for _ in range(len(texts))]
        for grams, rows, starts in iter_gram_chunks(
            TokenizedTexts(texts, lower=True), order
        ):
            unique_grams = pc.unique(grams).to_numpy()
            # An n-gram's longest context is its rarest, so if that one is common, all the others are too.
            contexts, _ = bit_contexts(unique_grams, order)
            rare_indices = np.flatnonzero(
                pc.is_in(
                    grams, pa.array(unique_grams[predictors.lack(contexts[:, -1])])
                )
            )
            for row, rare_grams in zip(
                rows,
                np.split(
                    grams[rare_indices], np.searchsorted(rare_indices, starts[1:])
                ),
            ):
                rare_by_text[row].append(rare_grams)
        return {
            "rare_grams": [
                np.unique(np.concatenate(chunks)).view(np.int64)
                for chunks in rare_by_text
            ]
        }

    return find_rare_grams


def _predict_rare_grams(
    grams: DataFrame, model: LanguageModel, common_contexts: Broadcast
) -> DataFrame:
    """Compute a `prediction` record for each `gram` that has model contexts outside `common_contexts`."""
    settings = model.settings

    def expand_rare_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch["gram"].to_numpy()
            contexts = np.hstack(
                [
                    bit_contexts(gram.view(np.uint64), order)[0]
                    for order in settings.orders
                ]
            )
            is_rare = BitPredictors(settings, common_contexts.value).lack(contexts)
            yield pa.record_batch(
                {
                    "gram": np.repeat(gram, is_rare.sum(axis=1)),
                    "context": contexts[is_rare],
                }
            )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare_contexts = pa.Table.from_struct_array(
                batch["contexts"].flatten()
            ).sort_by("context")
            records = BitPredictors(
                settings, common_contexts.value, rare_contexts
            ).predict(batch["gram"].to_numpy().view(np.uint64))
            packed = pa.Array.from_buffers(
                pa.binary(records.itemsize), len(records), [None, pa.py_buffer(records)]
            )
            yield pa.record_batch(
                {"gram": batch["gram"], "prediction": packed.cast(pa.binary())}
            )

    required_contexts = grams.mapInArrow(
        expand_rare_contexts, "gram bigint, context bigint"
    )
    matched_contexts = join(
        stage_table(required_contexts),
        _to_predictor_schema(model.contexts),
        "context",
        match_missing=False,
    )
    by_gram = matched_contexts.groupBy("gram").agg(
        collect_list(struct("context", "zeros", "ones")).alias("contexts")
    )
    return stage_table(by_gram.mapInArrow(predict, "gram bigint, prediction binary"))


def _with_rare_predictions(
    texts: DataFrame, model: LanguageModel, common_contexts: Broadcast
) -> DataFrame:
    """Add the `predictions` each text needs beyond `common_contexts`, computed once per distinct n-gram.

    The join key is the text's hash. Collisions are harmless: the texts just receive each other's predictions as well.
    """
    hashed = texts.withColumn("hash", xxhash64("text"))
    finder_factory = partial(_make_rare_gram_finder, model.settings, common_contexts)
    annotated = annotate(
        hashed, "text", finder_factory, "rare_grams array<bigint>", _WORKING_BYTES
    ).select("hash", "rare_grams")
    annotated = stage_table(annotated.filter("size(rare_grams) > 0").distinct())
    rare_grams = annotated.select("hash", explode("rare_grams").alias("gram"))
    predictions = join(
        rare_grams,
        _predict_rare_grams(
            rare_grams.select("gram").distinct(), model, common_contexts
        ),
        "gram",
        match_missing=False,
    )
    by_text = stage_table(
        predictions.groupBy("hash").agg(listagg("prediction").alias("predictions"))
    )
    return join(hashed, by_text, "hash", "left", match_missing=False).drop("hash")


def _make_scorer(
    settings: MixerSettings, common_contexts: Broadcast, common_tokens: Broadcast
) -> TextFunction:
    mixer = ContextMixer(BitPredictors(settings, common_contexts.value))
    common_vocabulary = common_tokens.value
    common_counts = common_vocabulary["count"].to_numpy()

    def lookup_counts(tokens: pa.Array) -> np.ndarray:
        """Return each token's count, or 0 if it is not a common token.

        Builds the hash table on the batch's few distinct tokens and probes it with the larger common vocabulary.
        """
        encoded = tokens.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary) + 1, np.int64)
        counts[
            pc.index_in(common_vocabulary["token"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        ] = common_counts
        return counts[encoded.indices.to_numpy()]

    def score(texts: pa.Array, predictions: pa.Array) -> dict[str, object]:
        tokenized = TokenizedTexts(texts, lower=True)
        tokens = tokenized.tokens().cast(pa.string())
        counts = lookup_counts(tokens)
        rare_offsets = sizes_to_offsets(tokenized.sum_by_text(counts == 0)).astype(
            np.int32
        )
        return {
            "n_tokens": tokenized.word_counts + 1,
            "n_known": tokenized.sum_by_text(counts > 0),
            "log_counts": tokenized.sum_by_text(np.log10(counts + 1)),
            "rare": pa.ListArray.from_arrays(rare_offsets, tokens.filter(counts == 0)),
            "n_bytes": np.diff(tokenized.byte_bounds),
            "bits": mixer.bits(tokenized, to_utf8_buffers(predictions)[0]),
        }

    return score


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    common_tokens: int = COMMON_TOKENS,
    common_contexts: int = COMMON_CONTEXTS,
) -> DataFrame:
    """Return each row's `keep` columns and the scores of its full text. A null or empty text is just the end token.

    `score` is the log10 probability under the context-mixing model, and `bits_per_byte` is its cross-entropy over the
    `n_bytes` encoded. `base_score` is the log10 probability under the word model, trained on `train_tokens` tokens.
    `n_known` of the text's `n_tokens` are in its vocabulary.

    The broadcast limits `common_tokens` and `common_contexts` do not affect the results. If the model's contexts exceed
    the limit, the texts are first scanned for rare contexts and then shuffled once to join with their predictions.
    """
    spark = docs.sparkSession
    is_short = octet_length("token") <= COMMON_TOKEN_BYTES
    token_summary = _summarize_counts(
        model.vocabulary, F.col("count"), common_tokens, may_be_common=is_short
    )
    context_summary = _summarize_counts(
        model.contexts,
        F.col("zeros") + F.col("ones"),
        common_contexts,
        may_be_common=lit(True),
    )
    tokens_bc = spark.sparkContext.broadcast(
        token_summary.common.toArrow().combine_chunks()
    )
    contexts_bc = spark.sparkContext.broadcast(
        _to_predictor_schema(context_summary.common).toArrow().sort_by("context")
    )

    texts = docs.select(struct(*cols(keep)).alias("kept"), col(text).alias("text"))
    predictions = lit(b"")
    if context_summary.distinct > common_contexts:
        texts = _with_rare_predictions(texts, model, contexts_bc)
        predictions = nvl("predictions", predictions)
    scorer_factory = partial(_make_scorer, model.settings, contexts_bc, tokens_bc)
    schema = "n_tokens bigint, n_known bigint, log_counts double, rare array<string>, n_bytes bigint, bits double"
    scored = annotate(
        texts, "text", scorer_factory, schema, _WORKING_BYTES, beside=[predictions]
    )
    scored = stage_table(
        scored.drop("text", "predictions").withColumn(
            "row", monotonically_increasing_id()
        )
    )

    rare_counts = join(
        scored.select("row", explode("rare").alias("token")),
        model.vocabulary,
        "token",
        match_missing=False,
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(log10(F.col("count") + 1)).alias("log_rare")
    )
    joined = scored.join(rare_counts.hint("merge"), "row", "left").fillna(
        0, ["n_rare", "log_rare"]
    )
    log_total = math.log10(token_summary.total + token_summary.distinct + 1)
    results = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.col("n_rare"),
        "train_tokens": lit(token_summary.total).cast("bigint"),
        "base_score": F.col("log_counts")
        + F.col("log_rare")
        - F.col("n_tokens") * log_total,
        "score": -F.col("bits") * math.log10(2),
        "n_bytes": F.col("n_bytes"),
        "bits_per_byte": F.col("bits") / F.col("n_bytes"),
    }
    columns = {
        name: F.col("kept")[name] for name in keep if name.lower() not in results
    } | results
    return joined.select([value.alias(name) for name, value in columns.items()])
