"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tallyband.functions.names import col
from tallyband.llm.compression import Compressor, Windows
from tallyband.llm.frames import TextFunction, annotate
from tallyband.llm.sampling import sample_by_label
from tallyband.llm.words import TokenizedTexts

UNDETERMINED = "und"

SAMPLE_TEXTS = 1000
EXCERPT_CHARACTERS = 1000
DICTIONARY_BYTES = 2**18

# Limit on the total size of the broadcast dictionaries. With many languages, each dictionary shrinks to fit.
MODEL_BYTES = 2**26

# Short windows limit back-references within a text, so its compressed size depends on the dictionary throughout.
_WINDOW_BYTES = 2048
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "target_length": 8,
}


def fit_dictionaries(
    docs: DataFrame,
    *,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    lang: str = "lang",
    text: str = "text",
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each language from excerpts of at most `sample_texts` of its texts.

    Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    text_with_letters = when(col(text).rlike(r"\p{L}"), col(text)).alias("text")
    examples = docs.select(col(lang).cast("string").alias("label"), text_with_letters)
    sample = sample_by_label(examples, sample_texts, EXCERPT_CHARACTERS)
    size = min(
        dictionary_bytes,
        MODEL_BYTES // max(sample.select("label").distinct().count(), 1),
    )
    excerpts = (
        sample.where(F.col("place") < sample_texts * size / dictionary_bytes)
        .toPandas()
        .sort_values("place")
    )
    contents = excerpts.groupby("label")["text"].agg(" ".join)
    return {
        label: TokenizedTexts(pa.array([text]), lower=True).stream.tobytes()[:size]
        for label, text in contents.items()
    }


def _make_classifier(dictionaries: Mapping[str, bytes]) -> TextFunction:
    languages = np.array([*dictionaries, UNDETERMINED], object)
    compressors = [
        Compressor(content, **_ZSTD_SEARCH_PARAMS)
        for content in (*dictionaries.values(), b"", b"")
    ]
    compressors = compressors[: max(len(dictionaries), 2)]

    def classify(texts: pa.Array) -> dict[str, np.ndarray]:
        windows = Windows.over(TokenizedTexts(texts, lower=True), _WINDOW_BYTES)
        sizes = np.stack(
            [
                np.add.reduceat(compressor.sizes(windows), windows.bounds[:-1])
                for compressor in compressors
            ],
            axis=1,
        )
        best_index = sizes[:, : max(len(dictionaries), 1)].argmin(axis=1)
        is_best = np.arange(sizes.shape[1]) == best_index[:, None]
        best_size = sizes[is_best]
        runner_up_size = np.where(is_best, np.inf, sizes).min(axis=1)
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            dictionaries
        )
        bytes_saved = np.maximum(runner_up_size - best_size, 0) * is_classifiable
        return {
            "best_lang": languages[np.where(is_classifiable, best_index, -1)],
            "margin": bytes_saved / runner_up_size,
            "score": 1 - np.exp(-bytes_saved / np.sqrt(best_size)),
        }

    return classify


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.02,
    text: str = "text",
) -> DataFrame:
    """Identify the language of each text by compressing all of it with every dictionary. Requires no shuffle.

    Adds `best_lang`, the language with the smallest compressed size (the first on ties); `margin`, the fraction of
    bytes saved relative to the runner-up, or to no dictionary if there is only one; and `score`, a confidence from 0
    to 1 that compares the bytes saved with the noise expected at that size. If the margin is below `min_margin`,
    `rejected` is true and `language` is `und`. If the text is null or has no letters, or there are no dictionaries,
    both language columns are `und` and the margin and score are 0.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    classified = annotate(
        docs,
        text,
        lambda: _make_classifier(dictionaries_bc.value),
        "best_lang string, margin double, score double",
    )
    is_rejected = F.col("margin") < min_margin
    language = when(is_rejected, UNDETERMINED).otherwise(F.col("best_lang"))
    return classified.withColumns({"rejected": is_rejected, "language": language})
