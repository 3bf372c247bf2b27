"""Score toxicity by compression distance: toxic windows compress better against a dictionary of toxic text.

Toxic text is mostly ordinary text, so dictionaries built on frequency alone would differ only by noise. Each is
instead trained on discriminative fragments: those significantly more frequent in its class than in the other.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, nullif

from tallyband.functions.missing import get_column_type
from tallyband.functions.names import col
from tallyband.llm.compression import Compressor, Windows
from tallyband.llm.frames import TextFunction, annotate
from tallyband.llm.sampling import sample_by_label
from tallyband.llm.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    TokenizedTexts,
    sizes_to_run_ids,
)

THRESHOLD = 0.7
SAMPLE_TEXTS = 2000
DICTIONARY_BYTES = 2**14

WINDOW_BYTES = 128
GRAM_BYTES = 5

# A text is scored by its most toxic passage of this many windows. Training excerpts are one passage long.
PASSAGE_WINDOWS = 32

# Thresholds on the bytes saved by the toxic dictionary over the ordinary one. A window gets one flag per threshold met.
GAINS = (1, 3, 5)

_NUM_FOLDS = 4

# Minimum between-class frequency ratio and log-likelihood ratio for an n-gram to count as discriminative.
_MIN_RATIO = 8.0
_MIN_EVIDENCE = 8.0

# Only whole n-grams match and literals are not entropy coded, so the compressed size reflects dictionary coverage.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": GRAM_BYTES,
    "target_length": 1,
}


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries and the calibrated `weights` that map a passage's flags to log odds."""

    toxic: bytes = field(repr=False)
    ordinary: bytes = field(repr=False)
    weights: Sequence[float]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)


class _Grams:
    """Counts of the byte n-grams that fall within a single word and its surrounding spaces.

    Each n-gram is counted once per distinct context, so duplicated passages count only once.
    """

    def __init__(self, texts: pa.Array):
        self.stream = _tokenize(texts).stream.tobytes()
        u64_windows = np.ndarray(
            len(self.stream) + 8, "<u8", bytes(8) + self.stream + bytes(8), strides=(1,)
        )
        self.at_place = u64_windows[8:] & np.uint64(256**GRAM_BYTES - 1)
        context_hash = (u64_windows[:-8] + u64_windows[8:]) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> np.uint64(8 * GRAM_BYTES)
        context_bits = np.uint64(64 - 8 * GRAM_BYTES)
        in_one_word = (
            self.at_place.view(np.uint8).reshape(-1, 8)[:, 1 : GRAM_BYTES - 1] != SPACE
        ).all(axis=1)
        occurrences, _ = np.unique(
            (self.at_place << context_bits | context_hash)[in_one_word],
            return_counts=True,
        )
        self.distinct, self.counts = np.unique(
            occurrences >> context_bits, return_counts=True
        )

    def dictionary(self, other: "_Grams", max_bytes: int) -> bytes:
        """Build a dictionary of the most common fragments whose n-grams are far more frequent here than in `other`."""
        other_counts = np.zeros(len(self.distinct))
        _, self_idx, other_idx = np.intersect1d(
            self.distinct, other.distinct, assume_unique=True, return_indices=True
        )
        other_counts[self_idx] = other.counts[other_idx]
        share = (self.counts.sum() + 1) / (self.counts.sum() + other.counts.sum() + 2)
        totals = self.counts + other_counts
        llr = self.counts * np.log(self.counts / totals / share)
        llr += other_counts * np.log(np.maximum(other_counts, 1) / totals / (1 - share))
        is_discriminative = (
            self.counts / share >= _MIN_RATIO * other_counts / (1 - share)
        ) & (llr >= _MIN_EVIDENCE)

        is_match = np.asarray(
            pc.is_in(self.at_place, pa.array(self.distinct[is_discriminative]))
        )
        spans = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(
            -1, 2
        )
        fragments = Counter(
            self.stream[start : end + GRAM_BYTES - 1] for start, end in spans.tolist()
        )
        return b"\0".join(
            fragment for fragment, _ in reversed(fragments.most_common())
        )[-max_bytes:]


def _build_dictionaries(
    texts: pa.Array, is_toxic: np.ndarray, max_bytes: int
) -> tuple[bytes, bytes]:
    toxic = _Grams(texts.filter(is_toxic))
    ordinary = _Grams(texts.filter(~is_toxic))
    return toxic.dictionary(ordinary, max_bytes), ordinary.dictionary(toxic, max_bytes)


class _DictionaryComparator:
    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic = Compressor(toxic, **_ZSTD_SEARCH_PARAMS)
        self.ordinary = Compressor(ordinary, **_ZSTD_SEARCH_PARAMS)

    def worst_passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum flagged windows in any passage (per threshold and text), and each text's window count."""
        windows = Windows.over(_tokenize(texts), WINDOW_BYTES, GRAM_BYTES)
        gains = self.ordinary.sizes(windows) - self.toxic.sizes(windows)
        counts = np.diff(windows.bounds)
        prefix_sums = np.cumulative_sum(
            gains >= np.array(GAINS)[:, None], axis=1, include_initial=True
        )
        ends = np.minimum(
            np.arange(len(gains)) + PASSAGE_WINDOWS,
            windows.bounds[1:][sizes_to_run_ids(counts)],
        )
        return (
            np.maximum.reduceat(
                prefix_sums[:, ends] - prefix_sums[:, :-1], windows.bounds[:-1], axis=1
            ),
            counts,
        )


def _build_features(n_flagged: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    flagged_share = n_flagged / (np.minimum(n_windows, PASSAGE_WINDOWS) + 1)
    return np.vstack(
        [np.ones(len(n_windows)), np.log1p(n_flagged), 4 * np.sqrt(flagged_share)]
    ).T


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a class-balanced ridge logistic regression and return its weights."""
    sample_weights = (
        len(is_toxic) / 2 / np.bincount(is_toxic, minlength=2)[is_toxic.astype(int)]
    )
    weights = np.zeros(features.shape[1])
    ridge = 0.3 * np.eye(features.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (is_toxic - probs)) - ridge @ weights,
        )
    return weights


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    *,
    count: int = 2 * SAMPLE_TEXTS,
    key: str = "doc_id",
    label: str = "toxic",
) -> DataFrame:
    """Sample up to `count` keys per label (0 and 1) and return their documents with the label attached.

    Use this when labels are in a separate table: only the sampled keys are broadcast, and no text is shuffled.
    """
    keys = labels.select(
        col(label).cast("int").alias("label"), col(key).cast("string").alias("text")
    )
    sampled = sample_by_label(keys.filter("label IN (0, 1)"), count)
    sampled = sampled.select(
        F.col("text").cast(get_column_type(docs, key)).alias(key),
        F.col("label").alias(label),
    )
    return docs.drop(label).join(broadcast(sampled), key)


def fit_toxicity(
    labelled: DataFrame,
    *,
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    prior: float = 0.25,
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on up to `sample_texts` distinct texts per label (0 and 1), using one excerpt from each.

    Flag weights are calibrated out of fold, on texts held out from the dictionaries.
    `prior` is the assumed fraction of toxic texts; raising it increases both recall and false positives.
    Rows with any other label or a null or empty text are ignored. If either label is absent, every text scores 0.5.
    """
    examples = labelled.select(
        col(label).cast("int").alias("label"), nullif(col(text), lit("")).alias("text")
    )
    sample = sample_by_label(
        examples.filter("label IN (0, 1)"), sample_texts, PASSAGE_WINDOWS * WINDOW_BYTES
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("place", "ascending")])
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(b"", b"", (0.0,) * (1 + 2 * len(GAINS)))

    folds = np.arange(len(texts)) % _NUM_FOLDS
    n_flagged = np.zeros((len(GAINS), len(texts)))
    n_windows = np.zeros(len(texts))
    for held_out in (folds == fold for fold in np.unique(folds)):
        comparator = _DictionaryComparator(
            *_build_dictionaries(
                texts.filter(~held_out), is_toxic[~held_out], dictionary_bytes
            )
        )
        n_flagged[:, held_out], n_windows[held_out] = comparator.worst_passages(
            texts.filter(held_out)
        )
    weights = _calibrate(_build_features(n_flagged, n_windows), is_toxic)
    weights[0] += np.log(prior / (1 - prior))
    return ToxicityModel(
        *_build_dictionaries(texts, is_toxic, dictionary_bytes), tuple(weights.tolist())
    )


def _make_scorer(model: ToxicityModel) -> TextFunction:
    comparator = _DictionaryComparator(model.toxic, model.ordinary)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        n_flagged, n_windows = comparator.worst_passages(texts)
        probs = 1 / (
            1
            + np.exp(
                -(_build_features(n_flagged, n_windows) * model.weights).sum(axis=1)
            )
        )
        return {"n_windows": n_windows, "n_flagged": n_flagged[0], "score": probs}

    return score_batch


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Score each text by compressing all its windows against both dictionaries, without a shuffle.

    Adds `n_windows`, `n_flagged` (in the most toxic passage), `score` (the probability of toxicity) and `predicted`
    (1 if `score >= threshold`). A null or empty text scores the same as any text with no flagged windows.
    """
    scored = annotate(
        docs,
        text,
        lambda: _make_scorer(model),
        "n_windows bigint, n_flagged bigint, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
