"""Quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so they tokenise low-quality text differently: symbol spam and
all-caps text yield short tokens, broken encodings fall back to raw bytes, and filler yields few distinct tokens.
Typical values vary by language, so tolerance bands are set around the corpus medians for each language and script.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from tallyband.functions.names import col
from tallyband.llm.frames import annotate, unused_column_name, apply_preserving_columns
from tallyband.llm.text_statistics import SCHEMA, TextStatistics
from tallyband.llm.vocabularies import Vocabulary
from tallyband.operators.joins import join, join_balanced
from tallyband.storage import stage_table

BANDED_METRICS = ("chars_per_token", "fallback_share", "entropy_ratio")

# Sharing a lexicon across a larger batch reduces the number of new words added per text.
_LEXICON_TEXT_BYTES = 16 * 2**20

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the tolerance bands on text metrics.

    A band extends `deviations` robust standard deviations from the median. To avoid rejecting harmless variation in a
    homogeneous corpus, each band has a minimum width: `shorter_tokens`, `longer_tokens` and `lower_entropy` are
    fractions of the median, and `extra_fallback` is absolute. Metrics are noisy for short texts, so their bands are
    wider: at `noisy_words` words, sampling variance is taken to equal the variance between texts. Fitting a band
    requires at least `min_documents` distinct texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 5.0
    shorter_tokens: float = 0.2
    longer_tokens: float = 0.8
    lower_entropy: float = 0.06
    extra_fallback: float = 0.05
    noisy_words: int = 120
    min_documents: int = 10

    def fails_base(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def bands(self) -> Column:
        """Return an aggregate expression for each metric's `median` and the tolerance `below` or `above` it.

        Metrics are rounded first, so the aggregation state stays a small histogram regardless of group size.
        """
        length, fallback, entropy = (
            percentile(F.round(name, 3), [0.25, 0.5, 0.75]) for name in BANDED_METRICS
        )

        def build_band(quartiles: Column, **min_widths: Column) -> Column:
            spread = self.deviations * (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
            widths = (
                greatest(spread, min_width).alias(side)
                for side, min_width in min_widths.items()
            )
            return struct(quartiles[1].alias("median"), *widths)

        bands = struct(
            build_band(
                length,
                below=length[1] * self.shorter_tokens,
                above=length[1] * self.longer_tokens,
            ).alias(BANDED_METRICS[0]),
            build_band(fallback, above=lit(self.extra_fallback)).alias(
                BANDED_METRICS[1]
            ),
            build_band(entropy, below=entropy[1] * self.lower_entropy).alias(
                BANDED_METRICS[2]
            ),
        )
        return when(count("*") >= self.min_documents, bands)

    def reason(self, bands: Column) -> Column:
        """Return the name of the first rule that a text fails, or null if it passes all of them."""
        noise_factor = sqrt(1 + self.noisy_words / greatest("n_words", lit(1)))
        length_delta, fallback_delta, entropy_delta = (
            (F.col(name) - bands[name].median) / noise_factor for name in BANDED_METRICS
        )
        return (
            when(F.col("n_words") < self.min_words, "few_words")
            .when(self.fails_base(), "repeated_words")
            .when(fallback_delta > bands.fallback_share.above, "byte_fallback")
            .when(-length_delta > bands.chars_per_token.below, "short_tokens")
            .when(length_delta > bands.chars_per_token.above, "long_tokens")
            .when(-entropy_delta > bands.entropy_ratio.below, "low_entropy")
        )


def measure_texts(
    docs: DataFrame, vocabularies: Sequence[Vocabulary], *, text: str = "text"
) -> DataFrame:
    """Add quality metrics for each text. Words are split on ASCII whitespace. With no words, all numeric metrics are 0.

    - `n_words`, and the number of code points (`word_chars`) and symbols (`n_symbols`) in those words.
    - `n_dup_lines`, non-blank lines that duplicate an earlier line, and `n_repeat_words`, words covered by a 5-gram
      that occurs more than once in the text.
    - `script`, the dominant script of the words' characters, or Common if the text has no letters.
    - Averaged over the vocabularies: `chars_per_token`, `fallback_share` (fraction of byte-fallback tokens),
      `token_entropy` (bits, within 128-token windows), and `entropy_ratio` (entropy relative to its maximum).
    """
    if not vocabularies:
        raise ValueError("At least one vocabulary is needed")
    vocabularies_bc = docs.sparkSession.sparkContext.broadcast(
        list(map(astuple, vocabularies))
    )
    return annotate(
        docs,
        text,
        lambda: TextStatistics(starmap(Vocabulary, vocabularies_bc.value)),
        SCHEMA,
        _LEXICON_TEXT_BYTES,
    )


def fit_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules(), *, lang: str = "lang"
) -> DataFrame:
    """Fit `bands` for each `lang` and `script` on the texts that pass the base rules, counting duplicates once.

    A null or rare language falls back to the bands of its script. A rare script has no bands.
    """
    valid_metrics = (
        metrics.filter(~rules.fails_base())
        .select(col(lang).alias("lang"), "script", *BANDED_METRICS)
        .distinct()
    )
    language_bands = valid_metrics.groupBy("lang", "script").agg(
        when(F.col("lang").isNotNull(), rules.bands()).alias("own")
    )
    joined = join_balanced(
        language_bands,
        valid_metrics.groupBy("script").agg(rules.bands().alias("shared")),
        "script",
    )
    return joined.select("lang", "script", coalesce("own", "shared").alias("bands"))


def assess_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    *,
    lang: str = "lang",
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add the `measure_texts` metrics, `base_failed`, the rejection `reason` if any, and a `kept` flag.

    Null or empty texts fail the minimum word count. Where `fit_bands` yields no bands, only the base rules apply. The
    measured rows are staged once in the shared folder, which is much cheaper with `keep_text=False`.
    """
    metrics = measure_texts(docs, vocabularies, text=text)
    metrics = stage_table(metrics if keep_text else metrics.drop(text))
    bands_col = unused_column_name(metrics, "bands")
    fitted_bands = stage_table(fit_bands(metrics, rules, lang=lang)).toDF(
        lang, "script", bands_col
    )
    reason = rules.reason(col(bands_col))
    result_columns = {
        "base_failed": rules.fails_base(),
        "reason": reason,
        "kept": reason.isNull(),
    }
    return (
        join(metrics, fitted_bands, [lang, "script"], "left")
        .withColumns(result_columns)
        .drop(bands_col)
    )


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: QualityRules = QualityRules(),
    *,
    lang: str = "lang",
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns unchanged."""

    def filter_by_quality(texts: DataFrame) -> DataFrame:
        return assess_quality(texts, vocabularies, rules, lang=lang, text=text).filter(
            "kept"
        )

    return apply_preserving_columns(docs, [lang, text], filter_by_quality)
