"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton, reading each text once."""

import math
import string
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tallyband.functions.names import col
from tallyband.llm.frames import (
    annotate,
    unused_column_name,
    text_or_empty,
    apply_preserving_columns,
)
from tallyband.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tallyband.storage import stage_table

WINDOW_WORDS = 10

# An automaton uses about 50 bytes of memory per byte of window text.
AUTOMATON_BYTES = 8 * 2**20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_IS_WORD_BYTE = ~np.isin(np.arange(129), list(NOT_ALPHANUMERIC))


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int, item_key: str, fields: Sequence[str]
) -> DataFrame:
    """Return distinct (`window`, `item`) pairs. Windows never span fields, and a shorter field yields one window."""
    field = explode(array(*map(text_or_empty, fields))).alias("field")
    texts = benchmark.select(col(item_key).cast("string").alias("item"), field)
    lowercased = translate("field", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    tokenized = texts.select("item", words).filter("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return tokenized.select(explode(windows).alias("window"), "item").distinct()


def _run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


class _Scanner:
    """Byte-level Aho-Corasick matcher. Windows are padded with spaces so that only whole words match."""

    def __init__(self, windows: pa.Table):
        self.items = windows["items"].to_pylist()
        self.widths = np.zeros(len(windows), np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(windows["window"].to_pylist()):
            self.automaton.add_word(f" {window} ".encode().decode("latin-1"), window_id)
            self.widths[window_id] = window.count(" ") + 1
        self.automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        tokenized = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        matches = (
            self.automaton.iter(tokenized.stream.tobytes().decode("latin-1"))
            if self.items
            else ()
        )
        end_offsets, windows = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(tokenized.token_bounds, end_offsets)
        n_tokens = len(tokenized.token_bounds)
        deltas = np.bincount(
            ends - self.widths[windows], minlength=n_tokens
        ) - np.bincount(ends, minlength=n_tokens)
        is_hit = np.cumsum(deltas) > 0
        match_bounds = np.searchsorted(ends, tokenized.text_bounds)

        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        for row in np.flatnonzero(np.diff(match_bounds)):
            code_points = np.frombuffer(
                texts[row].as_py().encode("utf-32-le"), np.uint32
            )
            word_bounds = _run_boundaries(_IS_WORD_BYTE.take(code_points, mode="clip"))
            runs = _run_boundaries(
                is_hit[tokenized.text_bounds[row] : tokenized.text_bounds[row + 1]]
            )
            spans[row] = [
                (word_bounds[start, 0], word_bounds[end - 1, 1], start, end)
                for start, end in runs
            ]
            matched_windows = np.unique(
                windows[match_bounds[row] : match_bounds[row + 1]]
            )
            item_ids[row] = list(
                {item for window in matched_windows for item in self.items[window]}
            )
        return {"n_words": tokenized.word_counts, "spans": spans, "item_ids": item_ids}


def _scan(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    grouped = windows.groupBy("window").agg(collect_list("item").alias("items"))
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(grouped.toArrow())
    schema = f"n_words bigint, spans {_SPANS}, item_ids array<string>"
    return annotate(docs, text, lambda: _Scanner(broadcast_windows.value), schema)


def _merge_spans(spans: Column) -> Column:
    """Sort the spans and merge those with overlapping or adjacent word ranges."""

    def add_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last.end, span.end))
        extended = extended.withField(
            "end_word", greatest(last.end_word, span.end_word)
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(sort_array(spans), array().cast(_SPANS), add_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    item_key: str = "item_id",
    fields: Sequence[str] = ("text",),
    text: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Flag passages that match `window_words` consecutive words from any of a benchmark item's `fields`.

    Matching ignores ASCII case and punctuation. Adds `n_words`; `spans`, the matches as half-open code point and word
    ranges in the original text; `item_ids`, sorted as strings; `n_hit`, the number of words in the spans; and
    `contaminated`. A null text has no words. An item without words matches nothing, rows with the same item id are
    treated as one item, and an item with a null id produces matches but is omitted from `item_ids`.

    The corpus is not shuffled. The windows' size is checked before broadcasting, and a benchmark larger than roughly
    `automaton_bytes` is sharded across several automata, one pass each, with the same result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    windows = build_benchmark_windows(benchmark, window_words, item_key, fields)
    (total_bytes,) = windows.agg(
        F.sum(octet_length(concat_ws(" ", "window", "item")))
    ).first()
    num_shards = max(1, math.ceil((total_bytes or 0) / automaton_bytes))
    shard = pmod(xxhash64("window", "item"), lit(num_shards))

    result = _scan(docs, windows.filter(shard == 0), text)
    prev_spans = unused_column_name(result, "spans")
    prev_items = unused_column_name(result, "items")
    for shard_id in range(1, num_shards):
        staged = stage_table(result).withColumns(
            {prev_spans: F.col("spans"), prev_items: F.col("item_ids")}
        )
        merged = {
            "spans": _merge_spans(concat(prev_spans, "spans")),
            "item_ids": array_union(prev_items, "item_ids"),
        }
        result = (
            _scan(staged, windows.filter(shard == shard_id), text)
            .withColumns(merged)
            .drop(prev_spans, prev_items)
        )

    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    summary_cols = {
        "item_ids": sort_array("item_ids"),
        "n_hit": n_hit,
        "contaminated": size("spans") > 0,
    }
    return result.withColumns(summary_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the given options, leaving the rest unchanged."""

    def decontaminate(texts: DataFrame) -> DataFrame:
        return find_contamination(texts, benchmark, text=text, **options).filter(
            "NOT contaminated"
        )

    return apply_preserving_columns(docs, [text], decontaminate)
