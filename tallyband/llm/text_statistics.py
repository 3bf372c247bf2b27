"""Text statistics used by the quality rules. Each distinct word in a batch is analysed and tokenised only once."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view

from tallyband.llm.frames import iter_text_slices
from tallyband.llm.vocabularies import Vocabulary, WordEncoder
from tallyband.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    to_python_strings,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

SCRIPTS = (
    "Common",
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Ethiopic",
    "Han",
    "Hangul",
    "Hiragana",
    "Katakana",
    "Other",
)

# Entropy grows with text length, so it is computed over passages of this many tokens and averaged.
PASSAGE_TOKENS = 128

SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "chars_per_token double, fallback_share double, token_entropy double, entropy_ratio double"
)

_WORDS_PER_CALL = 20_000
_PADDING = np.arange(-PASSAGE_TOKENS, 0, dtype=np.int32)
_LOST_BITS = np.arange(PASSAGE_TOKENS + 1) * np.log2(
    np.arange(PASSAGE_TOKENS + 1).clip(1)
)


def _script_table() -> np.ndarray:
    """Map each code point to its index in `SCRIPTS`. Non-letters are Common; letters of unlisted scripts are Other."""
    characters = (
        np.arange(0x32400, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(characters), np.uint8)
    patterns = {"Other": r"\p{L}+"} | {
        name: rf"[\p{{L}}&&\p{{{name}}}]+" for name in SCRIPTS[1:-1]
    }
    for name, pattern in patterns.items():
        for match in regex.finditer(pattern, characters, regex.V1):
            table[match.start() : match.end()] = SCRIPTS.index(name)
    return table


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    has_word = np.asarray(
        pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").take(
            lines.indices
        )
    )
    keys = (
        pc.list_parent_indices(split).to_numpy() * len(lines.dictionary)
        + lines.indices.to_numpy()
    )
    keys = np.sort(keys[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(lines.dictionary), minlength=len(texts)
    )


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens covered by a word n-gram that occurs more than once in the same text.

    N-grams are extended one word at a time, pruning those that no longer repeat. The end-of-text token occurs once
    per text, so no n-gram extends past it.
    """
    starts = np.arange(len(word_ids))
    ngram_ids = text_ids
    for offset in range(REPEAT_WORDS):
        keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WORDS):
        covered[starts + offset] = True
    return covered


class _WordEncodings:
    """The token ids of each distinct word under one vocabulary."""

    def __init__(self, encoder: WordEncoder, words: pa.Array):
        batches = (
            to_python_strings(words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = pa.concat_arrays(
            [
                pa.array(encoder.encode(batch), pa.large_list(pa.int32()))
                for batch in batches
            ]
        )
        self.is_fallback = encoder.is_fallback
        self.pieces = encoded.values.to_numpy()
        self.starts = encoded.offsets.to_numpy()
        self.sizes = np.where(pc.equal(words, " \n"), 0, np.diff(self.starts))

    def fertility(
        self, word_ids: np.ndarray, text_ids: np.ndarray, n_chars: np.ndarray
    ) -> np.ndarray:
        """Return the characters per token, fallback share, entropy and entropy ratio of each text."""
        sizes = self.sizes[word_ids]
        n_texts = len(n_chars)
        pieces = self.pieces[ranges(self.starts[word_ids], sizes)]
        n_tokens = np.bincount(text_ids, sizes, n_texts).astype(np.int64)
        n_fallbacks = np.diff(
            sizes_to_offsets(self.is_fallback[pieces])[sizes_to_offsets(n_tokens)]
        )

        # One row per passage. A text's last passage overlaps the previous one to fill its row; short texts are padded.
        n_passages = -(-n_tokens // PASSAGE_TOKENS)
        width = np.minimum(n_tokens, PASSAGE_TOKENS)
        row_text_ids = sizes_to_run_ids(n_passages)
        starts = sizes_to_offsets(n_tokens)[row_text_ids] + np.minimum(
            ranges(0, n_passages) * PASSAGE_TOKENS, (n_tokens - width)[row_text_ids]
        )
        rows = sliding_window_view(np.append(pieces, _PADDING), PASSAGE_TOKENS)[starts]
        rows = np.sort(
            np.where(
                np.arange(PASSAGE_TOKENS) < width[row_text_ids, None], rows, _PADDING
            ),
            axis=1,
        )
        run_starts = np.flatnonzero(np.diff(rows, axis=1, prepend=np.int32(2**30)))
        counts = np.diff(run_starts, append=rows.size)
        redundant_bits = np.bincount(
            row_text_ids[run_starts // PASSAGE_TOKENS], _LOST_BITS[counts], n_texts
        )
        entropy = np.log2(np.maximum(width, 1)) - redundant_bits / np.maximum(
            n_passages * width, 1
        )
        n_tokens = np.maximum(n_tokens, 1)
        return np.stack(
            [
                n_chars / n_tokens,
                n_fallbacks / n_tokens,
                entropy,
                entropy / np.log2(np.maximum(width, 2)),
            ]
        )


class _Lexicon:
    """Precomputed features of each distinct token in a batch. The end-of-text token has no characters or pieces."""

    def __init__(
        self, words: pa.Array, encoders: Sequence[WordEncoder], script_table: np.ndarray
    ):
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(to_python_strings(words)).encode("utf-32-le"), np.uint32
        )
        starts = sizes_to_offsets(lengths)[:-1]
        self.characters = np.where(pc.equal(words, " \n"), 0, lengths - 1)
        self.symbols = np.add.reduceat(
            np.isin(code_points, list(map(ord, SYMBOLS))), starts, dtype=np.int64
        )
        self.scripts = np.maximum.reduceat(
            script_table.take(code_points, mode="clip"), starts
        )
        self.spellings = [_WordEncodings(encoder, words) for encoder in encoders]

    def measure(
        self, word_ids: np.ndarray, token_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        text_ids = sizes_to_run_ids(token_counts)
        starts = sizes_to_offsets(token_counts)[:-1]
        bins = text_ids * len(SCRIPTS) + self.scripts[word_ids]
        by_script = np.bincount(
            bins, self.characters[word_ids], len(starts) * len(SCRIPTS)
        ).reshape(-1, len(SCRIPTS))
        n_chars = by_script.sum(axis=1).astype(np.int64)
        by_script[:, 0] = 0
        fertility = np.mean(
            [
                encoding.fertility(word_ids, text_ids, n_chars)
                for encoding in self.spellings
            ],
            axis=0,
        )
        return {
            "word_chars": n_chars,
            "n_symbols": np.add.reduceat(self.symbols[word_ids], starts),
            "n_repeat_words": np.add.reduceat(
                _in_repeated_window(word_ids, text_ids), starts, dtype=np.int64
            ),
            "script": np.take(SCRIPTS, by_script.argmax(axis=1)),
            **dict(
                zip(
                    (
                        "chars_per_token",
                        "fallback_share",
                        "token_entropy",
                        "entropy_ratio",
                    ),
                    fertility,
                )
            ),
        }


class TextStatistics:
    """Computes the `SCHEMA` columns. Texts share one lexicon but are processed in chunks that fit in the CPU cache."""

    RUN_BYTES = 2**18

    def __init__(self, vocabularies: Iterable[Vocabulary]):
        self.encoders = [vocabulary.word_encoder() for vocabulary in vocabularies]
        self.script_table = _script_table()

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        chunks = list(iter_text_slices(texts, self.RUN_BYTES))
        counts, tokens = zip(
            *(
                (words.word_counts, words.tokens().cast(pa.string()))
                for words in map(TokenizedTexts, chunks)
            )
        )
        tokens = pa.chunked_array(tokens).dictionary_encode().chunks
        lexicon = _Lexicon(tokens[-1].dictionary, self.encoders, self.script_table)
        chunk_stats = [
            lexicon.measure(ids.indices.to_numpy(), n_words + 1)
            for ids, n_words in zip(tokens, counts)
        ]
        columns = {
            name: [stats[name] for stats in chunk_stats] for name in chunk_stats[0]
        }
        columns |= {
            "n_words": counts,
            "n_dup_lines": list(map(_count_duplicate_lines, chunks)),
        }
        return {name: np.concatenate(values) for name, values in columns.items()}
