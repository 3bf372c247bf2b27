"""Public tokenizer vocabularies. Each file is read once and shipped with the job, so executors need no local copy."""

import base64
import math
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

PIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenizer pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokenizers overflow the stack on very long words, so those are encoded in chunks of this many characters.
MAX_WORD_LENGTH = 10_000


@dataclass(frozen=True)
class WordEncoder:
    """Encodes space-prefixed words. `is_fallback` marks the byte-fallback token ids."""

    encode_short: Callable[[list[str]], list[list[int]]]
    is_fallback: np.ndarray

    def encode(self, words: list[str]) -> list[list[int]]:
        if max(map(len, words)) <= MAX_WORD_LENGTH:
            return self.encode_short(words)
        chunked = (
            [
                f" {word[i : i + MAX_WORD_LENGTH]}"
                for i in range(1, len(word), MAX_WORD_LENGTH)
            ]
            for word in words
        )
        return [
            list(chain.from_iterable(self.encode_short(chunks))) for chunks in chunked
        ]


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece `.model` file or a byte-level BPE `.tiktoken` rank file."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        if not name.endswith((".model", ".tiktoken")):
            raise ValueError(f"{name!r} is neither a .model nor a .tiktoken file")
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def word_encoder(self) -> WordEncoder:
        """Build a word encoder. In a byte-level vocabulary, fallback tokens are those with a partial character."""
        if self.name.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            is_byte = np.array(
                [
                    model.is_byte(piece) or model.is_unknown(piece)
                    for piece in range(len(model))
                ]
            )
            return WordEncoder(
                lambda words: model.encode([word[1:] for word in words], num_threads=1),
                is_byte,
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            self.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        is_partial = np.zeros(encoding.n_vocab, bool)
        is_partial[
            [
                rank
                for token, rank in ranks.items()
                if token.decode(errors="ignore").encode() != token
            ]
        ] = True
        return WordEncoder(
            lambda words: list(map(encoding.encode_ordinary, words)), is_partial
        )

    def piece_scores(self) -> dict[str, float]:
        """Return the log probability of each non-special piece in a SentencePiece model.

        Unigram models store these directly. BPE models only rank their pieces with integer scores, so the ranks are
        converted to probabilities using Zipf's law.
        """
        if not self.name.endswith(".model"):
            raise ValueError(f"{self.name!r} is not a SentencePiece model")
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece): model.get_score(piece) for piece in normal_pieces
        }
        if not all(score.is_integer() for score in scores.values()):
            return scores
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked = sorted(scores, key=scores.get, reverse=True)
        return {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked, 1)
        }


def fertility_vocabularies(folder: str | None = None) -> list[Vocabulary]:
    """Load two multilingual vocabularies with different byte-fallback strategies."""
    return [Vocabulary.load(name, folder) for name in (PIECE_MODEL, MULTILINGUAL_RANKS)]
