"""Count the tokens of each text under a unigram model, scoring each shared pre-token prefix only once.

A pre-token is a SentencePiece space marker plus everything up to the next space. Each task inserts the distinct
pre-tokens of its texts into a trie. A node holds the forward score of the best segmentation of its prefix, and a
terminal node stores that segmentation's token count. The corpus is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import zip_longest
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyband.llm.frames import annotate
from tallyband.llm.words import to_python_strings

SPACE_MARK = "▁"

# An out-of-vocabulary character scores this far below the rarest piece and counts as one token per byte.
UNKNOWN_PENALTY = 10.0

# Larger batches share more prefixes, so each text adds fewer trie nodes.
_TRIE_TEXT_BYTES = 32 * 2**20

# Deeper nodes are recomputed for each pre-token, so that two with a huge common prefix cannot exhaust memory.
_MAX_TRIE_DEPTH = 1_000

# A partially matched piece: the characters matched so far, and the score and token count before it.
_OpenPiece = tuple[str, float, int]


class UnigramTrie:
    """Viterbi segmentation along the paths of a trie.

    A node is a list of partially matched pieces. The last is empty and holds the best score and token count for the
    node's prefix. Pre-tokens are inserted in sorted order, so a branch is never revisited and only the nodes shared
    with the next pre-token need to stay in memory.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.scores = {
            piece[:end]: -math.inf for piece in scores for end in range(1, len(piece))
        } | dict(scores)

    def child(self, node: list[_OpenPiece], character: str) -> list[_OpenPiece]:
        scores = self.scores
        open_pieces = []
        best_score = -math.inf
        best_count = 0
        for prefix, prev_score, count in node:
            piece = prefix + character
            score = scores.get(piece)
            if score is not None:
                open_pieces.append((piece, prev_score, count))
                if prev_score + score > best_score:
                    best_score = prev_score + score
                    best_count = count + 1
        if (
            score is None or score == -math.inf
        ) and prev_score + self.unknown > best_score:
            best_score = prev_score + self.unknown
            best_count = count + len(character.encode())
        open_pieces.append(("", best_score, best_count))
        return open_pieces

    def terminals(self, words: Sequence[str]) -> np.ndarray:
        """Return the score and token count of each word's pre-token. Expects `words` in sorted order."""
        path = [self.child([("", 0.0, 0)], SPACE_MARK)]
        results = np.empty((len(words), 2))
        for row, (word, next_word) in enumerate(
            zip_longest(words, words[1:], fillvalue="")
        ):
            prefix_length = len(commonprefix((word, next_word[:_MAX_TRIE_DEPTH])))
            node = path[-1]
            for character in word[len(path) - 1 :]:
                node = self.child(node, character)
                if len(path) <= prefix_length:
                    path.append(node)
            del path[prefix_length + 1 :]
            results[row] = node[-1][1:]
        return results

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, SPACE_MARK, " "), " ")
        words = split.flatten().dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        terminals = np.empty((len(order), 2))
        terminals[order] = self.terminals(
            to_python_strings(words.dictionary.take(order))
        )
        offsets = split.offsets.to_numpy()
        is_non_empty = pc.binary_length(texts).to_numpy() > 0
        score, count = (
            np.add.reduceat(column[words.indices.to_numpy()], offsets[:-1])
            for column in terminals.T
        )
        return {
            "n_pre_tokens": np.where(is_non_empty, np.diff(offsets), 0),
            "n_tokens": np.where(is_non_empty, count, 0).astype(np.int64),
            "log_probability": np.where(is_non_empty, score, 0.0),
        }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], *, text: str = "text"
) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and `log_probability` (natural log) for each text's best segmentation.

    `piece_scores` maps each piece to its log probability; see `Vocabulary.piece_scores`. As in SentencePiece, each
    text has an implicit leading space. A null or empty text has no tokens and log probability 0. Ties between
    segmentations go to the one with the longer last piece.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(piece_scores))
    schema = "n_pre_tokens bigint, n_tokens bigint, log_probability double"
    return annotate(
        docs,
        text,
        lambda: UnigramTrie(broadcast_scores.value),
        schema,
        _TRIE_TEXT_BYTES,
    )
