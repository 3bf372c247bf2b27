import math
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyband.llm.token_counts import UnigramTrie, count_tokens
from tallyband.llm.vocabularies import PIECE_MODEL, Vocabulary
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, SYLLABLES, make_documents, generate_text

PIECES = {
    "▁": -1.0,
    "a": -2.1,
    "b": -2.3,
    "▁a": -2.9,
    "ab": -3.7,
    "bab": -3.1,
    "aaé": -9.2,
}


@pytest.fixture(scope="module")
def scores():
    return Vocabulary.load(PIECE_MODEL).piece_scores()


def enumerate_segmentations(text):
    """Yield the score and token count of every possible segmentation of the text."""
    if not text:
        yield 0.0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in PIECES or end == 1:
            score, count = (
                (PIECES[text[:end]], 1)
                if text[:end] in PIECES
                else (-19.2, len(text[0].encode()))
            )
            yield from (
                (score + suffix_score, count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(text[end:])
            )


def test_terminals_match_highest_scoring_segmentation():
    words = sorted(
        "".join(letters)
        for length in range(6)
        for letters in product("abé", repeat=length)
    )
    for word, terminal in zip(words, UnigramTrie(PIECES).terminals(words)):
        assert tuple(terminal) == pytest.approx(
            max(enumerate_segmentations(f"▁{word}"))
        )


def test_each_shared_prefix_is_scored_once():
    class CountingTrie(UnigramTrie):
        nodes = 0

        def child(self, node, character):
            self.nodes += 1
            return super().child(node, character)

    trie = CountingTrie(PIECES)
    texts = ["abab ab abb abab", "b abba ab"]
    trie(pa.array(texts))
    assert trie.nodes == len(
        {word[:end] for word in " ".join(texts).split() for end in range(len(word) + 1)}
    )


def test_rank_based_scores_form_probability_distribution(scores):
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert scores["▁the"] > scores["▁theory"] and "<0x41>" not in scores


def test_token_counts_match_reference_unigram_tokenizer(documents, scores):
    fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *fallbacks, *scores.items()], 0, byte_fallback=True
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    texts = [*EDGE_CASE_TEXTS, "w" * 4_000 + "ord", "The quick  brown fox.\nIt jumps "]
    texts += [generate_text(1, 500, lang) for lang in SYLLABLES]
    expected = [
        (doc_id, len(tokenizer.encode(f" {text}")) if text else 0)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        count_tokens(documents(make_documents(texts)), scores).select(
            "doc_id", "n_tokens"
        ),
        expected,
    )
