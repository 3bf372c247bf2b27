import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallyband.llm import context_mixing
from tallyband.llm.context_mixing import BitPredictors, ContextMixer, MixerSettings
from tallyband.llm.scoring import COMMON_TOKENS, fit_language_model, score_texts
from tallyband.llm.words import TokenizedTexts
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    make_documents,
    generate_text,
    split_words,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed) for seed in range(30)),
    generate_text(0),
]
SETTINGS = MixerSettings()


def tokenize(text):
    return [*split_words(lowercase_ascii(text)), "\n"]


def iter_bit_contexts(text):
    """For each byte of the text, yield the previous byte and a list of (contexts, bit) pairs, one per bit."""
    stream = bytes(4) + "".join(f" {token}" for token in tokenize(text)).encode()
    for offset in range(4, len(stream)):
        bits = f"{stream[offset]:08b}"
        contexts = [
            [
                (stream[offset - order : offset], bits[:bit_index])
                for order in SETTINGS.orders
            ]
            for bit_index in range(8)
        ]
        yield stream[offset - 1], list(zip(contexts, map(int, bits)))


def compute_reference_bits(text, counts):
    """Compute the code length in bits using a bit-by-bit reference mixer with unhashed contexts and full precision."""
    weights = defaultdict(
        lambda: np.tile(SETTINGS.first_weights().astype(float), (8, 1))
    )
    gradients = defaultdict(lambda: np.zeros((8, 4)))
    gate_counts = Counter()
    total_bits = 0.0
    for prev_byte, bits in iter_bit_contexts(text):
        gate = (prev_byte == 32, prev_byte >= 0xC0)
        for bit_index, (contexts, bit) in enumerate(bits):
            prob, logits = 0.5, []
            for context in contexts:
                n_same = counts[context, bit]
                n_opposite = counts[context, 1 - bit]
                prob = (n_same + SETTINGS.prior_weight * prob) / (
                    n_same + n_opposite + SETTINGS.prior_weight
                )
                logits.append(np.clip(math.log(prob / max(1 - prob, 1e-30)), -12, 12))
            mixed_prob = 0.5 + (
                1 / (1 + math.exp(-weights[gate][bit_index] @ logits)) - 0.5
            ) * (1 - 2**-14)
            total_bits -= math.log2(mixed_prob)
            gradients[gate][bit_index] += (1 - mixed_prob) * np.array(logits)
        gate_counts[gate] += 1
        if gate_counts[gate] % SETTINGS.block_bytes == 0:
            weights[gate] += SETTINGS.learning_rate * gradients.pop(gate)
    return total_bits


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents(make_documents(TRAINING_TEXTS)))


@pytest.fixture(scope="module")
def new_mixer(model):
    contexts = model.contexts.toArrow().sort_by("context")
    return lambda **overrides: ContextMixer(
        BitPredictors(replace(SETTINGS, **overrides), contexts)
    )


@pytest.fixture(scope="module")
def bits_of(new_mixer):
    return lambda texts, **overrides: new_mixer(**overrides).bits(
        TokenizedTexts(pa.array(texts), lower=True)
    )


@pytest.mark.parametrize("common_tokens", [COMMON_TOKENS, 40, 0])
def test_baseline_matches_reference_regardless_of_broadcast_size(
    documents, model, common_tokens
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total = counts.total()
    texts = [*EDGE_CASE_TEXTS, generate_text(77), generate_text(78, lang="bb")]

    def compute_baseline(tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    scored = score_texts(
        documents(make_documents(texts) * 2), model, common_tokens=common_tokens
    )
    expected = [
        (doc_id, *compute_baseline(tokenize(text))) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score"),
        expected * 2,
    )


def test_scores_match_reference_mixer(documents, model):
    training_bits = (
        pair
        for text in TRAINING_TEXTS
        for _, bits in iter_bit_contexts(text)
        for pair in bits
    )
    counts = Counter(
        (context, bit) for contexts, bit in training_bits for context in contexts
    )
    texts = [None, generate_text(50), generate_text(51, lang="cc"), "Ab " * 300]
    scores = dict(
        collect_rows(
            score_texts(documents(make_documents(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    expected = {
        doc_id: -compute_reference_bits(text, counts) * math.log10(2)
        for doc_id, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, rel=0.02)
    context_totals = model.contexts.selectExpr("count(*)", "sum(zeros + ones)")
    assert_rows(
        context_totals, [(len({context for context, _ in counts}), counts.total())]
    )


@pytest.mark.parametrize("common_contexts", [3_000, 0])
def test_joined_and_broadcast_contexts_produce_same_scores(
    documents, model, common_contexts
):
    docs = documents(
        make_documents(
            [
                *EDGE_CASE_TEXTS,
                generate_text(52, 120_000),
                generate_text(53, lang="bb"),
                generate_text(54),
                generate_text(54),
            ]
        )
    )
    assert_rows(
        score_texts(docs, model, common_contexts=common_contexts),
        collect_rows(score_texts(docs, model)),
    )


def test_unseen_in_domain_text_uses_fewer_bits_than_scrambled_or_foreign_text(bits_of):
    text = generate_text(60)
    texts = [
        text,
        "".join(random.Random(1).sample(text, len(text))),
        generate_text(60, lang="bb"),
    ]
    in_domain, scrambled, foreign = bits_of(texts) / [
        len(text.encode()) for text in texts
    ]
    assert in_domain < 2.5 and min(scrambled, foreign) > 2 * in_domain


def test_weights_adapt_within_text_and_reset_between_texts(bits_of):
    foreign = generate_text(1, 2_000, "bb")
    in_domain = generate_text(61)
    assert bits_of([foreign])[0] < 0.9 * bits_of([foreign], learning_rate=0)[0]
    assert bits_of([foreign, in_domain, "", in_domain]).tolist()[1::2] == pytest.approx(
        2 * bits_of([in_domain]).tolist(), rel=1e-6
    )


def test_chunking_long_text_preserves_score(bits_of, monkeypatch):
    texts = [generate_text(62, 3_000), "short"]
    unchunked_bits = bits_of(texts, learning_rate=0)
    monkeypatch.setattr(context_mixing, "STRETCH_BYTES", 1_000)
    assert bits_of(texts, learning_rate=0) == pytest.approx(unchunked_bits, rel=1e-5)


@pytest.mark.parametrize("remembered", [0, 2**19])
def test_ngram_cache_does_not_affect_scores(
    new_mixer, bits_of, monkeypatch, remembered
):
    monkeypatch.setattr(context_mixing, "_GRAMS_REMEMBERED", remembered)
    mixer = new_mixer()
    for text in (
        generate_text(63),
        generate_text(64, lang="bb"),
        generate_text(63),
        "",
    ):
        assert mixer.bits(TokenizedTexts(pa.array([text]), lower=True)) == bits_of(
            [text]
        )


def test_untrained_model_uses_eight_bits_per_byte(documents):
    scored = score_texts(
        documents(make_documents(["a b", None])), fit_language_model(documents([]))
    )
    expected = [(3, 0, 0.0, 8.0), (1, 0, 0.0, 8.0)]
    assert_rows(
        scored.select("n_tokens", "n_known", "base_score", "bits_per_byte"), expected
    )


@pytest.mark.parametrize(
    "changes",
    [{"orders": (2, 1)}, {"orders": (7,)}, {"orders": ()}, {"block_bytes": 0}],
)
def test_rejects_invalid_mixer_settings(changes):
    with pytest.raises(ValueError):
        MixerSettings(**changes)
