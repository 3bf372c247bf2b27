import math
import random
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
import sentencepiece

from tallyband.llm.quality import assess_quality, drop_low_quality, measure_texts
from tallyband.llm.text_statistics import TextStatistics
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    document,
    make_documents,
    generate_text,
    split_words,
)


def compute_reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_word_statistics_match_reference_implementation(documents, vocabularies):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "B ", "b\n", "\n", "#é\t"], k=size))
            for size in range(150)
        ),
    ]
    metrics = measure_texts(documents(make_documents(texts)), vocabularies)
    actual = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        actual,
        [
            (doc_id, *compute_reference_statistics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_repeat_counts_are_exact_when_batch_vocabulary_far_exceeds_chunk_vocabulary(
    vocabularies, monkeypatch
):
    monkeypatch.setattr(TextStatistics, "RUN_BYTES", 600)
    rng = random.Random(4)
    texts = [
        " ".join(str(rng.randrange(100)) for _ in range(3)) + " a" * (index % 8)
        for index in range(3_000)
    ]
    metrics = TextStatistics(vocabularies[:1])(pa.array(texts))
    assert list(metrics["n_repeat_words"]) == [
        compute_reference_statistics(text)[-1] for text in texts
    ]


def test_fertility_matches_full_text_tokenization(vocabularies):
    def entropy(ids):
        return -sum(
            count / len(ids) * math.log2(count / len(ids))
            for count in Counter(ids).values()
        )

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[0].content
    )
    texts = [
        "word",
        "ꙮ 𓀀 rare signs",
        generate_text(1, 30),
        generate_text(2, 40_000, "dd"),
        generate_text(3, 400, "cc"),
    ]
    metrics = TextStatistics(vocabularies[:1])(pa.array(texts))
    for index, text in enumerate(texts):
        ids = tokenizer.encode(text)
        windows = [ids[: start + 128][-128:] for start in range(0, len(ids), 128)]
        assert metrics["chars_per_token"][index] == pytest.approx(
            len(text.replace(" ", "")) / len(ids)
        )
        assert metrics["fallback_share"][index] == pytest.approx(
            mean(map(tokenizer.is_byte, ids))
        )
        assert metrics["token_entropy"][index] == pytest.approx(
            mean(map(entropy, windows))
        )
    assert list(metrics["script"]) == ["Latin", "Latin", "Latin", "Cyrillic", "Latin"]


def test_very_long_word_of_non_breaking_spaces_is_not_truncated(vocabularies):
    compute_metrics = TextStatistics(vocabularies)
    metrics = compute_metrics(pa.array(["\u00a0" * 1_200_000, generate_text(1)]))
    assert metrics["word_chars"][0] == 1_200_000
    assert (
        metrics["chars_per_token"][1]
        == compute_metrics(pa.array([generate_text(1)]))["chars_per_token"][0]
    )


def test_rejects_each_low_quality_category_and_keeps_clean_text_in_all_languages(
    documents, vocabularies
):
    rng = random.Random(5)
    words = generate_text(99, 300).split()
    # The low-quality texts are synthetic test data, including the garbled characters.
    low_quality = {
        "few_words": "too short",
        "repeated_words": generate_text(98, 40) + " buy it now for less" * 20,
        "byte_fallback": " ".join(
            word + chr(rng.randrange(0x2800, 0x28FF)) for word in words
        ),
        "short_tokens": " ".join(f"{word[0]}{rng.getrandbits(40):x}" for word in words),
        "low_entropy": " | ".join(words),
    }
    clean = [
        (generate_text(seed, 60 + 20 * seed, lang), lang)
        for lang in ("aa", "bb", "dd")
        for seed in range(25)
    ]
    clean += [
        (generate_text(30), None),
        (generate_text(31), "rare"),
        (" ".join("αβγδεζηθικλμνξ"), "el"),
    ]
    rows = [
        document(doc_id, *row)
        for doc_id, row in enumerate(
            [*((text, "aa") for text in low_quality.values()), *clean]
        )
    ]
    rejected = (
        assess_quality(documents(rows), vocabularies)
        .filter("NOT kept")
        .select("doc_id", "reason", "base_failed")
    )
    assert_rows(
        rejected,
        [(doc_id, reason, doc_id < 2) for doc_id, reason in enumerate(low_quality)],
    )


def test_low_quality_duplicates_do_not_shift_thresholds(documents, vocabularies):
    clean = make_documents([generate_text(seed) for seed in range(20)])
    low_quality = [
        document(100 + index, " | ".join(generate_text(99).split()))
        for index in range(60)
    ]
    assert (
        sorted(
            collect_rows(drop_low_quality(documents(clean + low_quality), vocabularies))
        )
        == clean
    )
