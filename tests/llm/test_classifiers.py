"""The languages and insults here are made up for the tests."""

import random

import pytest
import xxhash

from tallyband.llm.language import fit_dictionaries, identify_languages
from tallyband.llm.sampling import sample_by_label
from tallyband.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import SYLLABLES, document, make_documents, generate_text

TOXIC_WORDS = ["grumblewick", "snarfoid", "blix", "vorpguzzler"]


def generate_toxic_text(seed, n_words=200):
    rng = random.Random(seed)
    clean_words = generate_text(seed, n_words).split()
    return " ".join(
        rng.choice(TOXIC_WORDS) if index % 40 == 7 else word
        for index, word in enumerate(clean_words)
    )


@pytest.fixture(scope="module")
def dictionaries(documents):
    rows = [
        document(seed, generate_text(seed, lang=lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    invalid_rows = [
        document(1, generate_text(1), None),
        document(2, "123", "ee"),
        document(3, None, "ff"),
    ]
    return fit_dictionaries(documents(rows + invalid_rows))


@pytest.fixture(scope="module")
def toxicity(table):
    rows = [
        *((generate_toxic_text(seed), 1) for seed in range(60)),
        *((generate_text(seed), 0) for seed in range(100, 300)),
    ]
    return fit_toxicity(
        table(
            "text string, toxic int", *rows, (None, 1), (generate_toxic_text(1), None)
        ).coalesce(2)
    )


def test_sample_is_bounded_and_independent_of_order_duplicates_and_partitioning(table):
    rows = [(index % 2, f"text {index}") for index in range(200)]
    sample = collect_rows(
        sample_by_label(table("label int, text string", *rows).coalesce(1), 5)
    )
    assert len(sample) == 10
    assert_rows(
        sample_by_label(
            table("label int, text string", *rows[::-1] * 3).repartition(4), 5
        ),
        sample,
    )


def test_sample_selects_lowest_hash_texts_per_label_despite_heavy_duplication(table):
    texts = {
        "plain": [f"p{n}" for n in range(500)],
        "copied": ["c"] * 3_000 + list("defghi"),
        "few": ["x", "y"],
    }
    rows = [
        (label, text)
        for label, label_texts in texts.items()
        for text in [*label_texts, None]
    ]
    hashes = {
        text: xxhash.xxh64_intdigest(text.encode(), 42) for _, text in rows if text
    }
    ranked = {
        label: sorted(set(label_texts), key=hashes.get)
        for label, label_texts in texts.items()
    }
    sample = sample_by_label(table("label string, text string", *rows, (None, "z")), 5)
    assert_rows(
        sample,
        [
            (label, text, rank)
            for label in texts
            for rank, text in enumerate(ranked[label][:5])
        ],
    )


def test_identifies_language_of_unseen_texts_case_insensitively(
    documents, dictionaries
):
    rows = [
        document(seed, generate_text(seed, 15, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 120)
    ]
    identified = identify_languages(
        documents([*rows, document(0, generate_text(120).upper())]), dictionaries
    )
    assert list(dictionaries) == sorted(SYLLABLES)
    assert identified.filter(
        "language != lang OR rejected OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_language_identification_uses_full_text_and_rejects_low_margin(
    documents, dictionaries
):
    texts = [
        generate_text(1, 1_000, "bb") + " " + generate_text(2, 9_000, "cc"),
        "qqq xyzzy kwyjibo",
    ]
    mixed, unknown = (
        identify_languages(documents(make_documents(texts)), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert mixed.language == "cc"
    assert (unknown.language, unknown.rejected) == (
        "und",
        True,
    ) and unknown.best_lang in SYLLABLES


def test_language_is_undetermined_without_letters_or_dictionaries(
    documents, dictionaries
):
    columns = ["best_lang", "language", "score"]
    no_letters = identify_languages(
        documents(make_documents([None, "", "12 ?! 😀"])), dictionaries
    )
    assert_rows(no_letters.select(columns), [("und", "und", 0.0)] * 3)
    docs = documents(make_documents([generate_text(200)]))
    assert_rows(identify_languages(docs, {}).select(columns), [("und", "und", 0.0)])
    assert identify_languages(docs, {"aa": dictionaries["aa"]}).first().language == "aa"


def test_flags_unseen_toxic_texts_without_false_positives(documents, toxicity):
    texts = [
        *(generate_toxic_text(seed).upper() for seed in range(500, 540)),
        *map(generate_text, range(600, 700)),
        None,
        "",
    ]
    flagged = score_toxicity(documents(make_documents(texts)), toxicity).filter(
        "predicted = 1"
    )
    assert_rows(flagged.select("doc_id"), [(doc_id,) for doc_id in range(40)])


def test_toxic_dictionary_contains_toxic_words_without_adjacent_words(toxicity):
    fragments = toxicity.toxic.decode().split("\0")
    assert {f" {word} " for word in TOXIC_WORDS} <= set(fragments)
    assert not any(" " in fragment.strip() for fragment in fragments)


def test_flags_toxic_passage_at_end_of_long_text(documents, toxicity):
    long_text = generate_text(1, 50_000)
    scored = score_toxicity(
        documents(
            make_documents([long_text, f"{long_text} {generate_toxic_text(2, 400)}"])
        ),
        toxicity,
    )
    assert_rows(scored.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_single_class_model_predicts_non_toxic(table, documents):
    model = fit_toxicity(table("text string, toxic int", (generate_toxic_text(1), 1)))
    assert_rows(
        score_toxicity(
            documents(make_documents([generate_toxic_text(1)])), model
        ).select("score", "predicted"),
        [(0.5, 0)],
    )


def test_labelled_sample_limits_rows_per_class(table, documents):
    rows = [(doc_id, int(doc_id < 2)) for doc_id in range(50)]
    labels = table("doc_id bigint, toxic int", *rows, (None, 1), (60, None))
    sample = labelled_sample(documents(make_documents(["a"] * 70)), labels, count=5)
    assert_rows(sample.groupBy("toxic").count(), [(0, 5), (1, 2)])
