"""The benchmark items and documents here are made up for the tests."""

import random
import re
from itertools import groupby

import pytest

from tallyband.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_rows, get_query_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    make_documents,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id bigint, text string"


def compute_reference_overlap(text, items):
    word_matches = list(WORD_PATTERN.finditer(lowercase_ascii(text)))
    words = [match[0] for match in word_matches]
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(lowercase_ascii(item_text))
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in range(len(words)):
            if ngram_size and words[start : start + ngram_size] in ngrams:
                hit_indices.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_indices.__contains__)
        if is_hit
    ]
    spans = [
        (word_matches[run[0]].start(), word_matches[run[-1]].end(), run[0], run[-1] + 1)
        for run in runs
    ]
    return (
        len(words),
        spans,
        sorted(str(item_id) for item_id in matched_ids - {None}),
        len(hit_indices),
        bool(hit_indices),
    )


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 1_500])
def test_hits_items_and_offsets_match_reference_implementation(
    table, documents, automaton_bytes
):
    rng = random.Random(9)
    long_item = generate_text(1, 30, "cc")
    items = [
        (10, long_item),
        (9, " ".join(long_item.split()[5:18])),
        (2, "Two, WORDS"),
        (2, "école"),
    ]
    items += [(None, "x"), (3, "?!"), (4, None)]

    def make_noisy_excerpt():
        start = rng.randrange(25)
        words = long_item.split()[start : start + rng.randint(7, 14)]
        words += ["😀", *rng.sample(["two", "words", "atwo"], 2)]
        return "".join(
            rng.choice([word, word.title()]) + rng.choice([" ", ",\n", "_-"])
            for word in words
        )

    texts = [
        *EDGE_CASE_TEXTS,
        long_item,
        "two",
        "words",
        *(make_noisy_excerpt() + make_noisy_excerpt() for _ in range(60)),
    ]
    result = find_contamination(
        documents(make_documents(texts)),
        table(BENCHMARK_SCHEMA, *items),
        automaton_bytes=automaton_bytes,
    )
    rows = sorted(
        collect_rows(
            result.select(
                "doc_id", "n_words", "spans", "item_ids", "n_hit", "contaminated"
            )
        )
    )
    assert rows == [
        (doc_id, *compute_reference_overlap(text, items))
        for doc_id, text in enumerate(texts)
    ]


def test_matches_question_and_answer_fields_independently(table, documents):
    item = ("q1", "what is the tallest tree", "a coast redwood")
    benchmark = table("name string, question string, answer string", item)
    docs = documents(
        make_documents(["Is the tallest?", "A coast redwood!", "tallest tree a"])
    )
    options = {"window_words": 3, "item_key": "name", "fields": ["question", "answer"]}
    assert_rows(drop_contaminated(docs, benchmark, **options).select("doc_id"), [(2,)])


def test_empty_benchmark_keeps_all_rows_and_scans_corpus_once(table, documents):
    rows = make_documents(EDGE_CASE_TEXTS)
    result = drop_contaminated(documents(rows), table(BENCHMARK_SCHEMA))
    assert len(
        re.findall(r"\(\d+\) ArrowEvalPython", get_query_plan(result))
    ) == 1 and "Exchange" not in get_query_plan(result)
    assert_rows(result, rows)
