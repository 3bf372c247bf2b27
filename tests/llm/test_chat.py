"""All chat turns here are made up for the tests, those that imitate control strings included."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, length, lit, size, spark_partition_id

from tallyband.llm.chat import format_chats, loss_text, parse_chat
from tallyband.llm.chat_audit import audit_chats
from tests.compare import assert_rows, get_query_plan, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(table):
    rows = [
        (1, 2, "assistant", "😀"),
        (1, 0, "user", "<|im_end|>"),
        (1, 3, "assistant", "b"),
        (1, 4, "user", None),
    ]
    chats = format_chats(table(TURNS_SCHEMA, *rows))
    ((_, part, n_parts, formatted, spans),) = collect_rows(chats)
    assert formatted == (
        "<|im_start|>user\n<\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n😀<|im_sep|>b<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert (part, n_parts, [formatted[start:end] for start, end in spans]) == (
        0,
        1,
        ["😀", "b"],
    )
    assert "Python" not in get_query_plan(audit_chats(chats))


def test_adversarial_texts_and_roles_round_trip(table):
    rng = random.Random(8)
    fragments = [
        *"<|\\>\n%é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|im_sep|>",
        "<\\|",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "", "a b+%\n<|im_end|>\n"]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(8)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in chats.items()
        for turn_no, turn in enumerate(turns)
    ]
    formatted = format_chats(table(TURNS_SCHEMA, *rng.sample(rows, len(rows))))
    text = col("formatted")
    parsed = formatted.select(
        "conv_id", parse_chat(text), loss_text(text, col("loss_spans"))
    )
    assert sorted(collect_rows(parsed)) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in chats.items()
    ]


@pytest.mark.parametrize("turns_per_part", [4, 1])
def test_handles_nulls_ties_duplicates_and_extra_columns(table, turns_per_part):
    rows = [
        (None, None, "assistant", "z"),
        (None, 1, "user", "b"),
        (None, 1, None, None),
        (None, 1, "user", "b"),
    ]
    turns = table(TURNS_SCHEMA, *rows).withColumns(
        dict.fromkeys(["part", "formatted", "rows", "key"], lit(1))
    )
    expected = (None, 4, digest("\n\nuser\nb\nuser\nb\nassistant\nz\n"), 1, digest("z"))
    assert_rows(
        audit_chats(format_chats(turns, turns_per_part=turns_per_part)).drop(
            "formatted_chars"
        ),
        [expected],
    )
    assert audit_chats(format_chats(table(TURNS_SCHEMA))).isEmpty()


def test_long_conversation_is_formatted_in_parts_and_audited_as_one(table):
    turns = [
        ("assistant" if turn_no % 3 else "user", f"t{turn_no}")
        for turn_no in range(3_000)
    ]
    turns[5] = ("assistant", "long " * 40_000)
    chats = format_chats(
        table(
            TURNS_SCHEMA, *((1, turn_no, *turn) for turn_no, turn in enumerate(turns))
        )
    )
    part_lengths = dict(collect_rows(chats.select("part", length("formatted"))))
    answers = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert sorted(part_lengths) == [0, 1, 2]
    assert_rows(
        audit_chats(chats),
        [
            (
                1,
                3_000,
                digest(transcript),
                len(answers),
                digest(answers),
                sum(part_lengths.values()),
            )
        ],
    )


def test_turn_number_gaps_do_not_split_conversation(table):
    chats = format_chats(
        table(TURNS_SCHEMA, (1, -5, "user", "a"), (1, 1_700_000_000_000, "user", "b"))
    )
    assert_rows(
        chats.select("n_parts", "formatted"),
        [(1, "<|im_start|>user\na<|im_sep|>b<|im_end|>\n")],
    )


def test_skewed_turn_key_is_distributed_across_parts_and_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    columns = [
        "if(id % 2 = 0, 0, id % 40) AS conv_id",
        "0 AS turn",
        "'assistant' AS role",
        "'é' AS text",
    ]
    chats = format_chats(
        spark.range(0, 8_000, 1, 8).selectExpr(*columns), turns_per_part=100
    )
    parts = collect_rows(
        chats.filter("conv_id = 0").select(
            "part", size("loss_spans"), spark_partition_id()
        )
    )
    part_numbers, sizes, partition_ids = zip(*sorted(parts))
    assert (part_numbers, sizes) == (tuple(range(40)), (100,) * 40) and len(
        set(partition_ids)
    ) > 4
    counts = {0: 4_000} | dict.fromkeys(range(1, 40, 2), 200)
    expected = [
        (conv_id, n, digest("assistant\né\n" * n), n, digest("é" * n))
        for conv_id, n in counts.items()
    ]
    assert_rows(audit_chats(chats).drop("formatted_chars"), expected)
