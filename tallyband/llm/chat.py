"""Render conversations as training text with a loss mask, and parse that text back, using only Spark expressions.

A message is `<|im_start|>role\\ntext<|im_end|>\\n`. Consecutive turns with the same role are merged into one message,
separated by `<|im_sep|>`. Text is escaped by adding a backslash wherever `<` and `|` are separated by zero or more
backslashes, which prevents control token injection and is reversible. Roles are percent-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from tallyband.functions.names import col
from tallyband.llm.frames import text_or_empty
from tallyband.operators.joins import join
from tallyband.operators.ordering import number_rows
from tallyband.storage import stage_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1024


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _group_into_messages(turns: Column) -> Column:
    """Group sorted turns into messages, each with a `role` and the `texts` of its consecutive turns."""

    def add_turn(acc: Column, turn: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("texts", array_append(last.texts, turn.text))
        new_message = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last.role == turn.role, merged).otherwise(
            array_append(acc, new_message)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _message_segments(message: Column, loss_roles: Sequence[str]) -> Column:
    """Return each escaped text of a message with its `before` and `after` markup and a `trained` loss flag."""
    header = concat(lit(START), url_encode(message.role), lit("\n"))

    def build_segment(text: Column, index: Column) -> Column:
        return struct(
            when(index == 0, header).otherwise(SEPARATOR).alias("before"),
            escape(text).alias("text"),
            when(index == size(message.texts) - 1, END).otherwise("").alias("after"),
            message.role.isin(list(loss_roles)).alias("trained"),
        )

    return transform(message.texts, build_segment)


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc.at + length(segment.before)
        end = start + length(segment.text)
        spans = array_append(acc.spans, struct(start.alias("start"), end.alias("end")))
        offset = end + length(segment.after)
        return struct(
            offset.alias("at"),
            when(segment.trained, spans).otherwise(acc.spans).alias("spans"),
        )

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(segments, initial, add_segment, lambda acc: acc.spans)


def _assign_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Add `part` and `n_parts` to each turn. Only multi-part conversations are range-sorted to get row numbers."""
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    multi_part_keys = stage_table(
        rows.groupBy("key").agg(n_parts).filter("n_parts > 1")
    )
    single_part_cols = {"n_parts": lit(1).cast("bigint"), "part": lit(0).cast("bigint")}
    if multi_part_keys.isEmpty():
        return rows.withColumns(single_part_cols)
    joined = join(rows, multi_part_keys, "key", "left")
    numbered = number_rows(
        joined.filter("n_parts IS NOT NULL"), [F.col("row")], "number", within=["key"]
    )
    multi_part = numbered.withColumn(
        "part", floor((F.col("number") - 1) / turns_per_part)
    ).drop("number")
    return (
        joined.filter("n_parts IS NULL")
        .withColumns(single_part_cols)
        .unionByName(multi_part)
    )


def format_chats(
    turns: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Given one row per turn, return each conversation's key, `part`, `n_parts`, `formatted` text and `loss_spans`.

    Spans are half-open code point ranges covering the texts of `loss_roles`, excluding markup. A conversation with
    more than `turns_per_part` turns is split across rows, indexed by `part` from 0, so it never has to fit in a single
    task. Each part is a well-formed chat, and concatenating the parts in order gives the full conversation.

    `turn` can be any sortable column, such as a timestamp. Nulls sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. A null role or text is treated as empty. Rows with a null key form one
    conversation. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    sort_keys = col(turn).isNull().alias("last"), col(turn).alias("turn")
    content = struct(
        *sort_keys, text_or_empty(role).alias("role"), text_or_empty(text).alias("text")
    )
    rows = _assign_parts(
        turns.select(col(key).alias("key"), content.alias("row")), turns_per_part
    )
    parts = rows.groupBy("key", "part", "n_parts").agg(
        sort_array(collect_list("row")).alias("rows")
    )
    segments = flatten(
        transform(
            _group_into_messages(F.col("rows")),
            lambda message: _message_segments(message, loss_roles),
        )
    )
    formatted = array_join(
        transform("pieces", lambda seg: concat(seg.before, seg.text, seg.after)), ""
    )
    output_cols = formatted.alias("formatted"), _loss_spans(F.col("pieces")).alias(
        "loss_spans"
    )
    return parts.withColumn("pieces", segments).select(
        F.col("key").alias(key), "part", "n_parts", *output_cols
    )


def parse_chat(formatted: Column) -> Column:
    """Parse formatted text back into its original turns, as an array of `role` and `text` structs."""

    def parse_message(message: Column) -> Column:
        role = url_decode(substr(message[0], lit(len(START) + 1)))
        texts = split(message[1], re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = array_remove(split(formatted, re.escape(END)), "")
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span.start + 1, span.end - span.start)),
    )
    return array_join(texts, "")
