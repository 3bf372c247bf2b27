"""Compute digests of formatted chats from only their text and loss mask, for reconciliation with the source turns."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    length,
    lit,
    max_by,
    sha2,
    size,
    transform,
)

from tallyband.functions.names import col
from tallyband.llm.chat import loss_text, parse_chat

_DIGEST_COLUMNS = ("transcript", "trained")


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each part's texts with the running digests of its conversation. Parts must arrive in order."""
    hashers = {}
    for batch in batches:
        for name in _DIGEST_COLUMNS:
            digests = []
            for part, text in zip(batch["part"].to_pylist(), batch[name]):
                if part == 0:
                    hashers[name] = hashlib.sha256()
                hashers[name].update(text.as_buffer())
                digests.append(hashers[name].hexdigest())
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(digests, pa.string())
            )
        yield batch


def _digest_conversations(parts: DataFrame) -> DataFrame:
    """Hash each conversation by streaming its parts through one task, a few at a time, as SHA-256 is sequential."""
    sorted_parts = parts.repartition("key").sortWithinPartitions("key", "part")
    totals = (
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    )
    digests = (max_by(name, "part").alias(name) for name in _DIGEST_COLUMNS)
    return (
        sorted_parts.mapInArrow(_running_digests, parts.schema)
        .groupBy("key")
        .agg(*totals, *digests)
    )


def audit_chats(chats: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """Audit the output of `format_chats`, returning one row per conversation.

    `turns_sha256` hashes the role and text of each of the `n_turns` turns, both newline-terminated. `loss_chars` and
    `loss_sha256` are the length and digest of the text in the loss spans. `formatted_chars` is the length of the
    formatted text. Only multi-part conversations are shuffled.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = chats.select(
        col(key).alias("key"),
        "part",
        "n_parts",
        parse_chat(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    size_cols = {
        "n_turns": size("turns").cast("bigint"),
        "loss_chars": length("trained").cast("bigint"),
    }
    parts = parsed.withColumns({**size_cols, "transcript": array_join(lines, "")}).drop(
        "turns"
    )

    single_part = parts.filter("n_parts = 1").drop("part", "n_parts")
    multi_part = parts.filter("n_parts > 1")
    hashed = single_part.withColumns(
        {name: sha2(name, 256) for name in _DIGEST_COLUMNS}
    )
    if not multi_part.isEmpty():
        hashed = hashed.unionByName(_digest_conversations(multi_part))
    return hashed.select(
        F.col("key").alias(key),
        "n_turns",
        F.col("transcript").alias("turns_sha256"),
        "loss_chars",
        F.col("trained").alias("loss_sha256"),
        "formatted_chars",
    )
