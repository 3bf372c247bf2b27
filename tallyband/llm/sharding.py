"""Assign documents to shards with a consistent-hashing lookup table (Eisenbud et al., "Maglev", 2016)."""

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tallyband.functions.names import col
from tallyband.llm.frames import unused_column_name
from tallyband.storage import Location

NUM_SHARDS = 64
TABLE_SIZE = 65_537

# At two integers per slot, this keeps the broadcast table within tens of megabytes.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard lookup table. `shards` is either a shard count or the IDs of the active shards.

    Shards claim slots round-robin, each taking the next free slot in its own permutation. Slot counts therefore differ
    by at most one, and adding or removing a shard reassigns few slots among the others. `size` must be prime for each
    permutation to cover every slot, and should be at least 100 times the number of shards.
    """
    shard_ids = list(range(shards)) if isinstance(shards, int) else sorted(set(shards))
    if not 0 < len(shard_ids) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"There must be at least one shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size {size} is not prime")
    offsets = {
        shard: xxhash.xxh64_intdigest(f"offset {shard}") % size for shard in shard_ids
    }
    strides = {
        shard: xxhash.xxh64_intdigest(f"stride {shard}") % (size - 1) + 1
        for shard in shard_ids
    }
    slot_to_shard = [None] * size
    for shard in islice(cycle(shard_ids), size):
        slot = offsets[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + strides[shard]) % size
        slot_to_shard[slot], offsets[shard] = shard, slot
    return slot_to_shard


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    *,
    table_size: int = TABLE_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each document's `slot` and `shard` using a hash and a broadcast lookup. Requires no shuffle.

    Rows with the same key go to the same shard. Rows with a null key are hashed by text instead, to avoid skew.
    """
    slot_col = unused_column_name(docs, "slot")
    shard_col = unused_column_name(docs, "owner")
    slot_to_shard = pa.array(build_lookup_table(shards, table_size), pa.int32())
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table(
            {
                slot_col: pa.array(range(table_size), pa.int32()),
                shard_col: slot_to_shard,
            }
        )
    )
    doc_hash = when(col(key).isNotNull(), xxhash64(col(key))).otherwise(
        xxhash64(col(text))
    )
    sharded_docs = docs.withColumn(
        slot_col, pmod(doc_hash, lit(table_size)).cast("int")
    ).join(broadcast(lookup_df), slot_col, "left")
    return sharded_docs.withColumns(
        {"slot": col(slot_col), "shard": col(shard_col)}
    ).drop(slot_col, shard_col)


def repartition_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Repartition by shard, keeping the input order within each shard so that an earlier random shuffle is preserved.

    Spark splits a shard that is too large for one task across several.
    """
    input_order_col = unused_column_name(sharded_docs, "arrival")
    numbered = sharded_docs.withColumn(input_order_col, monotonically_increasing_id())
    return (
        numbered.hint("rebalance", "shard")
        .sortWithinPartitions("shard", input_order_col)
        .drop(input_order_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard (`shard=N`) to `path`, which must not exist, and return the written table."""
    repartition_by_shard(sharded_docs).write.partitionBy("shard").parquet(path)
    return Location(sharded_docs.sparkSession, path).read_parquet(sharded_docs.schema)
