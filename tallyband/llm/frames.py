"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyband.functions.names import col, cols

SLICE_BYTES = 4 * 2**20

# Per-row overhead, since even an empty text uses working memory.
_ROW_BYTES = 128

# Large enough to spread a hot key with ten billion narrow rows, while keeping each key's set of salts small.
_NUM_SALTS = 1024

TextFunction = Callable[..., Mapping[str, Any]]


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing:
        name += "_"
    return name


def apply_preserving_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `operator` to `input_cols` and return its rows with the columns of `docs`, avoiding name collisions."""
    required = {name.lower() for name in input_cols}
    prefix = unused_column_name(docs, "carried")
    aliases = [
        name if name.lower() in required else f"{prefix}_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(cols(aliases)).toDF(*docs.columns)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about `slice_bytes`, so memory usage is independent of Spark's batch size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield texts.slice(start, count)


def annotate(
    docs: DataFrame,
    text: str,
    make_annotator: Callable[[], TextFunction],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    *,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns in `schema`, computed from each full text. Only the text and `beside` are sent to Python.

    Each task calls `make_annotator` once to get a function that takes those inputs as Arrow arrays and returns the
    new columns keyed by name.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))
    has_extras = len(beside) > 0

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for batch_texts, *extras in batches if has_extras else zip(batches):
            offset = 0
            for texts in iter_text_slices(batch_texts, slice_bytes):
                columns = annotator(
                    texts, *(extra.slice(offset, len(texts)) for extra in extras)
                )
                offset += len(texts)
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )
        pa.default_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into each downstream filter on its result and evaluate it twice.
    annotate_udf = arrow_udf(annotate_batches, result_type).asNondeterministic()
    result = unused_column_name(docs, "result")
    output_cols = {name: col(result)[name] for name in result_type.names}
    return (
        docs.withColumn(result, annotate_udf(text_or_empty(text), *beside))
        .withColumns(output_cols)
        .drop(result)
    )


def hash_salt(value: Column) -> Column:
    """Hash `value` to one of a fixed number of salts, so a row's salt is stable across scans and task retries."""
    return pmod(xxhash64(value), lit(_NUM_SALTS)).cast("int")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join a large, possibly skewed `df` to a large `lookup` table that has one row per join key.

    Rows are salted by `salt_by`, and each lookup row is replicated only for the salts that occur with its key.
    """
    salt = unused_column_name(df, "salt")
    salted = df.withColumn(salt, hash_salt(salt_by))
    salts_by_key = salted.groupBy(key).agg(collect_set(salt).alias(salt))
    salted_lookup = lookup.join(salts_by_key.hint("merge"), key).withColumn(
        salt, explode(salt)
    )
    return salted.join(salted_lookup.hint("merge"), [key, salt], "left").drop(salt)
