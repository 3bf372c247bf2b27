"""Shared streaming utilities: file sources with explicit schemas and query lifecycle management."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyband.session import is_local_mode
from tallyband.sinks.tables import replace_partition
from tallyband.storage import Location

BATCH_BYTES = 64 * 2**30

# By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
MAX_FILE_AGE = "36500d"

# Keep unbounded state on executor disks rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_parquet(
    spark: SparkSession, path: str, schema: str, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream new files from a Parquet table, processing any backlog in batches of about `batch_bytes`."""
    path = str(path)
    if Location(spark, path).is_file():
        # Spark's file source accepts only folders and globs, so convert the path to a glob matching just this file.
        path = re.sub(r"([^/]+)\Z", r"{\1}", path)
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
    )
    return reader.parquet(path)


def stream_ticks(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, without overriding explicit session settings.

    A query permanently keeps one store per shuffle partition, so local mode uses one per core instead of 200.
    """
    settings = dict(ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, output: str, name: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoints/{name}").start()


def start_append_query(
    df: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stateless stream to the table `name` with exactly-once semantics."""
    return _start_query(
        df.writeStream.format("parquet").option("path", f"{output}/{name}"),
        output,
        name,
        every,
    )


def start_foreach_batch_query(
    df: DataFrame,
    mode: str,
    handler: Callable[[DataFrame, int], object],
    output: str,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call `handler` with each batch and its number. A restart replays an interrupted batch with the same number."""
    with use_rocksdb_state_store(df.sparkSession):
        return _start_query(
            df.writeStream.outputMode(mode).foreachBatch(handler), output, name, every
        )


def start_update_query(
    df: DataFrame, output: str, name: str, every: str | None
) -> StreamingQuery:
    """Append an update-mode stream to the table `name` with exactly-once semantics, one partition per `batch_no`."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        replace_partition(batch_df, output, name, "batch_no", batch_no)

    return start_foreach_batch_query(df, "update", write_batch, output, name, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the remaining queries."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def empty_like(stream: DataFrame) -> DataFrame:
    """Return an empty static DataFrame with the stream's schema."""
    return stream.sparkSession.createDataFrame([], stream.schema)


def read_appended(stream: DataFrame, output: str, name: str) -> DataFrame:
    """Read a stream's batch-partitioned output table, or return an empty DataFrame if it does not exist yet."""
    table = Location(stream.sparkSession, output) / name
    return (
        table.read_parquet(stream.schema).select(stream.columns)
        if table.exists()
        else empty_like(stream)
    )
