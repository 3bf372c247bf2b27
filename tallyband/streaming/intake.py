"""Incremental file ingestion from a landing folder."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from tallyband.operators import join
from tallyband.plans.file_audits import first_file_per_digest, with_digest
from tallyband.sinks.tables import replace_partition
from tallyband.sources.deliveries import ACCEPTED, SourceFiles, Field, read_source_files
from tallyband.sources.folders import list_files, repartition_files, with_content
from tallyband.storage import Location, stage_table, staging_scope
from tallyband.streaming.runner import (
    BATCH_BYTES,
    await_all,
    read_appended,
    start_foreach_batch_query,
    stream_ticks,
)

DUPLICATE_STATUS = "copy"

_LOG_SCHEMA = "file_name string, digest string, status string, batch_no bigint"


def _read_prior_log(
    spark: SparkSession, output: str, batch_no: int
) -> DataFrame | None:
    log_folder = Location(spark, output) / "file_log"
    return (
        log_folder.read_parquet(_LOG_SCHEMA).filter(col("batch_no") < batch_no)
        if log_folder.exists()
        else None
    )


def _build_batch_log(
    source_files: SourceFiles, output: str, batch_no: int
) -> DataFrame:
    """Return the status of each file in the batch, marking accepted files with already ingested content as 'copy'."""
    status_df = source_files.statuses("arrived_at", "digest")
    is_accepted = col("status") == ACCEPTED
    new_df = first_file_per_digest(status_df.filter(is_accepted))
    log_df = _read_prior_log(status_df.sparkSession, output, batch_no)
    if log_df is not None:
        # Filter the log to this batch's digests first, so that a small batch does not shuffle the entire history.
        new_df = new_df.join(
            join(
                log_df.filter(is_accepted).select("digest"),
                new_df.select("digest"),
                "digest",
            ),
            "digest",
            "anti",
        )
    is_duplicate = is_accepted & col("is_new").isNull()
    return (
        status_df.join(
            new_df.select("file_name", lit(True).alias("is_new")), "file_name", "left"
        )
        .withColumn(
            "reason",
            when(is_duplicate, "a file with the same bytes was taken").otherwise(
                col("reason")
            ),
        )
        .withColumn(
            "status", when(is_duplicate, DUPLICATE_STATUS).otherwise(col("status"))
        )
        .drop("is_new")
    )


def _ingest_batch(
    files_df: DataFrame, fields: Sequence[Field], output: str, batch_no: int
) -> None:
    with read_source_files(
        files_df.sparkSession, with_digest(files_df), fields
    ).cached() as source_files:
        log_df = replace_partition(
            _build_batch_log(source_files, output, batch_no),
            output,
            "file_log",
            "batch_no",
            batch_no,
        )
        accepted_files = source_files.only(log_df.filter(col("status") == ACCEPTED))
        replace_partition(
            accepted_files.records("file_name"), output, "records", "batch_no", batch_no
        )


def _read_ingested_records(
    spark: SparkSession, fields: Sequence[Field], output: str
) -> DataFrame:
    empty_df = spark.createDataFrame([], "file_name string, content binary")
    return read_appended(
        read_source_files(spark, empty_df, fields).records("file_name"),
        output,
        "records",
    )


def ingest_file_stream(
    files_df: DataFrame,
    fields: Sequence[Field],
    output: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append the records of a stream's accepted files to the `records` table, deduplicating files by content.

    Every file is logged in `file_log`, with a reason if skipped. When `every` is set to a trigger interval such as
    '1 minute', the job runs until stopped. Otherwise it processes all available files and returns the records.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        _ingest_batch(repartition_files(batch_df), fields, output, batch_no)

    await_all(
        start_foreach_batch_query(
            files_df, "append", process_batch, output, "file_intake", every
        )
    )
    return _read_ingested_records(files_df.sparkSession, fields, output)


def watch_folder(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field],
    output: str,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest a landing folder like `ingest_file_stream`, processing any backlog in batches of about `batch_bytes`.

    Spark's file source skips empty and hidden files, so each batch lists the folder on the executors and
    ingests the files that no earlier batch has logged.
    """
    has_backlog = True

    def poll_folder(tick_df: DataFrame, batch_no: int) -> None:
        nonlocal has_backlog
        listing_df, log_df = list_files(tick_df.sparkSession, folder), _read_prior_log(
            tick_df.sparkSession, output, batch_no
        )
        with staging_scope():
            pending_df = stage_table(
                listing_df
                if log_df is None
                else listing_df.join(log_df, "file_name", "anti")
            )
            num_files, total_bytes = pending_df.agg(count("*"), F.sum("size")).first()
            num_buckets = min(num_files, math.ceil((total_bytes or 1) / batch_bytes))
            if num_buckets:
                bucket = pmod(xxhash64("file_name", lit(batch_no)), lit(num_buckets))
                _ingest_batch(
                    with_content(pending_df.filter(bucket == 0), folder),
                    fields,
                    output,
                    batch_no,
                )
        has_backlog = num_buckets > 1 and not every

    while has_backlog:
        has_backlog = False
        await_all(
            start_foreach_batch_query(
                stream_ticks(spark),
                "append",
                poll_folder,
                output,
                "folder_watch",
                every,
            )
        )
    return _read_ingested_records(spark, fields, output)
