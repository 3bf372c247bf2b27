"""Pre-ingestion audits of the files in a landing directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, nullif, sha2, struct

from tallyband.operators import join
from tallyband.sources.deliveries import SourceFiles, Field, read_source_files
from tallyband.storage import stage_table


def with_digest(files: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of the content, so duplicate files can be detected without shuffling their bytes."""
    return files.withColumn("digest", sha2("content", 256))


def first_file_per_digest(files: DataFrame) -> DataFrame:
    """Return the first `file_name` to arrive and the number of `files` per `digest`. Ties go to the smallest name."""
    first_file_name = F.min(struct("arrived_at", "file_name"))["file_name"]
    return files.groupBy("digest").agg(
        first_file_name.alias("file_name"), count("*").alias("files")
    )


def intake_audit(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each file's format, status, reason and record count. For duplicates, `copy_of` names the original."""
    source_files = read_source_files(files.sparkSession, with_digest(files), fields)
    statuses = stage_table(source_files.statuses("arrived_at", "digest"))
    original_files = (
        first_file_per_digest(statuses)
        .filter(col("files") > 1)
        .select("digest", col("file_name").alias("original"))
    )
    audit_df = join(statuses, original_files, "digest", "left").withColumn(
        "copy_of", nullif("original", "file_name")
    )
    return audit_df.select(
        "file_name", "format", "status", "reason", "record_count", "copy_of"
    )


def header_spellings(source_files: SourceFiles) -> DataFrame:
    """For each raw header, count the readable files that use it and those where its normalized name collides."""
    grouped_headers = source_files.headers().groupBy("raw_name", "clean_name")
    return grouped_headers.agg(
        count("*").alias("file_count"), count_if("clashes").alias("clash_files")
    )
