"""Read a folder as a DataFrame with one row per file: `file_name`, `arrived_at` and `content`.

Spark's built-in listing skips empty files and names that start with `_` or `.`. Every file in a landing folder
must be accounted for, so the executors list and read the files directly.
"""

import math
import re
from collections.abc import Iterator
from datetime import timezone

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyband.storage import Location, open_file_system, stage_table

# Approximate number of file bytes read per task and emitted per Arrow batch.
BYTES_PER_TASK = 128 * 2**20
BATCH_BYTES = 16 * 2**20

_LISTING_SCHEMA = "file_name string, arrived_at timestamp, size bigint"


def _split_root_and_pattern(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Split a path into the root that file names are relative to and a regex for the rest (empty for a folder)."""
    location = Location(spark, folder)
    path = location.qualified()
    if location.exists() and not location.is_file():
        return path, ""
    wildcard = None if location.exists() else re.search(r"[*?\[{]", path)
    if not wildcard and not location.exists():
        raise FileNotFoundError(f"There is no file or folder {path}")
    split_at = path.rindex("/", 0, wildcard.start() if wildcard else None)
    return path[:split_at], (
        _glob_to_regex(path[split_at + 1 :])
        if wildcard
        else re.escape(path[split_at + 1 :])
    )


def _glob_to_regex(pattern: str) -> str:
    def translate_token(token: str) -> str:
        if token.startswith("[") and token.endswith("]"):
            return token.replace("[!", "[^", 1)
        if token.startswith("{") and token.endswith("}"):
            return f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})"
        return {"*": "[^/]*", "?": "[^/]"}.get(token) or re.escape(token)

    return "".join(map(translate_token, re.findall(r"\[.+?\]|\{.*?\}|.", pattern)))


def _expand_folders(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder entry, identified by a null size, with a listing of its contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = open_file_system(root)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for name in batch["file_name"].filter(batch["size"].is_null()).to_pylist():
                file_infos = fs.get_file_info(
                    FileSelector(f"{root_path}/{name}".rstrip("/"), recursive=recursive)
                )
                names = [info.path[len(root_path) + 1 :] for info in file_infos]
                mtimes = [
                    info.mtime and info.mtime.astimezone(timezone.utc)
                    for info in file_infos
                ]
                sizes = [
                    None if info.type == FileType.Directory else info.size or 0
                    for info in file_infos
                ]
                yield pa.record_batch([names, mtimes, sizes], batch.schema)

    return entries_df.mapInArrow(expand_batches, _LISTING_SCHEMA)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `file_name`, `arrived_at` and `size` of each file at a folder, file or glob path.

    A single task lists the top level, then the subfolders are distributed across all cores.
    """
    root, pattern = _split_root_and_pattern(spark, folder)
    root_exprs = (
        "'' AS file_name",
        "timestamp(NULL) AS arrived_at",
        "bigint(NULL) AS size",
    )
    entries_df = _expand_folders(
        spark.range(1, numPartitions=1).selectExpr(*root_exprs), root, recursive=False
    )
    matches_pattern = (
        col("file_name").rlike(rf"\A{pattern}(?:/|\z)") if pattern else lit(True)
    )
    if "/" not in pattern.replace("[^/]", ""):
        entries_df = entries_df.filter(matches_pattern)
    expanded_df = _expand_folders(
        entries_df.repartition(spark.sparkContext.defaultParallelism, "file_name"),
        root,
        recursive=True,
    )
    files_df = expanded_df.filter(col("size").isNotNull() & matches_pattern)
    return files_df.withColumn("arrived_at", col("arrived_at").cast("timestamp_ntz"))


def with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a materialized `list_files` result, scaling the number of tasks with their total size."""
    spark = listing_df.sparkSession
    root, _ = _split_root_and_pattern(spark, folder)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = open_file_system(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
                with fs.open_input_stream(
                    f"{root_path}/{name}", compression=None
                ) as stream:
                    contents.append(stream.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    num_files, total_bytes = listing_df.agg(count("*"), F.sum("size")).first()
    num_tasks = max(
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )
    repartitioned_df = listing_df.select("file_name", "arrived_at").repartition(
        num_tasks
    )
    return repartitioned_df.mapInArrow(
        read_contents, "file_name string, arrived_at timestamp_ntz, content binary"
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file found by `list_files`. The listing is staged first, so files that arrive later are ignored."""
    return with_content(stage_table(list_files(spark, folder)), folder)


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame of files across all cores, unless it already has more partitions than cores.

    Decoding a file costs far more than shuffling it, and one Parquet row group can hold many thousands of files.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(num_cores, "file_name")
        if files_df.rdd.getNumPartitions() <= num_cores
        else files_df
    )


def resolve_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Return `source` if it is already a DataFrame of files, otherwise read it as a folder path."""
    return source if isinstance(source, DataFrame) else read_folder(spark, str(source))
