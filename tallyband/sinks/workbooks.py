"""Export a DataFrame to xlsx workbooks from the executors.

Work is parallelized per workbook rather than per group. Rows are numbered across the cluster first, so a large,
skewed group can be written by as many tasks as it has workbooks.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, struct, substring_index

from tallyband.functions.names import clean_name, col, cols
from tallyband.operators.joins import join
from tallyband.operators.ordering import number_rows
from tallyband.sinks.xlsx import render_sheet_xml, build_workbook_bytes
from tallyband.sources.decoding import ReaderOptions
from tallyband.sources.deliveries import Field, read_source_files
from tallyband.storage import Location, write_file

# A sheet has 1,048,576 rows, one of which is the header.
MAX_RECORDS = 1_048_575
MANIFEST = "manifest"


def _build_file_name(stem: str, group: list, book_no: int) -> str:
    """Build a filesystem-safe name. A hash prevents collisions between similar group keys, such as 'a' and 'A '."""
    if group:
        label = re.sub("[^A-Za-z0-9]+", "_", " ".join(map(str, group)))
        stem = (
            f"{stem}-{label:.40}-{hashlib.sha256(repr(group).encode()).hexdigest():.32}"
        )
    return f"{stem}-{book_no:05d}.xlsx"


def _write_workbook(
    folder: str, stem: str, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Compress a stream of rendered rows into one workbook, write the file, and return its manifest row."""
    first_batch, record_count = next(batches), 0

    def iter_xml_fragments() -> Iterator[str]:
        nonlocal record_count
        for batch in chain([first_batch], batches):
            if not np.array_equal(
                batch["record_no"], record_count + 1 + np.arange(len(batch))
            ):
                raise ValueError(
                    "The positions of a group must count from 1 without gaps or repeats"
                )
            record_count += len(batch)
            yield "".join(batch["xml"].to_pylist())

    key = first_batch.drop_columns(["record_no", "xml"]).slice(0, 1)
    *group, book_no = key.to_pylist()[0].values()
    file_name = _build_file_name(stem, group, book_no)
    write_file(folder, file_name, build_workbook_bytes(iter_xml_fragments()))
    return key.add_column(0, "file_name", [file_name]).append_column(
        "records", pa.array([record_count], "int32")
    )


def write_numbered_workbooks(
    df: DataFrame,
    folder: str,
    position_col: str,
    *,
    group_by: Sequence[str] = (),
    records_per_book: int = MAX_RECORDS,
    stem: str = "export",
) -> DataFrame:
    """Like `write_workbooks`, for rows already numbered from 1 per group in `position_col`, which is not exported."""
    if not 1 <= records_per_book <= MAX_RECORDS:
        raise ValueError(f"A workbook holds between 1 and {MAX_RECORDS} records")
    target = Location(df.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{target.path} is not empty")
    uri = target.qualified()
    fields = [
        field for field in df.schema if field.name not in (position_col, *group_by)
    ]
    group_keys = {f"_group_{i}": key for i, key in enumerate(cols(group_by))}
    book_keys = {
        **group_keys,
        "_book_no": ceil(col(position_col) / records_per_book).cast("int"),
    }

    def write_book(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _write_workbook(uri, stem, batches)

    # Shuffle before rendering, because the XML is several times larger than the raw values.
    record_no = (col(position_col) - 1) % records_per_book + 1
    sorted_df = (
        df.withColumns(book_keys)
        .repartition(*book_keys)
        .sortWithinPartitions(*book_keys, col(position_col))
    )
    xml_df = sorted_df.select(
        *book_keys,
        record_no.alias("record_no"),
        render_sheet_xml(fields, record_no).alias("xml"),
    )
    schema = sorted_df.select(
        lit("").alias("file_name"), *book_keys, lit(0).alias("records")
    ).schema
    written_df = xml_df.groupBy(*book_keys).applyInArrow(write_book, schema)
    manifest_df = written_df.toDF("file_name", *group_by, "book_no", "records")
    manifest_df.write.parquet((target / MANIFEST).path)
    return (target / MANIFEST).read_parquet(manifest_df.schema)


def write_workbooks(
    df: DataFrame,
    folder: str,
    order_by: Sequence[Column],
    *,
    group_by: Sequence[str] = (),
    records_per_book: int = MAX_RECORDS,
    stem: str = "export",
) -> DataFrame:
    """Write each group's rows in sort order to one or more workbooks, each with a header row.

    The folder must be new or empty. Returns the manifest, which is also stored in the folder once every workbook
    is written: one row per workbook with its `file_name`, group keys, `book_no` and number of `records`.
    """
    numbered_df = number_rows(df, order_by, "_position", within=group_by)
    return write_numbered_workbooks(
        numbered_df,
        folder,
        "_position",
        group_by=group_by,
        records_per_book=records_per_book,
        stem=stem,
    )


def read_workbooks(
    spark: SparkSession, folder: str, types: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read an export, returning the group keys, `book_no`, `sheet_row` and the (name, SQL type) columns in `types`.

    The read fails if a workbook listed in the manifest is missing or corrupt.
    """
    manifest_df = spark.read.parquet((Location(spark, folder) / MANIFEST).path).drop(
        "records"
    )
    binary_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    )
    files_df = binary_df.select(
        substring_index("path", "/", -1).alias("file_name"), "content"
    )
    fields = [Field(clean_name(name), name, data_type) for name, data_type in types]
    book_keys_df = manifest_df.select(
        "file_name", struct(*cols(manifest_df.columns[1:])).alias("_book")
    )
    joined_df = join(files_df, book_keys_df, "file_name", "right")
    workbooks = read_source_files(
        spark, joined_df, fields, options=ReaderOptions(missing=())
    ).strict()
    records_df = workbooks.records("_book", "file_row")
    return records_df.select(
        "_book.*",
        F.col("file_row").alias("sheet_row"),
        *cols(name for name, _ in types),
    )
