"""Decode files into headers and cells on the executors.

Spark's built-in readers assume one header for all files and do not support xlsx. Each file in a drop folder must be
read with its own header and validated independently, so this module decodes bytes into cells for the selected columns.
Column naming, validation and type casting are handled separately by Spark expressions in `deliveries`.
"""

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice, zip_longest
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, regexp_extract, when
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyband.functions.missing import MISSING_MARKERS
from tallyband.functions.names import clean_name
from tallyband.sources.xlsx import iter_sheet_rows

FORMATS = ("csv", "xlsx", "parquet")

# Files are split into chunks of up to CHUNK_RECORDS records, which are emitted in batches of about BATCH_BYTES.
CHUNK_RECORDS = 2_000
BATCH_BYTES = 16 * 2**20

_DECODED_FIELDS = [
    StructField("fault", StringType()),
    StructField("header", ArrayType(StringType())),
    StructField("record_count", LongType()),
    StructField("chunk_no", IntegerType()),
    StructField("file_rows", ArrayType(IntegerType())),
    StructField("columns", ArrayType(ArrayType(StringType()))),
    StructField("integers", ArrayType(ArrayType(LongType()))),
    StructField("doubles", ArrayType(ArrayType(DoubleType()))),
]

# Maps each selected column's normalized name to whether its target type is numeric. None selects all columns.
ColumnSelection = Mapping[str, bool] | None


@dataclass(frozen=True)
class ReaderOptions:
    """Options for reading exports. `separator` and `encoding` apply to CSV only; Parquet is always read as stored.

    `format` overrides format detection for every file. If `header` is set, a file with a different header is
    marked unreadable. `sheet` selects a worksheet by name or by zero-based index in tab order.
    """

    format: str | None = None
    separator: str = ","
    encoding: str = "utf-8-sig"
    sheet: int | str = 0
    title_lines: int = 0
    header: Sequence[str] | None = None
    missing: Sequence[str] = MISSING_MARKERS
    thousands: str = ","
    decimal_mark: str = "."
    allow_extra_cells: bool = False

    def __post_init__(self):
        # Validate on the driver. Inside a task, an invalid option would be reported as a read error for every file.
        "".encode(self.encoding)
        if self.format not in (None, *FORMATS):
            raise ValueError(
                f"Unknown format {self.format!r}; use one of {', '.join(FORMATS)}"
            )
        if (
            len(self.separator) != 1
            or self.title_lines < 0
            or self.thousands == self.decimal_mark
        ):
            raise ValueError(f"Unusable reader options: {self}")


class _Chunk(NamedTuple):
    file_rows: Sequence[int]
    columns: pa.ListArray
    integers: pa.ListArray = pa.array([], pa.list_(pa.int64()))
    doubles: pa.ListArray = pa.array([], pa.list_(pa.float64()))


class _DecodedFile(NamedTuple):
    header: list[str] | None
    chunks: list[_Chunk]
    record_count: int = 0
    fault: str | None = None


def _to_list_array(parts: list[pa.Array]) -> pa.ListArray:
    offsets = pa.array(accumulate(map(len, parts), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(parts))


def _decode_rows(
    header: list[str],
    records: Iterator[tuple[int, list]],
    options: ReaderOptions,
    wanted: ColumnSelection,
) -> _DecodedFile:
    chunks = []
    record_count = 0
    column_mask = [wanted is None or clean_name(name) in wanted for name in header]
    while chunk_records := list(islice(records, CHUNK_RECORDS)):
        row_nos, cells = zip(*chunk_records)
        if max(map(len, cells)) > len(header) and not options.allow_extra_cells:
            row_no = next(
                row_no for row_no, record in chunk_records if len(record) > len(header)
            )
            raise ValueError(f"row {row_no} has more cells than the header")
        record_count += len(chunk_records)
        if wanted != {}:
            columns = [
                column if is_selected else ()
                for is_selected, column in zip(column_mask, zip_longest(*cells))
            ]
            chunks.append(_Chunk(row_nos, pa.array(columns, pa.list_(pa.string()))))
    return _DecodedFile(header, chunks, record_count)


def _parse_csv_records(lines: Iterator[str], separator: str) -> Iterator[list[str]]:
    """Parse CSV records. Text after a closing quote is appended to its cell, as in Excel. Unclosed quotes raise."""
    reached_eof = False

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from lines
        reached_eof = True

    csv.field_size_limit(2**31 - 1)
    for record in csv.reader(iter_lines(), delimiter=separator):
        if reached_eof:
            raise ValueError("a quoted cell is never closed")
        yield record


def _read_csv(
    content: bytes, options: ReaderOptions, wanted: ColumnSelection
) -> _DecodedFile:
    stream = io.TextIOWrapper(io.BytesIO(content), options.encoding, newline="")
    records = _parse_csv_records(
        islice(stream, options.title_lines, None), options.separator
    )
    non_empty_records = filter(None, records)
    header = next(records if options.title_lines else non_empty_records, None)
    if not header:
        raise ValueError("no header")
    return _decode_rows(header, enumerate(non_empty_records, start=2), options, wanted)


def _read_xlsx(
    content: bytes, options: ReaderOptions, wanted: ColumnSelection
) -> _DecodedFile:
    rows = (
        row
        for row in iter_sheet_rows(content, options.sheet)
        if row[0] > options.title_lines
    )
    row_no, header = next(rows, (0, None))
    if not header or row_no != options.title_lines + 1:
        raise ValueError("no header")
    return _decode_rows([name or "" for name in header], rows, options, wanted)


def _cast_to_string(values: pa.Array) -> pa.Array:
    if pa.types.is_floating(values.type):
        values = values.cast(pa.float64())
        # Some tools store ID columns with nulls as doubles. Avoid scientific notation such as 3.0000027468e+10.
        is_integral = pc.and_(
            pc.equal(pc.trunc(values), values), pc.less(pc.abs(values), 2.0**63)
        )
        return pc.if_else(
            is_integral,
            values.cast(pa.int64(), safe=False).cast(pa.string()),
            values.cast(pa.string()),
        )
    try:
        return values.cast(pa.string())
    except (pa.ArrowNotImplementedError, pa.ArrowInvalid):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            pa.string(),
        )


def _build_parquet_chunk(
    batch: pa.RecordBatch, first_row_no: int, wanted: ColumnSelection
) -> _Chunk:
    """Build a chunk, preserving numbers requested as numeric. Each column is populated in at most one typed list."""
    arrays_by_type = {
        dtype: [pa.array([], dtype)] * batch.num_columns
        for dtype in (pa.string(), pa.int64(), pa.float64())
    }
    for index, (name, values) in enumerate(
        zip(map(clean_name, batch.schema.names), batch.columns)
    ):
        if wanted is None or name in wanted:
            if wanted and wanted[name] and pa.types.is_signed_integer(values.type):
                values = values.cast(pa.int64())
            elif not (wanted and wanted[name] and pa.types.is_float64(values.type)):
                values = _cast_to_string(values)
            arrays_by_type[values.type][index] = values
    return _Chunk(
        range(first_row_no, first_row_no + len(batch)),
        *map(_to_list_array, arrays_by_type.values()),
    )


def _read_parquet(
    content: bytes, options: ReaderOptions, wanted: ColumnSelection
) -> _DecodedFile:
    parquet_file = pq.ParquetFile(pa.BufferReader(content))
    chunks = []
    record_count = 0
    for batch in parquet_file.iter_batches(CHUNK_RECORDS, use_threads=False):
        if wanted != {}:
            chunks.append(_build_parquet_chunk(batch, record_count + 2, wanted))
        record_count += len(batch)
    return _DecodedFile(parquet_file.schema_arrow.names, chunks, record_count)


def _read(
    file_format: str | None,
    content: bytes,
    options: ReaderOptions,
    wanted: ColumnSelection,
) -> _DecodedFile:
    readers = {"csv": _read_csv, "xlsx": _read_xlsx, "parquet": _read_parquet}
    if file_format is None:
        return _DecodedFile(
            None, [], fault=f"the name ends in none of {', '.join(readers)}"
        )
    try:
        file = readers[file_format](content, options, wanted)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise zip, XML, Unicode, Arrow, key or index errors. Reject only the affected file.
        return _DecodedFile(None, [], fault=f"{type(error).__name__}: {error}")
    if options.header is not None and file.header != list(options.header):
        return _DecodedFile(
            None, [], fault=f"the header is not {', '.join(options.header)}"
        )
    return file


def _to_batch(
    metadata: pa.RecordBatch, files: list[tuple[int, _DecodedFile]]
) -> pa.RecordBatch:
    """Build a batch with one row per chunk, including its file's metadata columns. A file with no chunks gets one row."""
    placeholder_chunks = [_Chunk([], pa.array([], pa.list_(pa.string())))]
    rows = [
        (index, file.fault, file.header, file.record_count, chunk_no, *chunk)
        for index, file in files
        for chunk_no, chunk in enumerate(file.chunks or placeholder_chunks)
    ]
    indices, errors, headers, record_counts, chunk_nos, file_rows, *cells_by_type = zip(
        *rows
    )
    decoded_arrays = [
        pa.array(errors, pa.string()),
        pa.array(headers, pa.list_(pa.string())),
        pa.array(record_counts, pa.int64()),
        pa.array(chunk_nos, pa.int32()),
        pa.array(file_rows, pa.list_(pa.int32())),
        *(_to_list_array(list(cells)) for cells in cells_by_type),
    ]
    names = metadata.schema.names + [field.name for field in _DECODED_FIELDS]
    return pa.RecordBatch.from_arrays(
        metadata.take(pa.array(indices)).columns + decoded_arrays, names
    )


def _decode(
    batches: Iterable[pa.RecordBatch], options: ReaderOptions, wanted: ColumnSelection
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        files = []
        buffered_bytes = 0
        for index, (file_format, content) in enumerate(
            zip(batch["format"], batch["content"])
        ):
            file = _read(file_format.as_py(), content.as_py(), options, wanted)
            files.append((index, file))
            buffered_bytes += sum(
                cells.get_total_buffer_size()
                for chunk in file.chunks
                for cells in chunk[1:]
            )
            if buffered_bytes >= BATCH_BYTES:
                yield _to_batch(metadata, files)
                files, buffered_bytes = [], 0
        if files:
            yield _to_batch(metadata, files)


def detect_format(file_name: Column) -> Column:
    """Detect the format from the file extension (case-insensitive), returning null if it is unsupported."""
    extension = lower(regexp_extract(file_name, r"\.([A-Za-z]+)\z", 1))
    return when(extension.isin(*FORMATS), extension)


def decode_files(
    files_df: DataFrame, options: ReaderOptions, wanted: ColumnSelection
) -> DataFrame:
    """Decode rows of (`format`, `content`, ...) into one row per chunk of records, passing other columns through.

    `columns` holds the chunk's cells as strings, one array per column in header order. `integers` and `doubles` hold
    native Parquet numbers. Unselected columns are empty, and an empty selection yields one row per file.
    Each file is fully decoded before any of it is emitted, so a malformed file has a `fault` and no cells.
    """
    schema = StructType(
        [field for field in files_df.schema if field.name != "content"]
        + _DECODED_FIELDS
    )
    return files_df.mapInArrow(
        lambda batches: _decode(batches, options, wanted), schema
    )
