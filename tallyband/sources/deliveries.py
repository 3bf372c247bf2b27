"""Read and individually validate drop folder files that vary in format, column order and header spelling."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    format_string,
    get,
    inline,
    isnan,
    lit,
    lower,
    posexplode,
    rint,
    size,
    transform,
    when,
    zip_with,
)

from tallyband.functions.missing import markers_to_null
from tallyband.functions.names import clean_header, cols
from tallyband.functions.parsing import (
    FRACTIONAL_TYPES,
    INTEGER_TYPES,
    parse_as,
    parse_number,
)
from tallyband.sources.decoding import (
    ReaderOptions,
    ColumnSelection,
    decode_files,
    detect_format,
)
from tallyband.sources.folders import resolve_files

ACCEPTED = "accepted"

# Excel stores dates as serial day numbers from this epoch, up to the end of the year 9999.
_WORKBOOK_EPOCH = "1899-12-30 00:00:00"
_WORKBOOK_LAST_DAY = 2_958_466


@dataclass(frozen=True)
class Field:
    """A column definition that maps a normalized source header to an output name and SQL type."""

    header: str
    name: str
    type: str = "string"
    needed: bool = True

    @property
    def is_number(self) -> bool:
        return self.type in INTEGER_TYPES or self.type.startswith(FRACTIONAL_TYPES)


def _find_duplicate_names(names: Column) -> Column:
    """Return the lowercased names that occur more than once, ignoring case."""
    sorted_names = array_sort(transform(names, lambda name: lower(name)))
    next_names = F.slice(sorted_names, 2, size(names))
    return array_distinct(
        array_compact(zip_with(sorted_names, next_names, lambda a, b: when(a == b, a)))
    )


def _with_status(chunks_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the normalized `names`, any duplicates among them (`clashes`), and the file's `status` and `reason`."""
    required_headers = lit([field.header for field in fields if field.needed]).cast(
        "array<string>"
    )
    missing_headers = array_except(required_headers, "names")
    status = (
        when(col("format").isNull(), "unsupported")
        .when(col("fault").isNotNull(), "unreadable")
        .when(size("clashes") > 0, "name_clash")
        .when(size(missing_headers) > 0, "missing_column")
        .otherwise(ACCEPTED)
    )
    reason = (
        when(
            col("status") == "name_clash",
            concat(lit("repeats "), array_join("clashes", ", ")),
        )
        .when(
            col("status") == "missing_column",
            concat(lit("lacks "), array_join(missing_headers, ", ")),
        )
        .otherwise(col("fault"))
    )
    return (
        chunks_df.withColumn("names", transform("header", clean_header))
        .withColumn("clashes", _find_duplicate_names(col("names")))
        .withColumn("status", status)
        .withColumn("reason", reason)
    )


def _parse_excel_timestamp(text: Column) -> Column:
    days = parse_number(text)
    milliseconds = when(
        days.between(0, _WORKBOOK_LAST_DAY), rint(days * 86_400_000).cast("bigint")
    )
    return (
        lit(_WORKBOOK_EPOCH).cast("timestamp_ntz")
        + expr("INTERVAL 1 MILLISECOND") * milliseconds
    )


@dataclass(frozen=True)
class SourceFiles:
    """Source files and their declared columns, exposed as lazy DataFrames that decode only the cells they need.

    Use `cached` to decode once and reuse the result across several queries.
    """

    files: DataFrame
    fields: Sequence[Field]
    options: ReaderOptions
    selected: Sequence[Field]
    decoded: DataFrame | None = None

    def select(self, names: Sequence[str]) -> SourceFiles:
        """Select a subset of the declared columns. A file must still have every required column to be accepted."""
        return replace(
            self, selected=[field for field in self.selected if field.name in names]
        )

    def chunks(self, selection: ColumnSelection) -> DataFrame:
        """Return the output of `decode_files` with each file's validation status."""
        if self.decoded is not None:
            return self.decoded
        return _with_status(
            decode_files(self.files, self.options, selection), self.fields
        )

    @contextmanager
    def cached(self) -> Iterator[SourceFiles]:
        """Persist the selected columns for the duration of the context. Lost partitions are decoded again."""
        chunks_df = self._selected_chunks().persist()
        try:
            yield replace(self, decoded=chunks_df)
        finally:
            chunks_df.unpersist()

    def only(self, files_df: DataFrame) -> SourceFiles:
        """Filter to the files listed in `files_df.file_name`."""
        return replace(
            self,
            decoded=self._selected_chunks().join(
                files_df.select("file_name"), "file_name", "semi"
            ),
        )

    def strict(self) -> SourceFiles:
        """Fail the job on any rejected file, for reads that must include every file."""
        raise_error = F.raise_error(
            format_string("Cannot read %s: %s", "file_name", "reason")
        )
        status = when(col("status") == ACCEPTED, col("status")).otherwise(raise_error)
        return replace(
            self, decoded=self._selected_chunks().withColumn("status", status)
        )

    def statuses(self, *keep: str) -> DataFrame:
        """Return each file's status (accepted, unsupported, unreadable, name_clash or missing_column) and reason."""
        record_count = when(col("status") == ACCEPTED, col("record_count")).alias(
            "record_count"
        )
        files_df = self.chunks({}).filter(col("chunk_no") == 0)
        return files_df.select(
            "file_name", *cols(keep), "format", "status", "reason", record_count
        )

    def rejected(self) -> DataFrame:
        """Return the rejected files with their status and reason."""
        return self.statuses().filter(col("status") != ACCEPTED).drop("record_count")

    def headers(self) -> DataFrame:
        """Return one row per readable file and distinct `raw_name`, with its `clean_name` and a `clashes` flag."""
        files_df = self.chunks({}).filter(col("chunk_no") == 0)
        headers_df = files_df.select(
            "file_name", "clashes", explode(array_distinct("header")).alias("raw_name")
        )
        normalized = clean_header(col("raw_name"))
        return headers_df.withColumns(
            {
                "clean_name": normalized,
                "clashes": array_contains("clashes", lower(normalized)),
            }
        )

    def cells(self) -> DataFrame:
        """Return one row per cell in the accepted files, and at least one per column. A missing `value` is null."""
        file_cols = ("file_name", "format", "record_count")
        exploded = posexplode(arrays_zip("names", "columns")).alias("place", "column")
        columns_df = (
            self.chunks(None)
            .filter(col("status") == ACCEPTED)
            .select(*file_cols, exploded)
        )
        cells_df = columns_df.select(
            *file_cols,
            (col("place") + 1).alias("column_no"),
            col("column.names").alias("column_name"),
            explode_outer("column.columns").alias("value"),
        )
        return cells_df.withColumn("value", self._present(col("value")))

    def records(self, *keep: str, with_rejected: bool = False) -> DataFrame:
        """Return one row per record in the accepted files, with the `keep` columns followed by the selected columns.

        `keep` may include `file_name`, `format`, `file_row` (the header is row 1), `status`, `reason` or any column of
        the files table. `with_rejected` adds one row with null cells for each rejected file.
        """
        is_accepted = col("status") == ACCEPTED

        def get_field_cells(array_col: str, field: Field) -> Column:
            header_index = array_position("names", field.header).cast("int") - 1
            return coalesce(when(is_accepted, get(array_col, header_index)), array())

        cell_arrays = {
            f"_{array_col}_{index}": get_field_cells(array_col, field)
            for index, field in enumerate(self.selected)
            for array_col in (
                ("columns", "integers", "doubles") if field.is_number else ("columns",)
            )
        }
        metadata_cols = [
            name for name in dict.fromkeys([*keep, "format"]) if name != "file_row"
        ]
        chunks_df = self._selected_chunks().filter(is_accepted | with_rejected)
        file_rows = (
            when(is_accepted, col("file_rows"))
            .otherwise(array(lit(None)))
            .alias("file_row")
        )
        arrays_df = chunks_df.select(
            *cols(metadata_cols),
            file_rows,
            *(cells.alias(name) for name, cells in cell_arrays.items()),
        )
        rows_df = arrays_df.select(
            *cols(metadata_cols), inline(arrays_zip("file_row", *cell_arrays))
        )
        rows_df = rows_df.withColumns(
            {
                name: self._present(col(name))
                for name in cell_arrays
                if name.startswith("_columns")
            }
        )

        def cast_field(index: int, field: Field) -> Column:
            parsed = self._typed(col(f"_columns_{index}"), field.type)
            if not field.is_number:
                return parsed
            integer = col(f"_integers_{index}")
            double = col(f"_doubles_{index}")
            is_castable = ~isnan(double) & (
                (rint(double) == double) | (field.type not in INTEGER_TYPES)
            )
            return coalesce(
                integer.try_cast(field.type),
                when(is_castable, double.try_cast(field.type)),
                parsed,
            )

        typed_cols = (
            cast_field(index, field).alias(field.name)
            for index, field in enumerate(self.selected)
        )
        return rows_df.select(*cols(keep), *typed_cols)

    def _selected_chunks(self) -> DataFrame:
        return self.chunks({field.header: field.is_number for field in self.selected})

    def _present(self, text: Column) -> Column:
        return when(col("format") == "parquet", text).otherwise(
            markers_to_null(text, self.options.missing)
        )

    def _typed(self, text: Column, data_type: str) -> Column:
        value = parse_as(text, data_type)
        if data_type.startswith(("date", "timestamp")):
            return coalesce(
                when(
                    col("format") == "xlsx",
                    _parse_excel_timestamp(text).cast(data_type),
                ),
                value,
            )
        if data_type.startswith(FRACTIONAL_TYPES):
            # Locale-specific separators apply only to CSV, since xlsx and Parquet store numbers natively.
            csv_value = parse_number(
                text,
                data_type,
                thousands=self.options.thousands,
                decimal_mark=self.options.decimal_mark,
            )
            return when(col("format") == "csv", csv_value).otherwise(value)
        return value


def read_source_files(
    spark: SparkSession,
    source: str | DataFrame,
    fields: Sequence[Field],
    *,
    formats: Sequence[str] | None = None,
    options: ReaderOptions = ReaderOptions(),
) -> SourceFiles:
    """Read a folder, or a DataFrame of `file_name` and `content`, using the declared columns.

    Each file's reader is chosen by its extension. If `formats` is set, files in other formats are never opened.
    An invalid file does not fail the job: it gets a rejection status and produces no records.
    """
    file_format = (
        lit(options.format) if options.format else detect_format(col("file_name"))
    )
    files_df = resolve_files(spark, source).withColumn("format", file_format)
    if formats is not None:
        files_df = files_df.filter(col("format").isin(*formats))
    return SourceFiles(files_df, fields, options, selected=fields)
