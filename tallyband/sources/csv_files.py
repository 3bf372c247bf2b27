"""Read CSV exports with Spark's built-in reader, adding validation to prevent silent data loss.

By default, the reader drops cells beyond the header, merges records when a file mixes line endings, and reads the rest
of a file into one cell after an unclosed quote. This module captures each raw record and validates it in the same pass.
"""

import re
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    instr,
    length,
    lit,
    lower,
    regexp_like,
    rtrim,
    transform,
    when,
    xxhash64,
)

# Quoted cells may contain doubled quotes and line breaks. Spark option names are case-insensitive.
CSV_OPTIONS = {"header": True, "sep": ",", "quote": '"', "multiline": True}

Options = dict[str, Any]


def _with_defaults(overrides: Options) -> Options:
    overrides = {
        {"delimiter": "sep"}.get(name.lower(), name.lower()): value
        for name, value in overrides.items()
    }
    options = {
        **CSV_OPTIONS,
        "escape": overrides.get("quote") or CSV_OPTIONS["quote"],
        **overrides,
    }
    return options | {"sep": options["sep"].replace(r"\t", "\t")}


def _is_enabled(option: Any) -> bool:
    return str(option).lower() == "true"


def _cell(place: int) -> Column:
    return col(f"cell_{place}")


def _record_pattern(options: Options, max_cells: int | None) -> str:
    """Build a regex that matches a complete record with at most `max_cells` cells and no unclosed quotes."""
    sep, quote, escape = (
        re.escape(options[name]) for name in ("sep", "quote", "escape")
    )
    unquoted = (
        rf"[^{sep}\r]*+" if len(options["sep"]) == 1 else rf"(?:(?!{sep})[^\r])*+"
    )
    escaped = rf"{quote}{quote}" if quote == escape else rf"{escape}(?s:.)"
    cell = (
        rf"(?:{quote}(?:[^{quote}{escape}]++|{escaped})*+{quote}|(?!{quote})){unquoted}"
        if quote
        else unquoted
    )
    return rf"\A\ufeff?+{cell}(?:{sep}{cell}){{0,{max_cells - 1 if max_cells else ''}}}+\r?\z"


def _flag_file_starts(files: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag rows whose source file differs from the previous row's. Spark has no built-in expression for this."""
    previous_hash = None
    for batch in files:
        hashes = batch.to_numpy()
        yield pa.array(np.append(hashes[0] != previous_hash, hashes[1:] != hashes[:-1]))
        previous_hash = hashes[-1]


def _matches_header(cells: Column, column_names: Sequence[str]) -> Column:
    """Check cells against column names, allowing for Spark renaming blank (`_c2`) or duplicate (`a0`, `a1`) headers."""

    def build_name_pattern(place: int, name: str) -> str:
        base_name = "" if name == f"_c{place}" else name.removesuffix(str(place))
        return f"(?:{re.escape(name.lower())}|{re.escape(base_name.lower())})"

    pattern = r"\x00".join(
        build_name_pattern(index, name) for index, name in enumerate(column_names)
    )
    return lower(array_join(cells, "\0", "")).rlike(rf"\A\ufeff?{pattern}\z")


def _strip_trailing_cr(cells: Column, num_columns: int, options: Options) -> Column:
    """Strip the CR that a CRLF line ending leaves on a record's last cell when that cell is unquoted."""
    sep, cr = lit(options["sep"]), lit("\r")
    record_patterns = lit(
        [_record_pattern(options, index + 1) for index in range(num_columns)]
    )

    def strip_cr(cell: Column, place: Column) -> Column:
        is_raw_suffix = cell.endswith(cr) & concat(sep, rtrim("raw", cr), cr).endswith(
            concat(sep, cell)
        )
        is_last = (place == num_columns - 1) | regexp_like(
            "raw", record_patterns[place]
        )
        return when(
            is_raw_suffix & is_last, when(cell != cr, rtrim(cell, cr))
        ).otherwise(cell)

    return transform(cells, strip_cr)


def _should_split_by_line(spark: SparkSession, path: str, options: Options) -> bool:
    """Return whether reading line by line would substantially increase parallelism without changing the records."""
    if options.keys() - {*CSV_OPTIONS, "escape"}:
        return False
    lines_df = spark.read.text(path, lineSep="\n")
    whole_files_df = spark.read.text(path, wholetext=True)
    if lines_df.rdd.getNumPartitions() <= 2 * whole_files_df.rdd.getNumPartitions():
        return False
    line = col("value")
    has_unclosed_quote = line.contains(options["quote"]) & ~line.rlike(
        _record_pattern(options, None)
    )
    has_embedded_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    is_whitespace_only = (line < "!") & line.rlike(r"\A(?!\r\z)[\x00-\x20]++\z")
    return (
        lines_df.filter(has_unclosed_quote | has_embedded_cr | is_whitespace_only)
        .limit(1)
        .count()
        == 0
    )


def _record_error(num_columns: int, options: Options) -> Column:
    """Return a record's validation error, or null. Null raw text means the record also filled the extra column."""
    raw = col("raw")
    extra_cells_message = "a record has more cells than the header"
    return (
        when(raw.rlike(_record_pattern(options, num_columns)), None)
        .when(
            raw.isNull() | raw.rlike(_record_pattern(options, None)),
            extra_cells_message,
        )
        .otherwise("a record has an open quote or a lone CR")
    )


def read_cells(spark: SparkSession, path: str, **overrides: Any) -> DataFrame:
    """Read one or more CSV files with the same header as string columns. Accepts Spark CSV reader options.

    Files may mix LF and CRLF line endings, and records may omit trailing cells. A record with more cells than the
    header, an unclosed quote, or a mismatched header fails the job with an error that names the file.

    A large file is split across tasks if a pre-scan of all its lines finds no quoted line breaks. Otherwise a single
    task reads it. `multiLine=False` skips the pre-scan and treats quoted line breaks as errors.
    """
    options = _with_defaults(overrides)
    column_names = spark.read.options(**options).csv(path).columns
    if not (num_columns := len(column_names)):
        raise ValueError(f"Cannot read {path}: it has no header")
    if "multiline" not in map(str.lower, overrides):
        options["multiline"] = not _should_split_by_line(spark, path, options)
    cells = array(*map(_cell, range(num_columns)))
    if _is_enabled(options["multiline"]) and "linesep" not in options:
        options["linesep"], cells = "\n", _strip_trailing_cr(
            cells, num_columns, options
        )

    # An extra schema column makes Spark treat every valid record as corrupt, which preserves its raw text.
    schema = ", ".join(
        [*(f"cell_{index} string" for index in range(num_columns + 1)), "raw string"]
    )
    forced_options = {
        "header": False,
        "mode": "PERMISSIVE",
        "columnnameofcorruptrecord": "raw",
    }
    records_df = spark.read.schema(schema).options(**options | forced_options).csv(path)
    all_cells = concat_ws(options["sep"], *map(_cell, range(num_columns + 1)))
    non_empty_df = records_df.filter(
        when(col("raw").isin("", "\r"), all_cells != "\r").otherwise(True)
    )

    is_file_start = arrow_udf(_flag_file_starts, "boolean").asNondeterministic()(
        xxhash64("_metadata.file_path")
    )
    is_header = (
        is_file_start & (col("_metadata.file_block_start") == 0)
        if _is_enabled(options["header"])
        else lit(False)
    )
    # The nondeterministic header UDF blocks predicate pushdown, so columns in the same projection are evaluated once.
    derived_cols = (
        cells.alias("cells"),
        _record_error(num_columns, options).alias("fault"),
        is_header.alias("is_header"),
    )
    flagged_df = non_empty_df.select("_metadata.file_path", "raw", *derived_cols)
    header_mismatch = col("is_header") & ~_matches_header(col("cells"), column_names)
    error = when(
        header_mismatch, "its header does not conform to that of the others"
    ).otherwise(col("fault"))
    record_text = coalesce("raw", array_join("cells", options["sep"]))
    raise_error = F.raise_error(
        format_string("Cannot read %s: %s: %.200s", "file_path", error, record_text)
    )
    valid_df = flagged_df.filter(
        when(error.isNull(), ~col("is_header")).otherwise(raise_error)
    )
    return valid_df.select(
        *(col("cells")[index].alias(name) for index, name in enumerate(column_names))
    )
