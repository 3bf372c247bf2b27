"""Read named inputs as one DataFrame per path, selecting the reader by file extension.

A path is a file, a folder of similarly structured files such as `bills.parquet/`, or a glob such as `exports/*.csv`.
CSV and Parquet use Spark's built-in readers. For folders of heterogeneous or malformed files, see `deliveries`.
"""

import posixpath
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, lit

from tallyband.functions.missing import markers_to_null
from tallyband.functions.names import clean_name, col
from tallyband.functions.parsing import parse_as
from tallyband.operators.columns import bind_columns
from tallyband.sources.csv_files import read_cells
from tallyband.sources.decoding import ReaderOptions
from tallyband.sources.deliveries import ACCEPTED, Field, read_source_files
from tallyband.sources.inference import infer_types
from tallyband.storage import stage_table

Types = Mapping[str, str] | None


def _typed(raw_df: DataFrame, types: Types) -> DataFrame:
    if types and not set(types) <= set(raw_df.columns):
        raw_df = bind_columns(raw_df, list(types))
    return raw_df.select(
        *(
            parse_as(col(name), dtype).alias(name)
            for name, dtype in (types or infer_types(raw_df)).items()
        )
    )


def read_csv(
    spark: SparkSession, path: str, types: Types = None, **options: Any
) -> DataFrame:
    """Read CSV using `read_cells`, converting common missing-value markers to null."""
    raw_df = read_cells(spark, path, **options)
    return _typed(
        raw_df.select(
            *(markers_to_null(col(name)).alias(name) for name in raw_df.columns)
        ),
        types,
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    types: Types = None,
    *,
    schema: str | None = None,
    **options: Any,
) -> DataFrame:
    """Read Parquet, merging the schemas of all files. Pass `schema` to skip the schema inference job."""
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    df = reader.options(**options).parquet(path)
    return (
        df.select(
            *(col(name).try_cast(dtype).alias(name) for name, dtype in types.items())
        )
        if types
        else df
    )


def read_xlsx(
    spark: SparkSession, path: str, types: Types = None, **options: Any
) -> DataFrame:
    """Read the first sheet of each workbook. All must have the same columns. See `ReaderOptions` for options."""
    workbooks = read_source_files(
        spark, path, (), formats=["xlsx"], options=ReaderOptions(**options)
    )
    chunks_df = stage_table(workbooks.chunks(None))
    first_file = (
        chunks_df.select("file_name", "header", "names").orderBy("file_name").first()
    )
    if first_file is None:
        raise ValueError(f"No workbook at {path}")
    columns_match = array_sort("names") == array_sort(
        lit(first_file.names).cast("array<string>")
    )
    invalid_file = (
        chunks_df.filter((F.col("status") != ACCEPTED) | ~columns_match)
        .select("file_name", "reason")
        .first()
    )
    if invalid_file is not None:
        reason = (
            invalid_file.reason
            or f"its columns are not those of {first_file.file_name}"
        )
        raise ValueError(f"Cannot read {invalid_file.file_name}: {reason}")
    fields = [Field(clean_name(name), name) for name in first_file.header]
    return _typed(
        replace(workbooks, decoded=chunks_df, selected=fields).records(), types
    )


READERS = {".csv": read_csv, ".xlsx": read_xlsx, ".parquet": read_parquet}


def get_supported_suffix(path: str) -> str:
    """Return the path's lowercase file extension, raising ValueError if no reader supports it."""
    suffix = posixpath.splitext(str(path).rstrip("/"))[1].lower()
    if suffix not in READERS:
        hint = (
            "save it as .xlsx"
            if suffix == ".xls"
            else f"use one of {', '.join(READERS)}"
        )
        raise ValueError(f"Cannot read {str(path)!r}; {hint}")
    return suffix


def read_table(
    spark: SparkSession, path: str, types: Types = None, **options: Any
) -> DataFrame:
    """Read a table, selecting the reader by file extension (case-insensitive).

    `types` maps the columns to select to SQL types. If omitted, CSV and xlsx types are inferred in an extra pass.
    """
    return READERS[get_supported_suffix(path)](
        spark, str(path).rstrip("/"), types, **options
    )


@dataclass(frozen=True)
class Input:
    """An input path with its column `types` and reader `options`. Equality is based on the path only."""

    path: str
    types: Types = field(default=None, compare=False)
    options: Mapping[str, Any] = field(default_factory=dict, compare=False)

    def read(self, spark: SparkSession, folder: str = "") -> DataFrame:
        return read_table(
            spark, posixpath.join(folder, self.path), self.types, **self.options
        )


def deduplicate_inputs(inputs: Iterable[str | Input]) -> list[Input]:
    """Deduplicate inputs by path, keeping the first occurrence and preserving order."""
    return list(
        dict.fromkeys(
            source if isinstance(source, Input) else Input(str(source))
            for source in inputs
        )
    )


def read_inputs(
    spark: SparkSession, inputs: Iterable[str | Input], folder: str = ""
) -> dict[str, DataFrame]:
    """Read each distinct input, specified by full path or relative to `folder`."""
    return {
        source.path: source.read(spark, folder) for source in deduplicate_inputs(inputs)
    }
