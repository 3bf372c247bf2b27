"""Queries over the two landing directories, stored in the data directory as tables of file names and bytes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyband.jobs.intake import audit_folder, ingest_folder
from tallyband.jobs.reports import run_report_from_files
from tallyband.plans.billing import BILL_COLUMNS
from tallyband.plans.file_audits import header_spellings
from tallyband.plans.rentals import PAYMENT_TEXT
from tallyband.sources.catalog import (
    BILL_FIELDS,
    LEGACY_EXPORT,
    RENTAL_FIELDS,
    load_files,
    table_inputs,
)
from tallyband.sources.deliveries import SourceFiles, read_source_files
from tallyband.sources.inference import infer_file_types
from tallyband.storage import create_scratch_folder


def _read_rental_files(
    spark: SparkSession, sf_dir: str, formats: Sequence[str] | None = None
) -> SourceFiles:
    fields = [
        replace(field, name="payment_text") if field.name == PAYMENT_TEXT else field
        for field in RENTAL_FIELDS
    ]
    return read_source_files(
        spark, load_files(spark, sf_dir, "rental_files"), fields, formats=formats
    )


def rental_csv_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all accepted rental CSV files, parsing each with its own header."""
    return _read_rental_files(spark, sf_dir, ["csv"]).records("file_name")


def rental_parquet_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all accepted rental Parquet files, only some of which include `auto_renew`."""
    columns = [
        "market_place",
        "customer_site_id",
        "product_code",
        "payment_text",
        "auto_renew",
    ]
    return (
        _read_rental_files(spark, sf_dir, ["parquet"])
        .select(columns)
        .records("file_name")
    )


def rental_file_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all accepted rental files in any format, selecting the reader by file extension."""
    return _read_rental_files(spark, sf_dir).records("file_name", "format")


def bill_workbook_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the first sheet of each accepted billing workbook, including each record's sheet row number."""
    workbooks = read_source_files(
        spark, load_files(spark, sf_dir, "bill_files"), BILL_FIELDS, formats=["xlsx"]
    )
    records = workbooks.select([*BILL_COLUMNS, "insured", "ward_note"]).records(
        "file_name", "file_row"
    )
    return records.withColumnsRenamed(
        {"file_row": "sheet_row", "bill_amount": "amount"}
    )


def legacy_bill_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the billing exports in `legacy/`, which require custom reader options."""
    files = load_files(spark, sf_dir, "bill_files").filter(
        col("file_name").startswith("legacy/")
    )
    exports = read_source_files(
        spark, files, BILL_FIELDS, options=LEGACY_EXPORT
    ).select(BILL_COLUMNS)
    return exports.records("file_name").withColumnRenamed("bill_amount", "amount")


def bill_csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each accepted billing CSV file."""
    files = load_files(spark, sf_dir, "bill_files")
    return infer_file_types(
        read_source_files(spark, files, BILL_FIELDS, formats=["csv"])
    )


def rental_header_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw headers found in rental files, with their normalized names and collision counts."""
    return header_spellings(
        read_source_files(
            spark, load_files(spark, sf_dir, "rental_files"), RENTAL_FIELDS
        )
    )


def rental_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rental file's format, status and record count, and the earlier file it duplicates, if any."""
    files = load_files(spark, sf_dir, "rental_files")
    return audit_folder(spark, files, RENTAL_FIELDS, create_scratch_folder(spark)).drop(
        "reason"
    )


def ingested_bills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all accepted billing files into a table partitioned by arrival month and read it back."""
    ingested = ingest_folder(
        spark,
        load_files(spark, sf_dir, "bill_files"),
        BILL_FIELDS,
        create_scratch_folder(spark),
    )
    records = ingested.select("file_name", "format", "arrival_month", *BILL_COLUMNS)
    return records.withColumnRenamed("bill_amount", "amount")


def delivered_rentals_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rental report from the landing directory, publish it with workbooks and read it back."""
    files, (lookup,) = load_files(spark, sf_dir, "rental_files"), table_inputs(
        sf_dir, "product_segments"
    )
    return run_report_from_files(
        spark, "rental", files, lookup, create_scratch_folder(spark)
    )


def delivered_bills_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the billing report from the landing directory, publish it with workbooks and read it back."""
    files, (lookup,) = load_files(spark, sf_dir, "bill_files"), table_inputs(
        sf_dir, "age_ranges"
    )
    return run_report_from_files(
        spark, "billing", files, lookup, create_scratch_folder(spark)
    )
