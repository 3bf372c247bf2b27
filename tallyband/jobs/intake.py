"""Prepare input for reporting: audit and ingest drop folders, and quarantine invalid rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tallyband.functions.dates import month_start
from tallyband.plans.file_audits import intake_audit
from tallyband.plans.rentals import with_drop_reason
from tallyband.sinks.tables import replace_table, staged_overwrite, extract_partition
from tallyband.sources.decoding import detect_format
from tallyband.sources.deliveries import ACCEPTED, Field, read_source_files
from tallyband.sources.folders import resolve_files
from tallyband.storage import Location

_FILE_COLUMNS = ("file_name", "format", "arrived_at")


class ValidationResult(NamedTuple):
    """The valid and quarantined output tables, which together contain every input row exactly once."""

    valid: DataFrame
    quarantined: DataFrame


def audit_folder(
    spark: SparkSession, folder: str | DataFrame, fields: Sequence[Field], output: str
) -> DataFrame:
    """Check every file for format, readability, headers and duplicate content, and write the `file_audit` table."""
    return replace_table(
        intake_audit(resolve_files(spark, folder), fields), output, "file_audit"
    )


def ingest_folder(
    spark: SparkSession, folder: str | DataFrame, fields: Sequence[Field], output: str
) -> DataFrame:
    """Ingest a drop folder into the typed `records` table, partitioned by `arrival_month`, and return it.

    Rejected files are listed in `rejected_files` with their reasons. A rerun overwrites both tables.
    """
    df = read_source_files(spark, folder, fields).records(
        *_FILE_COLUMNS, "status", "reason", with_rejected=True
    )
    df = df.withColumn(
        "arrival_month", when(col("status") == ACCEPTED, month_start(col("arrived_at")))
    )
    records_df = df.drop("status", "reason")
    root = Location(spark, output)
    # A single write partitioned by status avoids caching or decoding any file twice. A rejected file's format can be
    # derived from its name, so its reason is stored in `format` and the records need no `reason` column.
    combined_df = df.withColumn("format", coalesce("reason", "format")).drop("reason")
    with root.workspace() as temp_dir, staged_overwrite(root, "records") as staging_dir:
        # Rebalancing coalesces each month's many small inputs into a few files and splits oversized months.
        rebalanced_df = combined_df.hint("rebalance", "status", "arrival_month")
        rebalanced_df.write.mode("append").partitionBy(
            "status", "arrival_month"
        ).parquet(temp_dir.path)
        extract_partition(temp_dir, f"status={ACCEPTED}", staging_dir, like=records_df)
        file_format = detect_format(col("file_name")).alias("format")
        reason = col("format").alias("reason")
        rejected_df = temp_dir.read_parquet(combined_df.schema).select(
            "file_name", file_format, "status", reason
        )
        replace_table(rejected_df, output, "rejected_files")
    return (root / "records").read_parquet(records_df.schema)


def validate_rentals(
    rentals: DataFrame, segments: DataFrame, output: str
) -> ValidationResult:
    """Split rentals into the `valid_rentals` and `quarantined_rentals` tables, and reconcile the row counts.

    Rows that the rental report would silently drop are quarantined with their original columns plus a `reason`.
    """
    flagged_df = with_drop_reason(rentals, segments)
    root = Location(rentals.sparkSession, output)
    template_df = flagged_df.drop("reason")
    with staged_overwrite(root, "valid_rentals") as valid, staged_overwrite(
        root, "quarantined_rentals"
    ) as quarantined:
        flagged_df.fillna({"reason": "none"}).write.partitionBy("reason").parquet(
            quarantined.path
        )
        input_count = rentals.count()
        written_count = quarantined.read_parquet(flagged_df.schema).count()
        if input_count != written_count:
            raise RuntimeError(
                f"Read {input_count} rentals but stored {written_count}; did the input change during the run?"
            )
        extract_partition(quarantined, "reason=none", valid, like=template_df)
        if not any(name.startswith("reason=") for name in quarantined.children()):
            quarantined.store(flagged_df.limit(0))
    return ValidationResult(
        (root / "valid_rentals").read_parquet(template_df.schema),
        (root / "quarantined_rentals").read_parquet(flagged_df.schema),
    )
