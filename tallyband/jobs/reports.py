"""Build and publish the rental and billing reports.

Each report is published to a subfolder of the output folder, named after the report.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, when
from pyspark.sql.types import StringType

from tallyband.functions.missing import get_column_type, nan_to_null
from tallyband.functions.parsing import normalize_id
from tallyband.operators import bind_columns
from tallyband.operators.pivots import ROW_TOTAL
from tallyband.plans.banded import LINE_NO, BandedReport
from tallyband.plans.billing import BILLING_LAYOUT, COUNTED_COLUMNS, billing_report
from tallyband.plans.rentals import RENTAL_COLUMNS, RENTAL_LAYOUT, rental_report
from tallyband.sinks.publishing import Clock, Publisher, utc_now
from tallyband.sinks.tables import replace_table
from tallyband.sinks.workbooks import write_numbered_workbooks
from tallyband.sources.catalog import BILL_FIELDS, RENTAL_FIELDS
from tallyband.sources.deliveries import Field, read_source_files
from tallyband.sources.inputs import (
    Input,
    deduplicate_inputs,
    read_inputs,
    get_supported_suffix,
)
from tallyband.storage import Location

logger = logging.getLogger(__name__)

# Spark's Parquet reader ignores folders whose names start with an underscore.
WORKBOOKS = "_workbooks"

RUN_LOG_SCHEMA = (
    "report string, version string, input_rows bigint, lookup_rows bigint, report_rows bigint, grand_total bigint, "
    "versions bigint"
)


@dataclass(frozen=True)
class Report:
    """A report definition: its build function, layout and source file fields.

    `used` lists the fact columns that the report reads, and `lookup_key` is the join key to the lookup table.
    """

    build: Callable[[DataFrame, DataFrame], DataFrame]
    layout: BandedReport
    file_fields: Sequence[Field]
    used: Sequence[str]
    lookup_key: str

    @property
    def needed(self) -> list[Field]:
        return [field for field in self.file_fields if field.needed]


REPORTS = {
    "rental": Report(
        rental_report, RENTAL_LAYOUT, RENTAL_FIELDS, RENTAL_COLUMNS, "product_code"
    ),
    "billing": Report(
        billing_report, BILLING_LAYOUT, BILL_FIELDS, COUNTED_COLUMNS, "age_range_id"
    ),
}


def get_report(name: str) -> Report:
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]


def _attach_workbooks(report: DataFrame, copy_folder: str) -> None:
    write_numbered_workbooks(
        report, f"{copy_folder}/{WORKBOOKS}", LINE_NO, stem="report"
    )


def create_report_publisher(
    spark: SparkSession,
    name: str,
    output: str,
    *,
    workbooks: bool = False,
    clock: Clock = utc_now,
) -> Publisher:
    """Create the publisher for a report. With `workbooks`, each new copy also includes the report as xlsx."""
    return Publisher(
        spark,
        f"{output}/{name}",
        clock=clock,
        attach=_attach_workbooks if workbooks else None,
    )


def read_report_inputs(
    spark: SparkSession, report: Report, inputs: Sequence[str | Input], folder: str = ""
) -> tuple[DataFrame, DataFrame]:
    """Read a report's fact and lookup tables, raising if the fact table is missing a required column.

    CSV or xlsx facts without declared types are read as strings to skip schema inference. Their integer ids are
    normalized so that they compare by numeric value, as is the join key if it is numeric in the lookup table.
    """
    sources = deduplicate_inputs(inputs)
    if len(sources) < 2:
        raise ValueError(
            "A report needs two different inputs: its facts, then its lookup"
        )
    required_cols = [field.name for field in report.needed]
    join_key = report.lookup_key
    is_untyped = (
        not sources[0].types and get_supported_suffix(sources[0].path) != ".parquet"
    )
    facts = (
        replace(sources[0], types=dict.fromkeys(required_cols, "string"))
        if is_untyped
        else sources[0]
    ).read(spark, folder)
    facts = bind_columns(facts, required_cols)
    lookup = bind_columns(sources[1].read(spark, folder), [join_key])
    if not is_untyped:
        return facts, lookup
    id_cols = {field.name for field in report.needed if field.type == "bigint"} - {
        join_key
    }
    if get_column_type(lookup, join_key) != StringType():
        numeric_key = nan_to_null(lookup, join_key)
        int_key = nan_to_null(lookup, join_key).try_cast("bigint")
        string_key = when(int_key == numeric_key, int_key.cast("string")).otherwise(
            numeric_key.cast("string")
        )
        lookup, id_cols = lookup.withColumn(join_key, string_key), id_cols | {join_key}
    return (
        facts.withColumns({name: normalize_id(col(name)) for name in id_cols}),
        lookup,
    )


def run_report(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str | Input],
    output: str,
    *,
    input_folder: str = "",
    workbooks: bool = False,
    clock: Clock = utc_now,
) -> DataFrame:
    """Build a report from CSV, xlsx or Parquet inputs (fact table first, then lookup table), and publish it.

    Returns the rows of the latest copy, with `line_no` defining the report order.
    """
    report = get_report(name)
    report_df = report.build(*read_report_inputs(spark, report, inputs, input_folder))
    publisher = create_report_publisher(
        spark, name, output, workbooks=workbooks, clock=clock
    )
    publisher.publish(report_df)
    return publisher.read_latest()


def run_report_from_files(
    spark: SparkSession,
    name: str,
    folder: str | DataFrame,
    lookup: str | Input,
    output: str,
    *,
    clock: Clock = utc_now,
) -> DataFrame:
    """Build a report from all accepted files in a drop folder, and publish it as tables and workbooks.

    Rejected files are listed with their reasons in the `rejected_files` table in the report's output folder.
    Returns the rows of the latest copy, with `line_no` defining the report order.
    """
    report, (lookup_df,) = get_report(name), read_inputs(spark, [lookup]).values()
    publisher = create_report_publisher(
        spark, name, output, workbooks=True, clock=clock
    )
    with read_source_files(spark, folder, report.file_fields).select(
        report.used
    ).cached() as source_files:
        replace_table(source_files.rejected(), publisher.output.path, "rejected_files")
        publisher.publish(report.build(source_files.records(), lookup_df))
    return publisher.read_latest()


def latest_changes(spark: SparkSession, name: str, output: str) -> DataFrame:
    """Return the rows that differ between a report's two most recent versions."""
    layout = get_report(name).layout
    publisher = create_report_publisher(spark, name, output)
    versions = publisher.versions()[-2:]
    if len(versions) < 2:
        raise FileNotFoundError(
            f"{publisher.output.path} holds fewer than two complete versions"
        )
    return layout.changes(*map(publisher.read_version, versions))


def _publish_once(
    report: Report, tables: Sequence[DataFrame], publisher: Publisher, run_name: str
) -> dict:
    """Publish the report unless this run has already published it, and return the metrics for the run log."""
    (facts, lookup), tag = tables, f"run {run_name}"
    version = publisher.tagged_version(tag) or publisher.save_version(
        report.build(facts, lookup), tag=tag
    )
    publisher.recover()
    row_count, grand_total = (
        publisher.read_version(version)
        .agg(count("*"), max_by(ROW_TOTAL, LINE_NO))
        .first()
    )
    return {
        "version": version,
        "input_rows": facts.count(),
        "lookup_rows": lookup.count(),
        "report_rows": row_count,
        "grand_total": grand_total,
        "versions": len(publisher.versions()),
    }


def run_reports(
    spark: SparkSession,
    inputs: Mapping[str, Sequence[str | Input]],
    output: str,
    run_name: str,
    *,
    input_folder: str = "",
    workbooks: bool = False,
    clock: Clock = utc_now,
) -> DataFrame:
    """Run the reports named by the keys of `inputs`, in order, and return the persisted run log.

    Rerunning with the same run name skips the reports already logged and completes the rest.
    This is idempotent: no report gets a duplicate version, regardless of where the run was interrupted.
    """
    reports = {name: get_report(name) for name in inputs}
    if not reports:
        raise ValueError("Name at least one report")
    log_dir = (
        Location(spark, output) / "run_log" / f"run_name={quote(run_name, safe='')}"
    )
    for name, report in reports.items():
        log_file = log_dir / f"{name}.json"
        if log_file.exists():
            logger.info(
                "Skipping the %s report, which run %r has finished before",
                name,
                run_name,
            )
            continue
        tables = read_report_inputs(spark, report, inputs[name], input_folder)
        publisher = create_report_publisher(
            spark, name, output, workbooks=workbooks, clock=clock
        )
        log_file.create_text(
            json.dumps(
                {"report": name, **_publish_once(report, tables, publisher, run_name)}
            )
        )
    return (
        spark.read.schema(RUN_LOG_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .json(log_dir.path)
    )
