"""Banded business reports from CSV, xlsx and Parquet data, on Spark."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyband.functions.names import cols
from tallyband.jobs import backfill, intake, loads, reports
from tallyband.jobs.release import ReleaseLimits, release_billing_report
from tallyband.plans.banded import LINE_NO
from tallyband.queries import get_query_registry
from tallyband.session import build_session
from tallyband.sinks.merging import MAX_ROWS_PER_FILE
from tallyband.sinks.workbooks import MAX_RECORDS, write_workbooks
from tallyband.sources.catalog import SCHEMAS
from tallyband.sources.inputs import Input, get_supported_suffix
from tallyband.streaming.billing import (
    write_distinct_submissions,
    maintain_billing_report,
    maintain_daily_totals,
)
from tallyband.streaming.intake import watch_folder
from tallyband.streaming.rentals import maintain_rental_report, emit_band_alerts
from tallyband.streaming.runner import stream_parquet

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], DataFrame]

MERGED_TABLES = {"ledger": loads.bill_ledger, "site-units": loads.site_units_table}

# Arguments that specify input tables. Commands that take any of them also accept the CSV options.
TABLE_ARGUMENTS = {
    "inputs",
    "--report",
    "rentals",
    "bills",
    "table",
    "lookup",
    "--lookup",
}

# Streaming job name -> (job function, table that defines the stream's schema, whether a lookup is required).
STREAMS = {
    "rental-report": (maintain_rental_report, "rentals", True),
    "band-alerts": (emit_band_alerts, "rentals", True),
    "billing-report": (maintain_billing_report, "bills", True),
    "daily-totals": (maintain_daily_totals, "bills", False),
    "distinct-sendings": (write_distinct_submissions, "bills", False),
}


def _build_input(path: str, args: Namespace) -> Input:
    """Build an `Input` for the path, applying the command-line CSV options to CSV files only."""
    options = dict(args.csv_option) | ({"multiLine": False} if args.split_csv else {})
    return Input(path, options=options if get_supported_suffix(path) == ".csv" else {})


def _tables(spark: SparkSession, args: Namespace, *paths: str) -> list[DataFrame]:
    return [_build_input(path, args).read(spark) for path in paths]


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a report from its fact and lookup tables, and publish it."""
    inputs = [_build_input(path, args) for path in args.inputs]
    return reports.run_report(
        spark, args.report, inputs, args.output, workbooks=args.workbooks
    )


def _report_from_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a report from a drop folder, and publish it with workbooks."""
    return reports.run_report_from_files(
        spark, args.report, args.folder, _build_input(args.lookup, args), args.output
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run several reports under one run name; rerun the command to resume after an interruption."""
    inputs = {
        name: [_build_input(path, args) for path in paths]
        for name, *paths in args.reports
    }
    return reports.run_reports(
        spark, inputs, args.output, args.run_name, workbooks=args.workbooks
    )


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resync a report's latest copy with its newest complete version."""
    publisher = reports.create_report_publisher(spark, args.report, args.output)
    publisher.recover()
    return publisher.read_latest()


def _changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the rows that differ between a report's two most recent versions."""
    return reports.latest_changes(spark, args.report, args.output)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit every file in a drop folder."""
    return intake.audit_folder(
        spark, args.folder, reports.REPORTS[args.report].file_fields, args.output
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a drop folder into a single typed table."""
    return intake.ingest_folder(
        spark, args.folder, reports.REPORTS[args.report].file_fields, args.output
    )


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split rentals into valid and quarantined rows."""
    rentals, segments = _tables(spark, args, args.rentals, args.lookup)
    return intake.validate_rentals(rentals, segments, args.output).quarantined


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one billing report per month, or rewrite a single month."""
    bills, age_ranges = _tables(spark, args, args.bills, args.lookup)
    if args.month:
        return backfill.rewrite_month(bills, age_ranges, args.output, args.month)
    return backfill.backfill_months(bills, age_ranges, args.output)


def _load_rentals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge an incremental load of rentals into the stored unit counts."""
    loads.merge_rental_load(
        *_tables(spark, args, args.rentals, args.lookup), args.load_no, args.output
    )
    return loads.site_units_table(spark, args.output).read()


def _load_bills(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert an incremental load of bills into the stored ledger."""
    loads.upsert_bill_load(*_tables(spark, args, args.bills), args.load_no, args.output)
    return loads.bill_ledger(spark, args.output).read()


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the stored ledger or unit counts into files range-partitioned by key, so reads are a plain scan."""
    table = MERGED_TABLES[args.merged](spark, args.output)
    for path in table.compact(args.rows_per_file):
        logger.info("No longer used, and safe to remove once nobody reads it: %s", path)
    return table.read()


def _release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the billing report only if it passes quality checks against its input and the last published version."""
    inputs = [_build_input(path, args) for path in (args.bills, args.lookup)]
    tables = reports.read_report_inputs(spark, reports.REPORTS["billing"], inputs)
    return release_billing_report(
        *tables, args.output, ReleaseLimits(args.max_bad_percent, args.min_kept_percent)
    )


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export any table as sorted xlsx workbooks, rolling over to a new workbook when one is full."""
    (table,), sort_cols = _tables(spark, args, args.table), [
        key.asc_nulls_last() for key in cols(args.order_by)
    ]
    return write_workbooks(
        table,
        args.output,
        sort_cols,
        group_by=args.group_by,
        records_per_book=args.records_per_book,
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its output as Parquet files are added to a folder."""
    job, table, needs_lookup = STREAMS[args.job]
    if needs_lookup != bool(args.lookup):
        raise SystemExit(
            f"{args.job} {'needs' if needs_lookup else 'takes no'} --lookup"
        )
    lookups = _tables(spark, args, args.lookup) if needs_lookup else []
    return job(
        stream_parquet(spark, args.folder, SCHEMAS[table]),
        *lookups,
        args.output,
        every=args.every,
    )


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append records from new files in a drop folder to a table."""
    fields = reports.REPORTS[args.report].file_fields
    return watch_folder(spark, args.folder, fields, args.output, every=args.every)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a registered query over a data folder, and write its result to a new Parquet table."""
    get_query_registry()[args.query](spark, args.folder).write.parquet(args.output)
    return spark.read.parquet(args.output)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}"
        for name, query in sorted(get_query_registry().items())
    )


def build_parser() -> ArgumentParser:
    argument_specs = {
        "report": {"choices": list(reports.REPORTS)},
        "job": {"choices": list(STREAMS)},
        "query": {
            "choices": sorted(get_query_registry()),
            "metavar": "query",
            "help": "one of the queries listed below",
        },
        "inputs": {
            "nargs": "+",
            "help": "the facts, then the lookup, each as .csv, .xlsx or .parquet",
        },
        "--report": {
            "dest": "reports",
            "nargs": 3,
            "action": "append",
            "required": True,
            "metavar": ("NAME", "FACTS", "LOOKUP"),
        },
        "--workbooks": {
            "action": "store_true",
            "help": "deliver each copy as xlsx too",
        },
        "--split-csv": {
            "action": "store_true",
            "help": "split CSV files without first looking for quoted line breaks",
        },
        "--csv-option": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "VALUE"),
            "help": "one of Spark's CSV options, such as sep or encoding",
        },
        "merged": {"choices": list(MERGED_TABLES)},
        "--rows-per-file": {"type": int, "default": MAX_ROWS_PER_FILE},
        "--max-bad-percent": {"type": int, "default": ReleaseLimits.max_bad_percent},
        "--min-kept-percent": {"type": int, "default": ReleaseLimits.min_kept_percent},
        "--month": {"type": _parse_month, "metavar": "YYYY-MM"},
        "--load-no": {
            "type": int,
            "required": True,
            "help": "a load with a number seen before is skipped",
        },
        "--order-by": {"nargs": "+", "required": True, "metavar": "COLUMN"},
        "--group-by": {
            "nargs": "+",
            "default": [],
            "metavar": "COLUMN",
            "help": "give each group its own workbooks",
        },
        "--records-per-book": {"type": int, "default": MAX_RECORDS},
        "--every": {
            "help": "keep running, with a batch this often, such as '1 minute'"
        },
        "--output": {"required": True, "help": "the output folder"},
        "--show": {
            "type": int,
            "default": 20,
            "metavar": "ROWS",
            "help": "how many result rows to print",
        },
    }
    parser = ArgumentParser(prog="tallyband", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *argument_names: str, epilog: str | None = None
    ) -> None:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, formatter_class=RawDescriptionHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(handler=handler)
        csv_options = (
            ("--split-csv", "--csv-option")
            if TABLE_ARGUMENTS & set(argument_names)
            else ()
        )
        for argument in (*argument_names, *csv_options, "--output", "--show"):
            subparser.add_argument(argument, **argument_specs.get(argument, {}))

    add_command("report", _report, "report", "inputs", "--workbooks")
    add_command("report-from-files", _report_from_files, "report", "folder", "lookup")
    add_command("run", _run, "run_name", "--report", "--workbooks")
    add_command(
        "release",
        _release,
        "bills",
        "lookup",
        "--max-bad-percent",
        "--min-kept-percent",
    )
    add_command("recover", _recover, "report")
    add_command("changes", _changes, "report")
    add_command("audit", _audit, "report", "folder")
    add_command("ingest", _ingest, "report", "folder")
    add_command("validate", _validate, "rentals", "lookup")
    add_command("backfill", _backfill, "bills", "lookup", "--month")
    add_command("load-rentals", _load_rentals, "rentals", "lookup", "--load-no")
    add_command("load-bills", _load_bills, "bills", "--load-no")
    add_command("compact", _compact, "merged", "--rows-per-file")
    add_command(
        "export", _export, "table", "--order-by", "--group-by", "--records-per-book"
    )
    add_command("stream", _stream, "job", "folder", "--lookup", "--every")
    add_command("watch", _watch, "report", "folder", "--every")
    add_command("query", _query, "query", "folder", epilog=_format_query_list())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyband").setLevel(logging.INFO)
    result = args.handler(build_session(), args)
    if args.show:
        (result.orderBy(LINE_NO) if result.columns[0] == LINE_NO else result).show(
            args.show, truncate=40
        )
