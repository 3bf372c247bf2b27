"""Data quality gate that checks the billing report against its input and the last published version."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, desc, isnull

from tallyband.jobs.reports import create_report_publisher
from tallyband.operators import bind_columns
from tallyband.operators.pivots import ROW_TOTAL
from tallyband.plans.banded import LINE_NO
from tallyband.plans.billing import COUNTED_COLUMNS, billing_report, with_amount
from tallyband.sinks.publishing import Publisher

logger = logging.getLogger(__name__)

PUBLISHED = "published"

LOG_SCHEMA = (
    "run_no int, input_rows bigint, bad_amounts bigint, grand_total bigint, status string, versions bigint, "
    "latest_total bigint"
)


@dataclass(frozen=True)
class ReleaseLimits:
    """Thresholds for the share of unparsable amounts and for the grand total relative to the last published one."""

    max_bad_percent: int = 10
    min_kept_percent: int = 90

    def status(
        self,
        input_rows: int,
        bad_amounts: int,
        grand_total: int,
        latest_total: int | None,
    ) -> str:
        if grand_total == 0:
            return "empty"
        if 100 * bad_amounts > self.max_bad_percent * input_rows:
            return "unparsable"
        return (
            "shrunk"
            if 100 * grand_total < self.min_kept_percent * (latest_total or 0)
            else PUBLISHED
        )


def _grand_total(report: DataFrame) -> int:
    return report.orderBy(desc(LINE_NO)).first()[ROW_TOTAL]


def _latest_total(publisher: Publisher) -> int | None:
    return _grand_total(publisher.read_latest()) if publisher.has_latest() else None


def release_billing_report(
    bills: DataFrame,
    age_ranges: DataFrame,
    output: str,
    limits: ReleaseLimits = ReleaseLimits(),
) -> DataFrame:
    """Build a draft billing report, and publish it unless its status is 'empty', 'unparsable' or 'shrunk'.

    A rejected draft is never visible to readers. Each run appends its metrics and status to `release_log` in the
    report's output folder. Returns the full log.
    """
    spark = bills.sparkSession
    bills = bind_columns(bills, COUNTED_COLUMNS)
    publisher = create_report_publisher(spark, "billing", output)
    publisher.recover()
    draft_df = billing_report(bills, age_ranges)
    latest_total = _latest_total(publisher)
    input_rows, bad_amounts = (
        with_amount(bills).agg(count("*"), count_if(isnull("amount"))).first()
    )
    metrics = {
        "input_rows": input_rows,
        "bad_amounts": bad_amounts,
        "grand_total": _grand_total(draft_df),
    }
    status = limits.status(**metrics, latest_total=latest_total)
    if status == PUBLISHED:
        publisher.publish(draft_df)
        latest_total = _latest_total(publisher)
    else:
        logger.warning("Holding back the billing report as %s: %s", status, metrics)

    log_dir = publisher.output / "release_log"
    run_no = 1 + sum(name.endswith(".json") for name in log_dir.children())
    outcome = {
        "status": status,
        "versions": len(publisher.versions()),
        "latest_total": latest_total,
    }
    (log_dir / f"{run_no:06d}.json").create_text(
        json.dumps({"run_no": run_no, **metrics, **outcome})
    )
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .json(log_dir.path)
    )
