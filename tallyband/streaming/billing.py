"""Streaming billing reports.

When `every` is set to a trigger interval such as '1 minute', a job runs until stopped. Otherwise it processes
all available input and returns its persisted output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, current_timestamp, lit, when

from tallyband.operators import drop_missing
from tallyband.plans.banded import LINE_NO
from tallyband.plans.billing import BILLING_LAYOUT, get_eligible_bills, with_amount
from tallyband.sinks.publishing import Publisher
from tallyband.streaming.runner import (
    await_all,
    empty_like,
    read_appended,
    start_append_query,
    start_foreach_batch_query,
    start_update_query,
)

SUBMISSION_KEYS = ("bill_id", "billed_at", "bill_amount")


def maintain_billing_report(
    bills: DataFrame, age_ranges: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Publish a new report version and update the latest copy after each batch. State is one row per report line."""
    publisher = Publisher(bills.sparkSession, output)
    cells_df = BILLING_LAYOUT.cells(get_eligible_bills(bills, age_ranges))

    def publish_report(all_cells_df: DataFrame, batch_no: int) -> None:
        publisher.publish(
            BILLING_LAYOUT.with_totals(all_cells_df), tag=f"batch {batch_no}"
        )

    await_all(
        start_foreach_batch_query(
            cells_df, "complete", publish_report, output, "billing_report", every
        )
    )
    if publisher.newest_version() is None:
        publisher.publish(BILLING_LAYOUT.with_totals(empty_like(cells_df)))
    return publisher.read_latest().orderBy(LINE_NO)


def maintain_daily_totals(
    bills: DataFrame,
    output: str,
    *,
    late_after: timedelta = timedelta(days=7),
    every: str | None = None,
) -> DataFrame:
    """Update the latest totals per billing day and province, and append late bills to the `late_bills` table.

    Lateness is based on each bill's `billed_at` and `received_at`. A watermark would make it depend on arrival order.
    """
    valid_df = drop_missing(bills, ["billed_at", "received_at", "province"])
    is_late = col("received_at") > col("billed_at") + lit(late_after)
    totals_df = (
        with_amount(valid_df, finite_only=True)
        .groupBy(col("billed_at").cast("date").alias("billing_day"), "province")
        .agg(
            count_if(~is_late).alias("on_time_rows"),
            coalesce(F.sum(when(~is_late, col("amount"))), lit(0.0)).alias(
                "on_time_amount"
            ),
            count_if(is_late).alias("late_rows"),
        )
    )
    publisher = Publisher(bills.sparkSession, output)
    await_all(
        start_foreach_batch_query(
            totals_df,
            "complete",
            lambda df, _: publisher.save_latest(df),
            output,
            "daily_totals",
            every,
        ),
        start_append_query(valid_df.filter(is_late), output, "late_bills", every),
    )
    return publisher.read_latest() if publisher.has_latest() else empty_like(totals_df)


def deduplicate_submissions(bills: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each distinct submission in the first batch that contains it.

    `dropDuplicates` would shuffle every duplicate of a submission to one task, whereas partial aggregation merges
    them before the shuffle. A submission's min and max batch timestamps are equal only in its first batch.
    """
    timestamped_df = drop_missing(bills, ["bill_id"]).select(
        *SUBMISSION_KEYS, current_timestamp().alias("batch_time")
    )
    flagged_df = timestamped_df.groupBy(*SUBMISSION_KEYS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_df.filter("is_new").select(*SUBMISSION_KEYS)


def write_distinct_submissions(
    bills: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Append deduplicated submissions to the `sendings` table. A corrected amount counts as a new submission.

    Rows with a null `bill_id` are written to the `bills_without_id` table.
    """
    submissions_df = deduplicate_submissions(bills)
    await_all(
        start_update_query(submissions_df, output, "sendings", every),
        start_append_query(
            bills.filter(col("bill_id").isNull()), output, "bills_without_id", every
        ),
    )
    return read_appended(submissions_df, output, "sendings")
