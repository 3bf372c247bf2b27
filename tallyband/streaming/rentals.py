"""Streaming jobs that track site transitions between unit bands as rentals arrive.

When `every` is set to a trigger interval such as '1 minute', a job runs until stopped. Otherwise it processes
all available input and returns its persisted output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyband.operators import pivot_counts
from tallyband.operators.balance import shuffle_partitions
from tallyband.plans.banded import LINE_NO
from tallyband.plans.rentals import (
    RENTAL_LAYOUT,
    SITE_KEYS,
    UNIT_BANDS,
    get_eligible_rentals,
    site_units,
)
from tallyband.sinks.publishing import Publisher
from tallyband.sinks.tables import replace_partition
from tallyband.streaming.runner import (
    await_all,
    empty_like,
    read_appended,
    start_foreach_batch_query,
    start_update_query,
)


def detect_band_transitions(
    rentals: DataFrame, segments: DataFrame, *, first_band: bool = True
) -> DataFrame:
    """Return an update-mode stream with one row for each site transition from `old_band` to `new_band`.

    Both stateful steps use built-in Spark operators. The running count is partially aggregated, so a skewed site
    shuffles only one row per input partition. Each updated count is exploded into all bands reached, then deduplicated.
    """
    lower_bounds = [low for low, _ in UNIT_BANDS.ranges] + [
        UNIT_BANDS.ranges[-1][1] + 1
    ]
    labels = [*UNIT_BANDS.labels, UNIT_BANDS.default]
    transitions = [
        struct(
            lit(start).alias("start"),
            lit(old).cast("string").alias("old_band"),
            lit(new).alias("new_band"),
        )
        for start, old, new in zip(lower_bounds, [None, *labels], labels)
        if old or first_band
    ]
    counts_df = site_units(get_eligible_rentals(rentals, segments))
    transitions_df = counts_df.select("*", inline(array(*transitions))).filter(
        col("unit_count") >= col("start")
    )
    dedup_keys = [*SITE_KEYS, "new_band"]
    # A task can open only one RocksDB store, so a shuffle keeps the two stateful operators in separate stages.
    shuffled_df = transitions_df.select(*dedup_keys, "old_band").repartition(
        shuffle_partitions(rentals.sparkSession), *dedup_keys
    )
    return shuffled_df.dropDuplicates(dedup_keys)


def emit_band_alerts(
    rentals: DataFrame, segments: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Append a row to the `band_alerts` table whenever a site's running unit count reaches a higher band."""
    alerts_df = detect_band_transitions(rentals, segments, first_band=False).drop(
        "old_band"
    )
    await_all(start_update_query(alerts_df, output, "band_alerts", every))
    return read_appended(alerts_df, output, "band_alerts")


def _compute_site_deltas(transitions_df: DataFrame) -> DataFrame:
    """Convert each transition to site count deltas: +1 for the new band and -1 for the old band, if any."""
    group_col, band_col = RENTAL_LAYOUT.keys
    deltas = array(
        struct(col("new_band").alias(band_col), lit(1).cast("bigint").alias("sites")),
        struct(col("old_band").alias(band_col), lit(-1).cast("bigint").alias("sites")),
    )
    return transitions_df.select(
        col("market_place").alias(group_col), "segment", inline(deltas)
    ).dropna(subset=[band_col])


def _report(counts_df: DataFrame) -> DataFrame:
    layout = RENTAL_LAYOUT
    return layout.with_totals(
        pivot_counts(
            counts_df, layout.keys, layout.category, layout.headings, weight="sites"
        )
    )


def maintain_rental_report(
    rentals: DataFrame, segments: DataFrame, output: str, *, every: str | None = None
) -> DataFrame:
    """Incrementally update the latest copy of the rental report.

    Each batch applies its site deltas to the counts persisted by the previous batch, so its cost scales with the
    batch size rather than the total number of sites.
    """
    transitions_df = detect_band_transitions(rentals, segments)
    publisher = Publisher(rentals.sparkSession, output)

    def update_report(batch_df: DataFrame, batch_no: int) -> None:
        deltas_df = _compute_site_deltas(batch_df)
        if batch_no:
            previous_path = f"{output}/site_counts/batch_no={batch_no - 1}"
            deltas_df = deltas_df.unionByName(
                batch_df.sparkSession.read.schema(deltas_df.schema).parquet(
                    previous_path
                )
            )
        counts_df = deltas_df.groupBy(*RENTAL_LAYOUT.keys, "segment").agg(
            F.sum("sites").alias("sites")
        )
        stored_df = replace_partition(
            counts_df.filter(col("sites") > 0),
            output,
            "site_counts",
            "batch_no",
            batch_no,
        )
        publisher.save_latest(_report(stored_df))

    await_all(
        start_foreach_batch_query(
            transitions_df, "update", update_report, output, "rental_report", every
        )
    )
    if not publisher.has_latest():
        publisher.save_latest(_report(_compute_site_deltas(empty_like(transitions_df))))
    return publisher.read_latest().orderBy(LINE_NO)
