"""Incremental loads that update stored tables without rebuilding them from the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyband.operators import conform, latest_per_key
from tallyband.plans.billing import BILL_VERSION_ORDER, with_amount
from tallyband.plans.rentals import SITE_KEYS, UNIT_BANDS, get_eligible_rentals
from tallyband.sinks.merging import MergedTable
from tallyband.sinks.tables import replace_partition

SITE_UNITS_SCHEMA = "market_place string, customer_site_id bigint, segment string, unit_count bigint, category string, last_load int"
LEDGER_SCHEMA = (
    "bill_id bigint, row_no bigint, patient_id bigint, province string, amount double, received_at timestamp_ntz, "
    "times_sent bigint"
)

_SITE_TYPES = {"market_place": "string", "customer_site_id": "bigint"}
_BILL_VERSION_TYPES = {
    "bill_id": "bigint",
    "row_no": "bigint",
    "patient_id": "bigint",
    "province": "string",
    "bill_amount": "string",
    "received_at": "timestamp_ntz",
}


def _sum_unit_counts(rows: DataFrame) -> DataFrame:
    units = F.sum("unit_count")
    return rows.groupBy(*SITE_KEYS).agg(
        units.alias("unit_count"),
        UNIT_BANDS.label(units).alias("category"),
        F.max("last_load").alias("last_load"),
    )


def site_units_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of per-site unit counts and bands for the rental report, with the last load to update each."""
    return MergedTable(
        spark, f"{output}/site_units", SITE_UNITS_SCHEMA, SITE_KEYS, _sum_unit_counts
    )


def merge_rental_load(
    rentals: DataFrame, segments: DataFrame, load_no: int, output: str
) -> bool:
    """Merge a batch of rentals into the stored unit counts. Replaying a load is a no-op and returns False."""
    units = get_eligible_rentals(conform(rentals, _SITE_TYPES), segments)
    units = units.withColumns({"unit_count": lit(1), "last_load": lit(load_no)})
    return site_units_table(rentals.sparkSession, output).merge(str(load_no), units)


def _keep_latest_bill_version(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["bill_id"], BILL_VERSION_ORDER, sums=["times_sent"])


def bill_ledger(spark: SparkSession, output: str) -> MergedTable:
    """Return the table of each bill's latest version and submission count. It is independent of load order."""
    return MergedTable(
        spark, f"{output}/ledger", LEDGER_SCHEMA, ["bill_id"], _keep_latest_bill_version
    )


def upsert_bill_load(bills: DataFrame, load_no: int, output: str) -> bool:
    """Upsert a batch of bills into the ledger. Replaying a load is a no-op and returns False.

    Rows with a null `bill_id` are written to this load's partition of the `bills_without_id` table. An unparsable id
    or timestamp fails the load, since it could cause the wrong version to be selected as the latest.
    """
    ledger = bill_ledger(bills.sparkSession, output)
    if str(load_no) in ledger.applied_loads():
        return False
    bills = conform(bills, _BILL_VERSION_TYPES)
    has_id = col("bill_id").isNotNull()
    replace_partition(
        bills.filter(~has_id), output, "bills_without_id", "load_no", load_no
    )
    submissions = with_amount(bills.filter(has_id)).select(
        "bill_id",
        "row_no",
        "patient_id",
        "province",
        "amount",
        "received_at",
        lit(1).alias("times_sent"),
    )
    return ledger.merge(str(load_no), submissions)
