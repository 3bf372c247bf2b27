"""The billing report, which counts bills by province, amount band and age group, and its variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    grouping_id,
    when,
)

from tallyband.functions.bands import Bands
from tallyband.functions.dates import month_start
from tallyband.operators import (
    bind_columns,
    count_by_rules,
    drop_missing,
    filter_in,
    join,
    label_totals,
    latest_per_key,
    sum_levels,
    to_numeric,
)
from tallyband.operators.pivots import ROW_TOTAL
from tallyband.operators.rollups import LEVEL, append_null_row
from tallyband.plans.banded import BandedReport

BILL_COLUMNS = ("patient_id", "province", "hospital", "age_range_id", "bill_amount")
COUNTED_COLUMNS = ("province", "age_range_id", "bill_amount")
AGE_RANGE_COLUMNS = ("age_range_id", "age_range_label")

# Sort order for the versions of a bill; the last one is current.
BILL_VERSION_ORDER = ("received_at", "row_no")

# Business rules: the minimum eligible amount, the amount bands and the reported age groups.
# Each label is a sort prefix followed by a range. Amounts between two ranges, such as 5000.50, get the default.
MIN_AMOUNT = 1000
AMOUNT_BANDS = Bands(
    ranges=[(1000, 5000), (5001, 9999)],
    labels=["1.0-5k", "2.5k-10k"],
    default="3.10k +",
)
AGE_GROUPS = ("Adult", "Child", "Elderly")

BILLING_LAYOUT = BandedReport(
    group="province",
    value="amount",
    bands=AMOUNT_BANDS,
    category="age_range_label",
    headings={label: label for label in AGE_GROUPS},
    group_heading="Province",
    band_heading="Bill_Amt_Cat",
)


def with_amount(bills: DataFrame, *, finite_only: bool = False) -> DataFrame:
    """Parse `bill_amount` into a numeric `amount` column. Set `finite_only` when computing sums or means."""
    return to_numeric(
        bills, "bill_amount", "amount", finite_only=finite_only, nan_as_null=True
    )


def get_eligible_bills(
    bills: DataFrame,
    age_ranges: DataFrame,
    *,
    min_amount: float = MIN_AMOUNT,
    layout: BandedReport = BILLING_LAYOUT
) -> DataFrame:
    """Return eligible bills with `amount` and `age_range_label`. A bill appears once per matching lookup row."""
    valid_bills = drop_missing(bind_columns(bills, COUNTED_COLUMNS), ["province"])
    filtered_bills = with_amount(valid_bills.drop("age_range_label")).filter(
        col("amount") >= min_amount
    )
    age_lookup = bind_columns(age_ranges, AGE_RANGE_COLUMNS).select(*AGE_RANGE_COLUMNS)
    return join(
        filtered_bills,
        filter_in(age_lookup, "age_range_label", layout.headings),
        "age_range_id",
    )


def billing_report(
    bills: DataFrame,
    age_ranges: DataFrame,
    *,
    min_amount: float = MIN_AMOUNT,
    layout: BandedReport = BILLING_LAYOUT
) -> DataFrame:
    """Count bills per province, amount band and age group. Resubmitted bills are not deduplicated."""
    return layout.build(
        get_eligible_bills(bills, age_ranges, min_amount=min_amount, layout=layout)
    )


def corrected_report(bills: DataFrame, age_ranges: DataFrame) -> DataFrame:
    """Build the billing report from each bill's latest version. Rows with a null `bill_id` count as separate bills."""
    fallback_key = when(col("bill_id").isNull(), col("row_no")).alias("own_row")
    bill_versions = bills.select(
        "bill_id", fallback_key, *BILL_VERSION_ORDER, *COUNTED_COLUMNS
    )
    latest_bills = latest_per_key(
        bill_versions, ["bill_id", "own_row"], BILL_VERSION_ORDER
    )
    return BILLING_LAYOUT.build(get_eligible_bills(latest_bills, age_ranges))


def reportable_bills(bills: DataFrame) -> DataFrame:
    """Return `bill_id` and `amount` for bills whose latest version has a finite amount of at least `MIN_AMOUNT`."""
    bill_versions = drop_missing(bills, ["bill_id"]).select(
        "bill_id", *BILL_VERSION_ORDER, "bill_amount"
    )
    latest_bills = with_amount(
        latest_per_key(bill_versions, ["bill_id"], BILL_VERSION_ORDER), finite_only=True
    )
    return latest_bills.filter(col("amount") >= MIN_AMOUNT).select("bill_id", "amount")


def patient_report(bills: DataFrame, age_ranges: DataFrame) -> DataFrame:
    """Build the billing report with distinct patient counts. Totals count each patient once and are not additive.

    The first shuffle deduplicates to one row per report line and patient. Its key includes the patient, so a
    large province causes no skew. The second shuffle only counts those rows.
    """
    layout = BILLING_LAYOUT
    province_col, band_col = layout.keys
    banded_bills = layout.banded(
        drop_missing(get_eligible_bills(bills, age_ranges), ["patient_id"])
    )
    grouping_sets = [
        [province_col, band_col, "patient_id"],
        [province_col, "patient_id"],
        ["patient_id"],
    ]
    patients = banded_bills.groupingSets(
        grouping_sets, province_col, band_col, "patient_id"
    ).agg(
        bit_count(grouping_id()).alias(LEVEL),
        *(
            bool_or(col(layout.category) == label).alias(name)
            for label, name in layout.headings.items()
        ),
    )
    grouped = append_null_row(patients, **{LEVEL: len(layout.keys)}).groupBy(
        LEVEL, province_col, band_col
    )
    count_exprs = (count_if(name).alias(name) for name in layout.headings.values())
    return layout.laid_out(
        grouped.agg(*count_exprs, count("patient_id").alias(ROW_TOTAL))
    )


def monthly_reports(bills: DataFrame, age_ranges: DataFrame) -> DataFrame:
    """Build one billing report per `billing_month` in a single scan, each with its own totals and line numbers."""
    dated_bills = drop_missing(bills, ["billed_at"]).withColumn(
        "billing_month", month_start(col("billed_at"))
    )
    return BILLING_LAYOUT.build(
        get_eligible_bills(dated_bills, age_ranges), within=["billing_month"]
    )


def scheme_reports(bills: DataFrame, rules: DataFrame) -> DataFrame:
    """Count all bills by province and band for each scheme in `rules`, with totals marked by `total_level`."""
    keys = ["province", "band_label"]
    counts = count_by_rules(
        with_amount(drop_missing(bills, ["province"])),
        ["province"],
        "amount",
        rules,
        "bill_rows",
    )
    return label_totals(
        sum_levels(counts, keys, within=["scheme"], sections=rules.select("scheme")),
        keys,
    )
