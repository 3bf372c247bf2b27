"""Billing report audits: row count reconciliation, band gap detection and sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    sha2,
    when,
)

from tallyband.operators import (
    bind_columns,
    drop_missing,
    group_size,
    join,
    top_per_group,
)
from tallyband.plans.billing import (
    AGE_GROUPS,
    AGE_RANGE_COLUMNS,
    AMOUNT_BANDS,
    BILL_COLUMNS,
    BILLING_LAYOUT,
    MIN_AMOUNT,
    get_eligible_bills,
    with_amount,
)

# The lower bound implied by the top band's label.
TOP_BAND_START = 10_000


def reconciliation(bills: DataFrame, age_ranges: DataFrame) -> DataFrame:
    """Count the bills dropped by each rule per province, in the order the report applies the rules.

    `rows_in` is the sum of the drop counts and `counted`. `report_total` is the province's subtotal in the report,
    which exceeds `counted` by the number of extra rows caused by duplicate lookup keys.
    """
    grouped_ages = bind_columns(age_ranges, AGE_RANGE_COLUMNS).groupBy("age_range_id")
    match_counts = grouped_ages.agg(
        count_if(col("age_range_label").isin(*AGE_GROUPS)).alias("matches")
    )
    drop_conditions = {
        "bad_amount": col("amount").isNull(),
        "unknown_age": col("matches").isNull(),
        "below_threshold": col("amount") < MIN_AMOUNT,
        "no_province": col("province").isNull(),
        "other_label": col("matches") == 0,
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in drop_conditions.items()),
        lit("counted"),
    )
    parsed_bills = with_amount(bind_columns(bills, BILL_COLUMNS).select(*BILL_COLUMNS))
    return (
        join(parsed_bills, match_counts, "age_range_id", "left")
        .withColumn("fate", outcome)
        .groupBy("province")
        .agg(
            count("*").alias("rows_in"),
            *(
                count_if(col("fate") == name).alias(name)
                for name in [*drop_conditions, "counted"]
            ),
            F.sum(when(col("fate") == "counted", col("matches")).otherwise(0)).alias(
                "report_total"
            ),
        )
    )


def band_gaps(bills: DataFrame, age_ranges: DataFrame) -> DataFrame:
    """Count the bills per province that default to the top band because they fall between two ranges."""
    (_, low_end), (middle_start, middle_end) = AMOUNT_BANDS.ranges
    amount = col("amount")
    top_band_bills = get_eligible_bills(bills, age_ranges).filter(
        AMOUNT_BANDS.label(amount) == AMOUNT_BANDS.default
    )
    gap_counts = top_band_bills.groupBy("province").agg(
        count("*").alias("top_band"),
        count_if((amount > low_end) & (amount < middle_start)).alias("lower_gap"),
        count_if((amount > middle_end) & (amount < TOP_BAND_START)).alias("upper_gap"),
    )
    return gap_counts.withColumn(
        "gap_share", (col("lower_gap") + col("upper_gap")) / col("top_band")
    )


def audit_sample(
    bills: DataFrame, per_stratum: int = 20, seed: str = "audit:"
) -> DataFrame:
    """Return a sample of bills stratified by province and amount band, with the size of each stratum.

    Bills are selected in order of the SHA-256 hash of the seed and `row_no`, so an auditor can reproduce the sample.
    """
    stratum_keys = ["province", BILLING_LAYOUT.band_heading]
    filtered_bills = with_amount(drop_missing(bills, ["province"])).filter(
        col("amount") >= MIN_AMOUNT
    )
    candidates = filtered_bills.select(
        "row_no",
        "province",
        AMOUNT_BANDS.label(col("amount")).alias(stratum_keys[1]),
        "amount",
    )
    sort_hash = sha2(concat(lit(seed), col("row_no").cast("string")), 256)
    sample_df = top_per_group(
        candidates, stratum_keys, [sort_hash], per_stratum, "draw_no"
    )
    sample_with_sizes = sample_df.join(
        group_size(candidates, stratum_keys, "stratum_rows"), stratum_keys
    )
    return sample_with_sizes.select(
        "row_no", *stratum_keys, "draw_no", "amount", "stratum_rows"
    )
