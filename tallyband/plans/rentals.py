"""The rental report, which counts customer sites by marketplace, unit band and product segment, and its variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tallyband.functions.bands import Bands
from tallyband.functions.dates import is_before
from tallyband.operators import (
    bind_columns,
    drop_missing,
    filter_in,
    group_size,
    join,
    join_balanced,
    resolve_heads,
    to_numeric,
    top_per_group,
)
from tallyband.plans.banded import BandedReport
from tallyband.storage import stage_table

PAYMENT_TEXT = "equipment_rental_payment_month"
RENTAL_COLUMNS = ("market_place", "customer_site_id", "product_code", PAYMENT_TEXT)
SEGMENT_COLUMNS = ("product_code", "segment")
SITE_KEYS = ("market_place", "customer_site_id", "segment")

# Business rules: the minimum eligible monthly payment, the unit bands and the reported segments.
MIN_PAYMENT = 25
UNIT_BANDS = Bands(ranges=[(1, 2), (3, 5)], labels=["1-2", "3-5"], default="6 or more")
SEGMENTS = {"Seg 1-3": "Seg_1_3", "Seg 4-6": "Seg_4_6"}

RENTAL_LAYOUT = BandedReport(
    group="market_place",
    value="unit_count",
    bands=UNIT_BANDS,
    category="segment",
    headings=SEGMENTS,
    group_heading="MARKET_PLACE",
    band_heading="Category",
)


def with_payment(rentals: DataFrame, *, finite_only: bool = False) -> DataFrame:
    """Parse the monthly payment into a numeric `payment` column. Set `finite_only` when computing sums or means."""
    return to_numeric(
        rentals, PAYMENT_TEXT, "payment", finite_only=finite_only, nan_as_null=True
    )


def get_eligible_rentals(
    rentals: DataFrame,
    segments: DataFrame,
    *,
    min_payment: float = MIN_PAYMENT,
    layout: BandedReport = RENTAL_LAYOUT,
    finite_only: bool = False,
) -> DataFrame:
    """Return eligible rentals with `payment` and `segment`. A rental appears once per matching lookup row."""
    valid_rentals = drop_missing(
        bind_columns(rentals, RENTAL_COLUMNS), ["market_place", "customer_site_id"]
    )
    filtered_rentals = with_payment(
        valid_rentals.drop("segment"), finite_only=finite_only
    ).filter(col("payment") >= min_payment)
    segment_lookup = filter_in(
        bind_columns(segments, SEGMENT_COLUMNS).select(*SEGMENT_COLUMNS),
        "segment",
        layout.headings,
    )
    return join(filtered_rentals, segment_lookup, "product_code")


def site_units(eligible_rentals: DataFrame) -> DataFrame:
    """Return the `unit_count` per marketplace, site and segment."""
    return group_size(eligible_rentals, SITE_KEYS, "unit_count")


def rental_report(
    rentals: DataFrame,
    segments: DataFrame,
    *,
    min_payment: float = MIN_PAYMENT,
    layout: BandedReport = RENTAL_LAYOUT,
) -> DataFrame:
    """Count sites per marketplace, unit band and segment. A site renting in both segments is counted in each."""
    return layout.build(
        site_units(
            get_eligible_rentals(
                rentals, segments, min_payment=min_payment, layout=layout
            )
        )
    )


def revenue_report(rentals: DataFrame, segments: DataFrame) -> DataFrame:
    """Build the rental report with summed monthly payments instead of site counts."""
    eligible_rentals = get_eligible_rentals(rentals, segments, finite_only=True)
    site_totals = eligible_rentals.groupBy(*SITE_KEYS).agg(
        F.count("*").alias("unit_count"), F.sum("payment").alias("revenue")
    )
    return RENTAL_LAYOUT.build(site_totals, weight="revenue")


def threshold_scenarios(
    rentals: DataFrame, segments: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """Return the report's detail rows for each payment `threshold`.

    Each site's units are counted for all thresholds in one scan and one shuffle; only the counts are exploded.
    """
    thresholds = sorted(set(thresholds))
    count_exprs = (
        struct(
            lit(threshold).alias("threshold"),
            count_if(col("payment") >= threshold).alias("unit_count"),
        )
        for threshold in thresholds
    )
    eligible_rentals = get_eligible_rentals(
        rentals, segments, min_payment=thresholds[0]
    )
    unit_counts = eligible_rentals.groupBy(*SITE_KEYS).agg(
        array(*count_exprs).alias("counts")
    )
    scenarios = unit_counts.select("market_place", "segment", inline("counts")).filter(
        col("unit_count") > 0
    )
    return RENTAL_LAYOUT.cells(scenarios, within=["threshold"])


def band_migration(rentals: DataFrame, segments: DataFrame, since: str) -> DataFrame:
    """Count sites by unit band transition since the given ISO date, including sites whose band is unchanged."""

    def get_band_label(count_col: str) -> Column:
        return when(col(count_col) == 0, "none").otherwise(
            UNIT_BANDS.label(col(count_col))
        )

    unit_counts = (
        get_eligible_rentals(rentals, segments)
        .groupBy(*SITE_KEYS)
        .agg(
            count_if(is_before(col("start_date"), since)).alias("old_units"),
            F.count("*").alias("new_units"),
        )
    )
    banded_sites = unit_counts.withColumns(
        {
            "old_band": get_band_label("old_units"),
            "new_band": get_band_label("new_units"),
        }
    )
    transitions = banded_sites.groupBy(
        "market_place", "segment", "old_band", "new_band"
    )
    return transitions.agg(
        F.count("*").alias("sites"),
        F.sum(col("new_units") - col("old_units")).alias("units_added"),
    )


def largest_sites(
    rentals: DataFrame, segments: DataFrame, sites: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top sites by unit count per marketplace and segment, with their names and shares of the group total.

    The top sites are selected first, so the `sites` table is scanned for their names but not shuffled.
    """
    group_keys = ["market_place", "segment"]
    unit_counts = site_units(get_eligible_rentals(rentals, segments))
    top_sites = top_per_group(
        unit_counts,
        group_keys,
        [desc("unit_count"), asc("customer_site_id")],
        count,
        "site_rank",
    )
    group_totals = unit_counts.groupBy(*group_keys).agg(
        F.sum("unit_count").alias("group_units")
    )
    top_sites_with_totals = stage_table(top_sites.join(group_totals, group_keys))
    enriched_sites = join(
        sites.select("customer_site_id", "site_name"),
        top_sites_with_totals,
        "customer_site_id",
        "right",
    )
    unit_share = (col("unit_count") / col("group_units")).alias("unit_share")
    return enriched_sites.select(
        *group_keys,
        "site_rank",
        "customer_site_id",
        "site_name",
        "unit_count",
        unit_share,
    )


def find_root_sites(sites: DataFrame) -> DataFrame:
    """Return each site's ownership hierarchy root (`head_site_id`), its `depth` and a cycle flag (`looped`)."""
    roots = resolve_heads(sites, "customer_site_id", "parent_site_id")
    return roots.select(
        "customer_site_id",
        col("head").alias("head_site_id"),
        col("depth").cast("int"),
        "looped",
    )


def customer_group_cells(
    rentals: DataFrame, segments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the report's detail rows at customer level, summing the units of all sites that share a root site.

    Units are pre-aggregated per site before joining to the roots, so a very large site does not skew the join.
    """
    child_sites = (
        find_root_sites(sites)
        .filter(col("depth") > 0)
        .select("customer_site_id", "head_site_id")
    )
    unit_counts = join_balanced(
        site_units(get_eligible_rentals(rentals, segments)),
        child_sites,
        "customer_site_id",
        "left",
    )
    customer_groups = unit_counts.groupBy(
        "market_place",
        "segment",
        coalesce("head_site_id", "customer_site_id").alias("head"),
    )
    return RENTAL_LAYOUT.cells(
        customer_groups.agg(F.sum("unit_count").alias("unit_count"))
    )


def with_drop_reason(
    rentals: DataFrame, segments: DataFrame, *, min_payment: float = MIN_PAYMENT
) -> DataFrame:
    """Add each rental's first exclusion `reason`, or null if it is eligible. No rows are dropped or duplicated."""
    rentals = bind_columns(rentals, RENTAL_COLUMNS)
    is_reported = count_if(col("segment").isin(*SEGMENTS)) > 0
    products = (
        bind_columns(segments, SEGMENT_COLUMNS)
        .groupBy("product_code")
        .agg(is_reported.alias("_reported"))
    )
    reason = (
        when(col("_payment").isNull(), "bad_amount")
        .when(col("_reported").isNull(), "unknown_product")
        .when(col("_payment") < min_payment, "below_threshold")
        .when(
            col("market_place").isNull() | col("customer_site_id").isNull(),
            "missing_key",
        )
        .when(~col("_reported"), "other_segment")
    )
    joined_df = join(
        to_numeric(rentals, PAYMENT_TEXT, "_payment", nan_as_null=True),
        products,
        "product_code",
        "left",
    )
    return joined_df.withColumn("reason", reason).drop("_payment", "_reported")
