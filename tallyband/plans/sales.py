"""Both report layouts applied to order data, where the lookup tables are as large as the fact tables.

Facts are pre-aggregated by join key before each join, so a very large order or customer does not cause skew.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyband.functions.bands import Bands
from tallyband.operators import (
    case_ranges,
    drop_missing,
    filter_in,
    filter_rows,
    group_size,
    join,
    pivot_counts,
)
from tallyband.plans.banded import BandedReport
from tallyband.plans.rentals import RENTAL_LAYOUT

MIN_PRICE = 1000
MIN_QUANTITY = 25
MAX_SMALL_PART_SIZE = 25

ORDERS_LAYOUT = BandedReport(
    group="n_name",
    value="o_totalprice",
    bands=Bands(
        ranges=[(1000, 100_000), (100_000, 250_000)],
        labels=["1.low", "2.middle"],
        default="3.high",
    ),
    category="o_orderstatus",
    headings={"F": "F", "O": "O", "P": "P"},
    group_heading="n_name",
    band_heading="price_band",
)

RETURNS_LAYOUT = replace(
    RENTAL_LAYOUT,
    group="n_name",
    category="is_small",
    headings={True: "small_size", False: "large_size"},
    group_heading="n_name",
)


def _join_customer_nation(
    counts_by_customer: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    customer_nations = customer.select(
        col("c_custkey").alias("o_custkey"), col("c_nationkey").alias("n_nationkey")
    )
    nation_names = nation.select("n_nationkey", "n_name")
    return join(
        counts_by_customer.join(customer_nations, "o_custkey"),
        nation_names,
        "n_nationkey",
        match_missing=False,
    )


def orders_report(
    orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Count orders by the customer's nation, price band and status, with totals."""
    layout = ORDERS_LAYOUT
    eligible_orders = filter_in(
        filter_rows(orders, layout.value, ">=", MIN_PRICE),
        layout.category,
        layout.headings,
    )
    banded_orders = case_ranges(
        eligible_orders,
        layout.value,
        layout.bands,
        layout.band_heading,
        keep=["o_custkey", layout.category],
    )
    order_counts = _join_customer_nation(
        group_size(banded_orders, banded_orders.columns, "orders"), customer, nation
    )
    return layout.with_totals(
        pivot_counts(
            order_counts, layout.keys, layout.category, layout.headings, weight="orders"
        )
    )


def returns_report(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    part: DataFrame,
) -> DataFrame:
    """Count customers by nation, banded count of high-quantity returned line items and part size class, with totals."""
    returned_items = filter_rows(
        filter_rows(lineitem, "l_returnflag", "==", "R"),
        "l_quantity",
        ">=",
        MIN_QUANTITY,
    )
    item_keys_df = returned_items.select(
        col("l_orderkey").alias("o_orderkey"), col("l_partkey").alias("p_partkey")
    )
    is_small = col("p_size") <= MAX_SMALL_PART_SIZE
    part_sizes = drop_missing(part, ["p_size"]).select(
        "p_partkey", is_small.alias("is_small")
    )
    counts_by_order = group_size(
        join(item_keys_df, part_sizes, "p_partkey", match_missing=False),
        ["o_orderkey", "is_small"],
        "lines",
    )
    customer_orders = counts_by_order.join(
        orders.select("o_orderkey", "o_custkey"), "o_orderkey"
    )
    counts_by_customer = customer_orders.groupBy("o_custkey", "is_small").agg(
        F.sum("lines").alias("unit_count")
    )
    return RETURNS_LAYOUT.build(
        _join_customer_nation(counts_by_customer, customer, nation)
    )
