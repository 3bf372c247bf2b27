"""Compare each registered query with its reference SQL on sample, edge-case and empty tables."""

import math
import random
import re
import sys
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyband.queries import grouped, get_query_registry
from tallyband.sources.catalog import SCHEMAS
from tests.building import make_arrow_table, write_parquet
from tests.compare import assert_matches_sql, get_query_plan

QUERIES = get_query_registry()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Synthetic boundary values for the business rules. Each column is skewed: its first value fills a third of the rows.
_LABELS = [
    "East",
    "east",
    " East",
    "",
    "N/A",
    "Total",
    "Grand Total",
    "Öst",
    "O\u0308st",
    "\uffee",
    "😀",
    None,
]
_IDS = [7, *range(40), -(2**63), 2**63 - 1, None]
_AMOUNTS = ["1,000", "25", "24.99", "5000", "5000.5", "5001", "9999.5", "1e4", " 30 "]
_AMOUNTS += ["-0.00", "-4", "inf", "-INF", "NaN", "", None]
_RATIOS = [0.9, 0.98, 0.0, -0.0, 1.0, 0.5, 99.5, -0.1, math.nan, math.inf, None]
_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 1, 8),
    datetime(2025, 7, 1),
    datetime(2024, 3, 31, 2, 30),
    None,
]
_TIMESTAMPS += [datetime(2024, 12, 31, 23, 59, 59, 999_999), datetime(1969, 12, 31, 23)]
_FLAGS = [True, False, None]
_DATES = [date(2025, 1, 1), date(2024, 12, 31), None]
EDGE_CASE_VALUES = {
    ("market_place", "province", "hospital", "site_name", "remark"): _LABELS,
    (
        "customer_site_id",
        "parent_site_id",
        "bill_id",
        "patient_id",
        "l_partkey",
        "o_custkey",
    ): _IDS,
    ("equipment_rental_payment_month", "bill_amount"): _AMOUNTS,
    ("uptime", "covered_share"): _RATIOS,
    ("loaded_at", "billed_at", "received_at"): _TIMESTAMPS,
    ("auto_renew", "insured", "teaching"): _FLAGS,
    ("start_date", "opened_on"): _DATES,
    ("product_code",): ["A", "B", "a", "", "Total", None],
    ("segment",): ["Seg 1-3", "Seg 4-6", "Seg 4-6", "seg 1-3", None],
    ("age_range_id", "c_nationkey"): [1, 2, 3, 4, 99, None],
    ("age_range_label",): ["Adult", "Child", "Elderly", "Not stated", None],
    ("term_months", "stay_days", "beds", "p_size"): [
        12,
        24,
        25,
        36,
        60,
        0,
        5,
        15,
        -1,
        2**31 - 1,
        None,
    ],
    ("credit_limit",): [Decimal("1000.00"), Decimal("999.99"), None],
    ("address",): [{"street": "s", "town": "t"}, {}, None],
    ("service_tags",): [["a", None, "a"], [], [None], [""], None],
    ("scheme", "band_label", "n_name"): ["x", "Total", "Grand Total", "unbanded"],
    ("low_value", "high_value", "l_quantity", "o_totalprice"): [
        1e3,
        25.0,
        0.0,
        1e5,
        2.5e5,
        math.inf,
        math.nan,
        None,
    ],
    ("l_orderkey",): list(range(35)),
    ("l_returnflag",): ["R", "R", "r", None],
    ("o_orderstatus",): ["F", "O", "P", "f", None],
}
ROW_COUNTS = {
    "rentals": 1_500,
    "bills": 1_500,
    "lineitem": 600,
    "product_segments": 9,
    "age_ranges": 9,
    "nation": 5,
}
SEQUENTIAL_ID_TABLES = (
    "customer_sites",
    "bills",
    "band_rules",
    "orders",
    "customer",
    "nation",
    "part",
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    rng = random.Random(6)
    values_by_column = {
        column: values
        for columns, values in EDGE_CASE_VALUES.items()
        for column in columns
    }

    def sample_value(column):
        return (
            values_by_column[column][0]
            if rng.random() < 1 / 3
            else rng.choice(values_by_column[column])
        )

    for name, schema in SCHEMAS.items():
        if not name.endswith("_files"):
            first_col, *other_cols = make_arrow_table(schema, []).column_names
            row_ids = range(ROW_COUNTS.get(name, 30))
            rows = [
                (
                    row_id if name in SEQUENTIAL_ID_TABLES else sample_value(first_col),
                    *map(sample_value, other_cols),
                )
                for row_id in row_ids
            ]
            write_parquet(
                folder / f"{name}.parquet", schema, rng.sample(rows, len(rows))
            )
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, [])
    return folder


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, data_dir, stored_plans, name):
    result = QUERIES[name](spark, str(data_dir))
    for plan in (*stored_plans, get_query_plan(result)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
    assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_dir, configure, as_if_large, name
):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_dir)), SQL_STATEMENTS[name], awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, str(empty_dir))
    if name in SQL_STATEMENTS:
        assert_matches_sql(result, SQL_STATEMENTS[name], empty_dir)
    else:
        fixed_row_counts = {"refitted_amount_bands": 3, "estimated_patient_totals": 1}
        assert len(result.collect()) == fixed_row_counts.get(
            name, 1 if name.endswith("_report") else 0
        )


def test_patient_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = duckdb.sql(f"""
        SELECT province, date_trunc('month', billed_at)::DATE AS month, count(*), count(DISTINCT patient_id)
        FROM '{data_dir}/bills.parquet' WHERE province IS NOT NULL AND patient_id IS NOT NULL AND billed_at IS NOT NULL
        GROUP BY ROLLUP (province, month)""").fetchall()
    estimates = {
        tuple(row[1:3]): row[3:]
        for row in grouped.estimated_patient_totals(spark, str(data_dir)).collect()
    }
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.04, abs=1)) for row in exact
    }


def test_estimated_band_edges_are_observed_amounts_within_rank_tolerance(
    spark, data_dir
):
    amounts_by_province = (
        QUERIES["large_bills"](spark, str(data_dir))
        .toPandas()
        .query("amount < inf")
        .groupby("province")["amount"]
    )
    edges = grouped.estimated_band_edges(spark, str(data_dir)).collect()
    assert len(edges) == 5 * amounts_by_province.ngroups
    for province, percentile, row_count, edge in edges:
        amounts = amounts_by_province.get_group(province)
        assert row_count == len(amounts) and edge in amounts.to_numpy()
        assert (amounts < edge).sum() <= (percentile + 0.1) / 100 * row_count + 1
        assert (amounts <= edge).sum() >= (percentile - 0.1) / 100 * row_count - 1


def test_dominant_site_products_finds_all_heavy_hitters(spark, data_dir):
    columns = ["customer_site_id", "product_code"]
    exact_counts = (
        pq.read_table(data_dir / "rentals.parquet", columns=columns)
        .drop_null()
        .to_pandas()
        .value_counts()
    )
    estimates = (
        grouped.dominant_site_products(spark, str(data_dir))
        .toPandas()
        .set_index(columns)
    )
    assert (estimates["total_units"] == exact_counts.sum()).all()
    shares = exact_counts / exact_counts.sum()
    assert (
        set(exact_counts.index[shares >= 0.002])
        <= set(estimates.index)
        <= set(exact_counts.index[shares >= 0.001])
    )
    assert (
        estimates["approx_units"] - exact_counts[estimates.index]
    ).abs().max() <= 0.0005 * exact_counts.sum()
