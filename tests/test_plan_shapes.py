"""Check the physical plan properties that matter for performance on large tables."""

import re

import pytest

from tallyband.functions.names import clean_name
from tallyband.operators import filter_rows, to_numeric
from tallyband.plans.billing import BILLING_LAYOUT, get_eligible_bills
from tallyband.plans.rentals import RENTAL_LAYOUT, get_eligible_rentals, site_units
from tallyband.queries import files, grouped, joined, rental_reports, rows, totals
from tallyband.sources import deliveries
from tallyband.sources.catalog import RENTAL_FIELDS, load_tables
from tallyband.sources.decoding import decode_files
from tests.compare import get_query_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_rental_cells_use_single_pruned_scan_and_parse_payments_once(spark, data_dir):
    eligible_df = get_eligible_rentals(
        *load_tables(spark, data_dir, "rentals", "product_segments")
    )
    plan = get_query_plan(RENTAL_LAYOUT.cells(site_units(eligible_df)))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1, 2)
    assert plan.count("RLIKE") == 1
    assert "remark" not in plan and "Python" not in plan


def test_bills_are_partially_aggregated_before_single_shuffle(spark, data_dir):
    plan = get_query_plan(
        BILLING_LAYOUT.cells(
            get_eligible_bills(*load_tables(spark, data_dir, "bills", "age_ranges"))
        )
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 2)
    assert "struct<province:string,age_range_id:bigint,bill_amount:string>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (rows.well_covered_bills, "GreaterThan(covered_share,0.9)"),
        (rows.three_year_rentals, "EqualTo(term_months,36)"),
        (rows.short_rentals_with_downtime, "In(term_months, [12,24])"),
        (rows.stacked_rental_extracts, "LessThan(loaded_at,2025-02-01T00:00)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, query, pushed):
    assert pushed in get_query_plan(query(spark, str(data_dir)))


@pytest.mark.parametrize(
    "query",
    [totals.site_term_counts, totals.site_contract_months, grouped.site_payment_totals],
)
def test_pivots_rollups_and_aggregates_use_single_scan_and_shuffle(
    spark, data_dir, query
):
    plan = get_query_plan(query(spark, str(data_dir)))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "query", [joined.rentals_with_segments, joined.bills_with_hospitals]
)
def test_small_lookup_join_does_not_shuffle_fact_table(spark, data_dir, query):
    assert (
        count_plan_nodes(get_query_plan(query(spark, str(data_dir))), "Exchange") == 0
    )


def test_report_scans_fact_table_once_and_numbers_rows_without_window(
    spark, data_dir, stored_plans
):
    rental_reports.published_rental_report(spark, str(data_dir))
    assert sum(plan.count("rentals.parquet") for plan in stored_plans) == 1
    assert not any(count_plan_nodes(plan, "Window") for plan in stored_plans)


@pytest.mark.parametrize(
    ("column", "pushed"),
    [("covered_share", "covered_share,1.0"), ("stay_days", "stay_days,1")],
)
def test_filter_on_already_numeric_column_is_pushed_down(
    spark, data_dir, column, pushed
):
    (bills,) = load_tables(spark, data_dir, "bills")
    assert f"GreaterThanOrEqual({pushed})" in get_query_plan(
        filter_rows(to_numeric(bills, column), column, ">=", 1)
    )


def test_decoding_emits_only_required_columns(spark, data_dir, monkeypatch):
    def spy_decode_files(*args):
        decoded_dfs.append(decode_files(*args))
        return decoded_dfs[-1]

    def get_populated_headers(query):
        decoded_dfs.clear()
        query(spark, str(data_dir))
        (chunks_df,) = decoded_dfs
        columns_df = chunks_df.selectExpr(
            "inline(arrays_zip(header, columns, integers, doubles))"
        )
        populated_df = columns_df.filter(
            "size(columns) > 0 OR size(integers) > 0 OR size(doubles) > 0"
        )
        return {
            clean_name(header)
            for (header,) in populated_df.select("header").distinct().collect()
        }

    decoded_dfs = []
    monkeypatch.setattr(deliveries, "decode_files", spy_decode_files)
    required_headers = {field.header for field in RENTAL_FIELDS if field.needed}
    assert (
        get_populated_headers(files.delivered_rentals_report) == required_headers
        and "Remark" not in required_headers
    )
    assert (
        get_populated_headers(files.rental_file_audit)
        == get_populated_headers(files.rental_header_spellings)
        == set()
    )
