"""Test report variants on small synthetic edge cases against manually calculated results."""

import hashlib
from datetime import date, datetime

import pytest

from tallyband.plans import billing, billing_audits, rentals, sales
from tallyband.sources.catalog import SCHEMAS
from tests.building import make_bill, rental
from tests.compare import assert_rows

PAYMENT_COLUMN = rentals.PAYMENT_TEXT


@pytest.fixture(scope="module")
def rows(table):
    return lambda schema_name, *records: table(SCHEMAS[schema_name], *records)


def test_amounts_between_two_bands_are_counted_per_gap(rows, age_ranges):
    amounts = [
        "5000",
        "5,000.5",
        "5001",
        "9999",
        "9999.01",
        "9999.99",
        "10000",
        "inf",
        "999.5",
    ]
    bills = [make_bill(i, bill_amount=amount) for i, amount in enumerate(amounts)]
    other_bills = [
        make_bill(20, province="Uplands"),
        make_bill(21, bill_amount="5000.5", age_range_id=99),
    ]
    assert_rows(
        billing_audits.band_gaps(rows("bills", *bills, *other_bills), age_ranges),
        [("Coast", 5, 1, 2, 0.6)],
    )


def test_audit_sample_selects_lowest_hashes_per_stratum(rows):
    low_band_bills = [make_bill(i, bill_amount="5000") for i in range(1, 6)]
    other_bills = [
        make_bill(6, bill_amount="5000.5", age_range_id=99),
        make_bill(7, bill_amount="999"),
        make_bill(8, province=None),
    ]
    first, second, *_ = sorted(
        range(1, 6), key=lambda i: hashlib.sha256(b"audit:%d" % i).digest()
    )
    expected = [
        (first, "Coast", "1.0-5k", 1, 5000.0, 5),
        (second, "Coast", "1.0-5k", 2, 5000.0, 5),
        (6, "Coast", "3.10k +", 1, 5000.5, 1),
    ]
    assert_rows(
        billing_audits.audit_sample(
            rows("bills", *low_band_bills, *other_bills).repartition(3), per_stratum=2
        ),
        expected,
    )


def test_band_migration_is_computed_per_site_and_segment(rows, segments):
    before_cutoff = {"start_date": date(2024, 12, 31)}
    at_cutoff = {"start_date": date(2025, 1, 1)}
    units = [
        *[rental(1, **before_cutoff)] * 2,
        rental(1, **at_cutoff),
        rental(1, product_code="Q1", **before_cutoff),
        *[rental(2)] * 6,
    ]
    expected = [
        ("East", "Seg 1-3", "1-2", "3-5", 1, 1),
        ("East", "Seg 4-6", "1-2", "1-2", 1, 0),
        ("East", "Seg 1-3", "none", "6 or more", 1, 6),
    ]
    assert_rows(
        rentals.band_migration(rows("rentals", *units), segments, "2025-01-01"),
        expected,
    )


def test_higher_thresholds_lower_site_band_then_exclude_site(rows, segments):
    units = [
        rental(1, **{PAYMENT_COLUMN: payment})
        for payment in ("24.99", "25", "49.99", "50")
    ]
    units.append(rental(1, product_code="Q1", **{PAYMENT_COLUMN: "1,00"}))
    expected = [
        (25, "East", "3-5", 1, 0, 1),
        (25, "East", "1-2", 0, 1, 1),
        (50, "East", "1-2", 1, 1, 2),
        (100, "East", "1-2", 0, 1, 1),
    ]
    assert_rows(
        rentals.threshold_scenarios(
            rows("rentals", *units), segments, [25, 50, 100, 101]
        ),
        expected,
    )


def test_revenue_is_banded_by_unit_count_and_excludes_infinite_payments(rows, segments):
    units = [
        rental(1, **{PAYMENT_COLUMN: payment})
        for payment in ("25", "1,000.5", "inf", "24")
    ]
    units += [rental(1, product_code="Q1")] * 3
    expected = [
        (1, "East", "1-2", 1025.5, 0.0, 1025.5),
        (2, "East", "3-5", 0.0, 90.0, 90.0),
        (3, "East", "Total", 1025.5, 90.0, 1115.5),
        (4, "Grand Total", "Total", 1025.5, 90.0, 1115.5),
    ]
    assert_rows(rentals.revenue_report(rows("rentals", *units), segments), expected)


def test_largest_sites_breaks_ties_by_id_and_keeps_unmatched_sites(rows, segments):
    units = [
        *[rental(9)] * 3,
        *[rental(5)] * 2,
        *[rental(4)] * 2,
        rental(1),
        rental(5, product_code="Q1"),
    ]
    sites_df = rows(
        "customer_sites",
        *(
            {"customer_site_id": site_id, "site_name": f"Site {site_id}"}
            for site_id in (1, 4, 5)
        ),
    )
    expected = [
        ("East", "Seg 1-3", 1, 9, None, 3, 3 / 8),
        ("East", "Seg 1-3", 2, 4, "Site 4", 2, 2 / 8),
        ("East", "Seg 4-6", 1, 5, "Site 5", 1, 1.0),
    ]
    assert_rows(
        rentals.largest_sites(rows("rentals", *units), segments, sites_df, count=2),
        expected,
    )


def test_units_are_aggregated_across_sites_sharing_a_root_or_cycle(rows, segments):
    parent_by_site = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 99}
    sites_df = rows(
        "customer_sites",
        *(
            {"customer_site_id": site_id, "parent_site_id": parent_id}
            for site_id, parent_id in parent_by_site.items()
        ),
    )
    units = [
        *map(rental, [1, 2, 3, 4, 4, 4, 5, 5, 5, 6, 99]),
        rental(3, product_code="Q1"),
    ]
    expected = [
        ("East", "1-2", 2, 1, 3),
        ("East", "3-5", 1, 0, 1),
        ("East", "6 or more", 1, 0, 1),
    ]
    assert_rows(
        rentals.customer_group_cells(rows("rentals", *units), segments, sites_df),
        expected,
    )


def test_patient_report_totals_count_distinct_patients(rows, age_ranges):
    bills = [
        make_bill(1),
        make_bill(2),
        make_bill(3, bill_amount="5000.5"),
        make_bill(4, age_range_id=3),
        make_bill(5, province="Uplands"),
    ]
    bills += [make_bill(6, patient_id=2, age_range_id=1), make_bill(7, patient_id=None)]
    expected = [
        (1, "Coast", "1.0-5k", 1, 1, 1, 2),
        (2, "Coast", "3.10k +", 1, 0, 0, 1),
        (3, "Coast", "Total", 1, 1, 1, 2),
        (4, "Uplands", "1.0-5k", 1, 0, 0, 1),
        (5, "Uplands", "Total", 1, 0, 0, 1),
        (6, "Grand Total", "Total", 1, 1, 1, 2),
    ]
    assert_rows(billing.patient_report(rows("bills", *bills), age_ranges), expected)


def test_corrected_report_selects_latest_submission_before_filtering(rows, age_ranges):
    resubmitted_at = datetime(2024, 4, 1)
    corrected_bills = [
        make_bill(2, bill_id=1),
        make_bill(1, bill_id=1, received_at=resubmitted_at, bill_amount="5000.5"),
    ]
    waived_bills = [
        make_bill(3, bill_id=3),
        make_bill(4, bill_id=3, bill_amount="0"),
        make_bill(5, bill_id=3, received_at=None),
    ]
    bills_without_id = [make_bill(6, bill_id=None), make_bill(7, bill_id=None)]
    expected = [
        (1, "Coast", "1.0-5k", 2, 0, 0, 2),
        (2, "Coast", "3.10k +", 1, 0, 0, 1),
        (3, "Coast", "Total", 3, 0, 0, 3),
        (4, "Grand Total", "Total", 3, 0, 0, 3),
    ]
    assert_rows(
        billing.corrected_report(
            rows("bills", *corrected_bills, *waived_bills, *bills_without_id),
            age_ranges,
        ),
        expected,
    )


def test_order_on_price_band_boundary_uses_first_matching_band(rows):
    status_price_pairs = [
        ("F", 999.99),
        ("F", 1000.0),
        ("O", 100_000.0),
        ("P", 100_000.5),
        ("F", 250_000.5),
        ("f", 5000.0),
    ]
    orders_df = rows(
        "orders",
        *((order_key, 1, *pair) for order_key, pair in enumerate(status_price_pairs)),
        (9, 2, "F", 5000.0),
    )
    expected = [
        (1, "Peru", "1.low", 1, 1, 0, 2),
        (2, "Peru", "2.middle", 0, 0, 1, 1),
        (3, "Peru", "3.high", 1, 0, 0, 1),
        (4, "Peru", "Total", 2, 1, 1, 4),
        (5, "Grand Total", "Total", 2, 1, 1, 4),
    ]
    assert_rows(
        sales.orders_report(
            orders_df, rows("customer", (1, 7)), rows("nation", (7, "Peru"))
        ),
        expected,
    )


def test_returns_report_bands_customer_separately_per_size_category(rows):
    qualifying_items = [
        (1, 25, 25.0, "R"),
        (1, 25, 30.0, "R"),
        (2, 25, 25.0, "R"),
        (2, 26, 25.0, "R"),
    ]
    line_items_df = rows(
        "lineitem",
        *qualifying_items,
        (2, 26, 24.0, "R"),
        (2, 26, 25.0, "A"),
        (2, 99, 25.0, "R"),
    )
    orders_df = rows("orders", (1, 1, "F", 1.0), (2, 1, "O", 1.0))
    parts_df = rows("part", (25, 25), (26, 26))
    expected = [
        (1, "Peru", "1-2", 0, 1, 1),
        (2, "Peru", "3-5", 1, 0, 1),
        (3, "Peru", "Total", 1, 1, 2),
        (4, "Grand Total", "Total", 1, 1, 2),
    ]
    customer_df = rows("customer", (1, 7))
    nation_df = rows("nation", (7, "Peru"))
    assert_rows(
        sales.returns_report(
            line_items_df, orders_df, customer_df, nation_df, parts_df
        ),
        expected,
    )
