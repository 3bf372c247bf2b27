"""Property-based tests for banded report invariants."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyband.functions.bands import Bands
from tallyband.plans.banded import BandedReport
from tests.compare import collect_rows

LAYOUT = BandedReport(
    group="region",
    value="size",
    bands=Bands([(0, 3), (3, 6)], ["a.small", "b.medium"], "c.other"),
    category="kind",
    headings={"x": "X", "y": "Y"},
    group_heading="Region",
    band_heading="Size",
)
ROW_STRATEGY = st.tuples(
    st.sampled_from(["", "East", "Total", "Grand Total", None]) | st.text(max_size=1),
    st.none() | st.integers(-1, 8),
    st.sampled_from(["x", "y", "unlisted", None]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(ROW_STRATEGY, min_size=30, max_size=80), st.integers(1, 9))
def test_totals_reconcile_and_rows_are_sorted_for_any_partitioning(
    table, rows, num_partitions
):
    report_rows = collect_rows(
        LAYOUT.build(
            table("region string, size int, kind string", *rows).repartition(
                num_partitions
            )
        )
    )
    expected_counts = Counter(
        (region, kind)
        for region, _, kind in rows
        if region is not None and kind in LAYOUT.headings
    )
    assert [line_no for line_no, *_ in report_rows] == list(
        range(1, len(report_rows) + 1)
    )
    assert all(x + y == total for *_, x, y, total in report_rows)

    *body_rows, grand_total_row = report_rows
    details, subtotals = Counter(), Counter()
    for _, region, band, x, y, _ in body_rows:
        (subtotals if band == "Total" else details).update(
            {(region, "x"): x, (region, "y"): y}
        )
    assert details == subtotals == expected_counts
    assert (*grand_total_row[1:3], grand_total_row[-1]) == (
        "Grand Total",
        "Total",
        expected_counts.total(),
    )
    sort_keys = [(region, band == "Total", band) for _, region, band, *_ in body_rows]
    assert sort_keys == sorted(set(sort_keys))
