"""Operators must return the same rows for any column names, as spreadsheet headers can contain dots, spaces and quotes."""

import pytest

from tallyband import operators as op
from tallyband.functions.bands import Bands
from tallyband.functions.names import col
from tallyband.plans.banded import BandedReport
from tallyband.sinks.workbooks import read_workbooks, write_workbooks
from tallyband.sources.catalog import SCHEMAS
from tallyband.storage import create_scratch_folder
from tests.building import make_table
from tests.compare import assert_rows, collect_rows

SIMPLE_NAMES = ("g", "h", "x", "n", "out")
SPECIAL_CHAR_NAMES = ("Reg. 1", "`h`", "x.y", "No. (it's)", "a.b c")
BANDS = Bands([(0, 2)], ["low"], "high")


def make_band_rules(df):
    return make_table(
        df.sparkSession, SCHEMAS["band_rules"], [(1, "s", 0.0, 2.0, "low")]
    )


def round_trip_workbooks(df, g, h, x, n, out):
    folder = create_scratch_folder(df.sparkSession)
    write_workbooks(df, folder, [col(n)], group_by=[g])
    return read_workbooks(df.sparkSession, folder, df.dtypes[1:])


def run_aggregate(df, g, h, x, n, out):
    measures = {
        out: (x, "median"),
        f"{out}2": (x, "last"),
        f"{out}3": (x, op.SeriesRule(len, "int")),
    }
    return op.aggregate(df, [g, h], measures, order_by=n, sort=True)


OPERATION_CASES = {
    "to_numeric": lambda df, g, h, x, n, out: op.to_numeric(
        df, x, out, finite_only=True
    ),
    "filters": lambda df, g, h, x, n, out: op.filter_in(
        op.filter_between(df, x, 1, 4), h, ["p"]
    ),
    "case_ranges": lambda df, g, h, x, n, out: op.case_ranges(df, x, BANDS, x.upper()),
    "row_total": lambda df, g, h, x, n, out: op.row_total(df, [x, n], out),
    "join": lambda df, g, h, x, n, out: op.join(df, df, [g, x], "outer"),
    "grid": lambda df, g, h, x, n, out: op.join(df, df, how="cross"),
    "aggregate": run_aggregate,
    "group_size": lambda df, g, h, x, n, out: op.group_size(
        df, x, out, keep_missing_keys=True
    ),
    "pivot": lambda df, g, h, x, n, out: op.pivot_conditional(
        df, [g], h, ["p"], prefix=out, total=out
    ),
    "rollup": lambda df, g, h, x, n, out: op.rollup(df, [g, h]),
    "sort": lambda df, g, h, x, n, out: op.sort_hierarchy(
        df, [g, h], then_by=[col(n)], number_as=out
    ),
    "top": lambda df, g, h, x, n, out: op.top_per_group(df, [g], [col(n)], 1, out),
    "latest": lambda df, g, h, x, n, out: op.latest_per_key(df, [g], [n], sums=[x]),
    "diff": lambda df, g, h, x, n, out: op.diff_tables(
        df, df.filter(col(n) > 1), [n], [x, h]
    ),
    "profile": lambda df, g, h, x, n, out: op.profile_columns(df).drop("column_name"),
    "coverage": lambda df, g, h, x, n, out: op.lookup_coverage(df, df, g, h),
    "variants": lambda df, g, h, x, n, out: op.spelling_variants(df, g),
    "unify": lambda df, g, h, x, n, out: op.unify_spellings(df, g),
    "rules": lambda df, g, h, x, n, out: op.count_by_rules(
        df, [g, h], x, make_band_rules(df), out
    ),
    "distinct": lambda df, g, h, x, n, out: op.approx_distinct_rollup(df, [g], n),
    "percentiles": lambda df, g, h, x, n, out: op.approx_percentiles(df, [g], x, [50]),
    "heavy": lambda df, g, h, x, n, out: op.heavy_hitters(df, [g, h], 0.2),
    "report": lambda df, g, h, x, n, out: BandedReport(
        g, x, BANDS, h, {"p": out}, g, x.upper()
    ).build(df),
    "workbooks": round_trip_workbooks,
}


@pytest.mark.parametrize("use", OPERATION_CASES.values(), ids=OPERATION_CASES)
def test_special_characters_in_column_names_do_not_change_results(table, use):
    rows = [
        ("a", "p", 1.0, 1),
        ("a", "q", 3.0, 2),
        ("A", "p", None, 3),
        (None, "p", 4.0, 4),
    ]
    df = table("g string, h string, x double, n bigint", *rows)
    expected = collect_rows(use(df, *SIMPLE_NAMES))
    assert expected
    assert_rows(use(df.toDF(*SPECIAL_CHAR_NAMES[:4]), *SPECIAL_CHAR_NAMES), expected)
