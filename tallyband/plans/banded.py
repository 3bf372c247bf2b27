"""The layout shared by all reports: a pivot table by group and band, with subtotals and a grand total."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyband.functions.bands import Bands
from tallyband.functions.names import col, cols, require_distinct_names
from tallyband.operators import (
    diff_tables,
    label_totals,
    number_rows,
    pivot_counts,
    sum_levels,
)
from tallyband.operators.pivots import ROW_TOTAL
from tallyband.operators.rollups import TOTAL

LINE_NO = "line_no"


@dataclass(frozen=True)
class BandedReport:
    """A report with one row per `group` and band of `value`, and one column per listed `category`.

    These three fields are input column names. `headings` maps the category values to output column names.
    """

    group: str
    value: str
    bands: Bands
    category: str
    headings: Mapping[Any, str]
    group_heading: str
    band_heading: str

    def __post_init__(self):
        require_distinct_names([self.category, *self.keys])
        require_distinct_names([LINE_NO, *self.keys, *self.measures])

    @property
    def keys(self) -> list[str]:
        return [self.group_heading, self.band_heading]

    @property
    def measures(self) -> list[str]:
        return [*self.headings.values(), ROW_TOTAL]

    def build(
        self, df: DataFrame, *, weight: str | None = None, within: Sequence[str] = ()
    ) -> DataFrame:
        """Build the full report by counting rows or summing `weight`. Each `within` group gets its own report."""
        return self.with_totals(
            self.cells(df, weight=weight, within=within), within=within
        )

    def banded(self, df: DataFrame) -> DataFrame:
        """Add the report's group and band key columns."""
        band = self.bands.label(col(self.value))
        return df.withColumns(
            {self.group_heading: col(self.group), self.band_heading: band}
        )

    def cells(
        self, df: DataFrame, *, weight: str | None = None, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return only the detail rows, unordered. Also supports streaming DataFrames."""
        return pivot_counts(
            self.banded(df),
            [*within, *self.keys],
            self.category,
            self.headings,
            weight=weight,
        )

    def with_totals(
        self, detail_df: DataFrame, *, within: Sequence[str] = ()
    ) -> DataFrame:
        """Build the full report from its detail rows."""
        return self.laid_out(
            sum_levels(detail_df, self.keys, within=within), within=within
        )

    def laid_out(
        self, rollup_df: DataFrame, *, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add line numbers and total labels to a rollup whose total rows still have null keys.

        Rows are sorted before labelling, so a group literally named 'Grand Total' keeps its normal sort position.
        """
        numbered_df = number_rows(
            rollup_df,
            [key.asc_nulls_last() for key in cols(self.keys)],
            LINE_NO,
            within=within,
        )
        return label_totals(numbered_df, self.keys).select(
            cols([*within, LINE_NO, *self.keys, *self.measures])
        )

    def changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the detail rows added, removed or changed between two full reports, with old and new values."""
        is_detail = col(self.band_heading) != TOTAL
        return diff_tables(
            old_df.filter(is_detail), new_df.filter(is_detail), self.keys, self.measures
        )
