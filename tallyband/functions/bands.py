"""Labelled value ranges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Bands:
    """Inclusive ranges, each with a label. Ranges may have gaps or overlap; the first match takes precedence."""

    ranges: Sequence[tuple[float, float]]
    labels: Sequence[str]
    default: str

    def __post_init__(self):
        if len(self.ranges) != len(self.labels):
            raise ValueError(
                f"Got {len(self.ranges)} ranges but {len(self.labels)} labels"
            )

    def label(self, value: Column) -> Column:
        """Return the label of the first range containing the value, or the default if it is missing or unmatched."""
        case_expr = None
        for (low, high), label in zip(self.ranges, self.labels):
            in_range = value.between(low, high)
            case_expr = (
                when(in_range, label)
                if case_expr is None
                else case_expr.when(in_range, label)
            )
        return (
            lit(self.default)
            if case_expr is None
            else case_expr.otherwise(self.default)
        )
