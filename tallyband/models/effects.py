"""Additive effects for each level of a categorical feature, such as hospital.

Effects are fitted with one aggregation and applied with a join, so features can have any cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyband.operators import join
from tallyband.storage import stage_table

# Shrink each effect toward zero, as if its level had this many extra rows with a zero residual.
PRIOR_ROWS = 30


@dataclass(frozen=True)
class Effects:
    """A lookup `table` with one row per level of `keys` (including null) and its effect in the column `name`."""

    keys: Sequence[str]
    name: str
    table: DataFrame

    def add_to(self, df: DataFrame) -> DataFrame:
        """Join the effect column onto `df`, defaulting to zero for levels unseen in training."""
        return join(df, self.table, self.keys, "left").fillna(0.0, subset=[self.name])


def fit_effects(
    examples: DataFrame,
    keys: Sequence[str],
    residual: Column,
    weight: Column,
    name: str,
) -> Effects:
    """Estimate each level's effect as its smoothed mean residual. Each example represents `weight` rows."""
    effect = F.sum(residual * weight) / (F.sum(weight) + PRIOR_ROWS)
    return Effects(
        keys, name, stage_table(examples.groupBy(*keys).agg(effect.alias(name)))
    )
