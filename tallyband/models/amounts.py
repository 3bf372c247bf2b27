"""Impute bill amounts that cannot be parsed.

The log amount is modelled as a least-squares regression on log length of stay, plus an age range effect and a
hospital effect. Each effect is fitted to the residuals of the preceding terms. Bills with identical features are
first aggregated into one weighted example, which gives the same fit from far fewer rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tallyband.functions.dates import is_before
from tallyband.models.effects import Effects, fit_effects
from tallyband.plans.billing import with_amount
from tallyband.storage import stage_table

FEATURE_COLUMNS = ("stay_days", "age_range_id", "province", "hospital")
EFFECT_KEYS = {
    "age_effect": ["age_range_id"],
    "hospital_effect": ["province", "hospital"],
}

# A log-stay variance below this is treated as floating-point noise among equal values.
MIN_VARIANCE = 1e-10

# Log predictions are clamped to this magnitude to keep the amount finite and positive.
LOG_LIMIT = 700.0


def _log_stay() -> Column:
    """Return log1p of the length of stay, treating null and negative stays as zero."""
    return log1p(greatest("stay_days", lit(0)))


@dataclass(frozen=True)
class AmountModel:
    """A linear model of log amount on log length of stay, with additive categorical effects."""

    intercept: float
    slope: float
    effects: tuple[Effects, ...] = ()

    def predict(self, bills: DataFrame) -> DataFrame:
        """Add `predicted_amount`, which is finite and positive even for missing or unseen inputs."""
        scored = bills
        log_amount = self.intercept + self.slope * _log_stay()
        for effects in self.effects:
            scored = effects.add_to(scored)
            log_amount = log_amount + col(effects.name)
        amount = exp(greatest(lit(-LOG_LIMIT), least(log_amount, lit(LOG_LIMIT))))
        return scored.withColumn("predicted_amount", amount).drop(
            *(effects.name for effects in self.effects)
        )


def _fit_line(examples: DataFrame) -> AmountModel:
    """Fit by weighted least squares. The slope is 0 if all stays are equal; both coefficients are 0 for empty input."""
    x = _log_stay()
    y = col("mean_log")
    weight = col("bills")
    means = (
        coalesce(F.sum(term * weight) / F.sum(weight), lit(0.0))
        for term in (x, y, x * x, x * y)
    )
    mean_x, mean_y, mean_xx, mean_xy = examples.agg(*means).first()
    variance = mean_xx - mean_x * mean_x
    slope = (mean_xy - mean_x * mean_y) / variance if variance > MIN_VARIANCE else 0.0
    return AmountModel(mean_y - slope * mean_x, slope)


def fit_amount_model(bills: DataFrame) -> AmountModel:
    """Fit the model on bills, which must have a positive `amount`."""
    grouped = bills.groupBy(*FEATURE_COLUMNS).agg(
        count("*").alias("bills"), avg(log("amount")).alias("mean_log")
    )
    examples = stage_table(grouped)
    model = _fit_line(examples)
    residual = col("mean_log") - log("predicted_amount")
    for name, keys in EFFECT_KEYS.items():
        effects = fit_effects(
            model.predict(examples), keys, residual, col("bills"), name
        )
        model = replace(model, effects=(*model.effects, effects))
    return model


def estimate_amounts(bills: DataFrame, train_before: str) -> DataFrame:
    """Train on bills received before the ISO date `train_before` and predict amounts for the rest.

    `role` is 'test' where the true amount is known, so the row can be used to evaluate the model, and 'estimate'
    otherwise. Refunds and zero amounts are excluded.
    """
    amount = col("amount")
    before_cutoff = is_before(col("received_at"), train_before)
    role = when(amount.isNull(), "estimate").when(
        amount > 0, when(before_cutoff, "train").otherwise("test")
    )
    dataset = with_amount(bills, finite_only=True).select(
        "row_no", role.alias("role"), "amount", *FEATURE_COLUMNS
    )
    model = fit_amount_model(dataset.filter(col("role") == "train"))
    return model.predict(dataset.filter(col("role") != "train")).drop(*FEATURE_COLUMNS)
