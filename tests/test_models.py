"""Validate models against a reference implementation, or against a simple baseline on held-out rows."""

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tallyband.models.amounts import estimate_amounts
from tallyband.models.outliers import PRIOR_BILLS, score_bills
from tallyband.models.segments import predict_segments
from tallyband.models.tiers import refit_bands, site_tiers
from tallyband.queries import learned
from tallyband.sources.catalog import SCHEMAS
from tests.building import make_bill, rental
from tests.compare import assert_rows
from tests.plain_files import amount

CUT = "2025-07-01"
EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 7, 1)


def read_with_finite_value(path, column):
    pdf = pd.read_parquet(path)
    values = pdf[column].map(amount).astype(float)
    return pdf.assign(value=values.where(np.isfinite(values)))


def compute_reference_refit(amounts, initial_centroids, num_iterations):
    log_amounts, centroids = np.log(amounts), np.log(initial_centroids)
    for _ in range(num_iterations):
        assignments = np.abs(log_amounts[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [
                log_amounts[assignments == i].mean() if i in assignments else previous
                for i, previous in enumerate(centroids)
            ]
        )
    for i, centroid in enumerate(centroids):
        cluster_amounts = amounts[assignments == i].tolist()
        yield i + 1, math.exp(centroid), len(cluster_amounts), min(
            cluster_amounts, default=None
        ), max(cluster_amounts, default=None)


def test_refitted_bands_match_reference(spark, sample_dir):
    amounts = (
        read_with_finite_value(sample_dir / "bills.parquet", "bill_amount")
        .query("value >= 1000")["value"]
        .to_numpy()
    )
    assert_rows(
        learned.refitted_amount_bands(spark, str(sample_dir)),
        compute_reference_refit(amounts, [3000, 7500, 15000], 10),
    )


def test_refit_assigns_ties_to_lower_band_and_keeps_empty_bands(table):
    bands_df = refit_bands(
        table("x double", (1.0,), (1.0,), (None,)), "x", [0.5, 2.0, 99.0], passes=1
    )
    assert_rows(
        bands_df,
        [(1, 1.0, 2, 1.0, 1.0), (2, 2.0, 0, None, None), (3, 99.0, 0, None, None)],
    )


def test_tiers_converge_with_lower_inertia_than_unit_bands(spark, sample_dir):
    sites = (
        learned.customer_tiers(spark, str(sample_dir))
        .toPandas()
        .set_index("customer_site_id")
        .sort_index()
    )
    paid_rentals = read_with_finite_value(
        sample_dir / "rentals.parquet", "equipment_rental_payment_month"
    ).query("value >= 25")
    expected = paid_rentals.groupby("customer_site_id")["value"].agg(["size", "mean"])
    np.testing.assert_allclose(sites[["units", "mean_payment"]], expected)

    features = np.log(sites[["units", "mean_payment"]])

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(sites["tier"]).mean()
    nearest_tiers = centroids.index[
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert list(centroids.index) == [1, 2, 3]
    assert compute_inertia(sites["tier"]) < compute_inertia(
        np.digitize(sites["units"], [3, 6])
    )
    assert (nearest_tiers == sites["tier"]).mean() >= 0.99


def test_identical_sites_get_same_tier(table):
    invalid_rows = rental(None), rental(3, equipment_rental_payment_month="inf")
    rentals_df = table(SCHEMAS["rentals"], rental(1), rental(2), *invalid_rows)
    assert_rows(site_tiers(rentals_df), [(1, 1, 30.0, 1), (2, 1, 30.0, 1)])


def test_predicted_amounts_beat_linear_baseline_on_stay_length(spark, sample_dir):
    bills = read_with_finite_value(
        sample_dir / "bills.parquet", "bill_amount"
    ).set_index("row_no")
    bills["stay"] = np.log1p(bills["stay_days"].fillna(0).clip(lower=0))
    is_positive = bills["value"] > 0
    is_before_cutoff = bills["received_at"] < CUT
    train = bills[is_positive & is_before_cutoff]
    test = bills[is_positive & ~is_before_cutoff]
    baseline = np.polyval(
        np.polyfit(train["stay"], np.log(train["value"]), 1), test["stay"]
    )

    result = (
        learned.predicted_bill_amounts(spark, str(sample_dir))
        .toPandas()
        .set_index("row_no")
    )
    expected_roles = dict.fromkeys(test.index, "test") | dict.fromkeys(
        bills.index[bills["value"].isna()], "estimate"
    )
    assert result["role"].to_dict() == expected_roles
    assert np.isfinite(np.log(result["predicted_amount"])).all()
    actual = np.log(test["value"])
    predicted = np.log(result.loc[test.index, "predicted_amount"])
    assert ((predicted - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 1.0),
        ([make_bill(1), make_bill(2)], 1500.0),
        (
            [
                make_bill(1, bill_amount="10"),
                make_bill(2, hospital="H2", bill_amount="1000"),
            ],
            100.0,
        ),
    ],
)
def test_estimates_amounts_with_little_or_no_training_data(table, training, expected):
    unseen_bill = make_bill(
        9,
        bill_amount="?",
        province=None,
        hospital="new",
        age_range_id=None,
        stay_days=-3,
    )
    refund = make_bill(8, bill_amount="-5", received_at=LATE)
    result_df = estimate_amounts(
        table(SCHEMAS["bills"], *training, unseen_bill, refund), CUT
    )
    ((row_no, role, _, predicted),) = result_df.collect()
    assert (row_no, role, predicted) == (9, "estimate", pytest.approx(expected))


def test_segment_accuracy_is_comparable_to_nearest_centroid_baseline(spark, sample_dir):
    rentals = read_with_finite_value(
        sample_dir / "rentals.parquet", "equipment_rental_payment_month"
    ).query("value > 0")
    lookup = pd.read_parquet(sample_dir / "product_segments.parquet").dropna()
    lookup = lookup.query("segment in ('Seg 1-3', 'Seg 4-6')")
    unambiguous_segments = (
        lookup.drop_duplicates()
        .drop_duplicates("product_code", keep=False)
        .set_index("product_code")["segment"]
    )
    rentals = rentals.assign(
        known=rentals["product_code"].map(unambiguous_segments),
        log=np.log(rentals["value"]),
    )
    is_train = rentals["known"].notna() & (rentals["loaded_at"] < CUT)
    centroids = rentals[is_train].groupby("known")["log"].mean()
    test = rentals[~is_train].dropna(subset="known")
    baseline = centroids.index[
        np.abs(test["log"].to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1)
    ]

    result = learned.proposed_segments(spark, str(sample_dir)).toPandas()
    held_out = result.dropna(subset="known_segment")
    assert (result["units"].sum(), held_out["units"].sum()) == (
        (~is_train).sum(),
        len(test),
    )
    assert set(result["predicted_segment"]) == set(centroids.index)
    accuracy = np.average(
        held_out["predicted_segment"] == held_out["known_segment"],
        weights=held_out["units"],
    )
    assert accuracy >= (baseline == test["known"]).mean() - 0.01


def test_models_work_in_session_with_observed_metrics(spark, data_dir):
    """A session with observed metrics cannot be serialized, so neither can a fitted MLlib model that references it."""
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert learned.proposed_segments(session, str(data_dir)).collect()
    assert learned.predicted_bill_amounts(session, str(data_dir)).collect()


def test_single_class_training_data_predicts_that_segment(table, segments):
    unlabelled_row = rental(2, product_code=None)
    rentals_df = table(
        SCHEMAS["rentals"],
        rental(1, product_code="Q1", loaded_at=EARLY),
        unlabelled_row,
        unlabelled_row,
    )
    assert_rows(
        predict_segments(rentals_df, segments, CUT),
        [(None, "30", None, 2, None, "Seg 4-6")],
    )


def test_injected_outliers_get_highest_scores(table):
    rng = random.Random(5)

    def make_typical_bill(row_no, hospital, base_amount):
        values = {
            "stay_days": rng.randint(2, 4),
            "covered_share": rng.uniform(0.7, 0.8),
        }
        return make_bill(
            row_no,
            hospital=hospital,
            bill_amount=str(base_amount * rng.uniform(0.9, 1.1)),
            **values,
        )

    rows = [make_typical_bill(n, "cheap", 100) for n in range(500)] + [
        make_typical_bill(n, None, 10_000) for n in range(500, 1_000)
    ]
    rows += [
        make_typical_bill(1_001, "cheap", 10_000),
        make_typical_bill(1_002, None, 10_000) | {"stay_days": 90},
    ]
    rows += [
        make_typical_bill(1_003, "cheap", 100) | {"covered_share": 0.1},
        make_typical_bill(1_004, "alone", 1_000),
    ]
    rows += [make_bill(1_005, bill_amount="inf", covered_share=math.nan)]
    scores = score_bills(table(SCHEMAS["bills"], *rows)).toPandas().set_index("row_no")

    assert len(scores) == len(rows)
    assert scores.nlargest(3, "score")["most_unusual"].to_dict() == {
        1_001: "amount",
        1_002: "stay",
        1_003: "cover",
    }
    assert (scores.loc[1_005, "score"], scores.loc[1_005, "most_unusual"]) == (
        0.0,
        None,
    )

    log_amounts = np.log1p(scores["amount"].dropna())
    peer_log_amounts = log_amounts[scores["hospital"] == "cheap"].drop(1_001)
    pooled = pd.concat([peer_log_amounts, log_amounts])
    weights = [1] * len(peer_log_amounts) + [PRIOR_BILLS / len(log_amounts)] * len(
        log_amounts
    )
    mean = np.average(pooled, weights=weights)
    expected_z_score = (log_amounts[1_001] - mean) / math.sqrt(
        np.average((pooled - mean) ** 2, weights=weights)
    )
    assert scores.loc[1_001, "amount_deviation"] == pytest.approx(expected_z_score)
