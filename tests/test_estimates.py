"""Tests that the approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from holdfast.contract import COLUMNS
from holdfast.operators.features import NUMERIC_FEATURES
from holdfast.operators.profiling import estimate_deciles
from holdfast.plans.exploration.jobs import approx_numeric_profile
from holdfast.plans.monitoring.jobs import approx_score_metrics
from holdfast.plans.quality.jobs import approx_cardinality
from tests.support import index_by_key, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def test_approx_deciles_are_within_rank_error_bound(spark, data_dir):
    estimates = index_by_key(
        approx_numeric_profile(spark, data_dir), "batch_month", "feature", "decile"
    )
    for month, month_pdf in (
        run_sql("monthly_features", data_dir).to_pandas().groupby("batch_month")
    ):
        for feature in NUMERIC_FEATURES:
            values = month_pdf[feature].dropna().to_numpy()
            for decile in range(1, 10) if len(values) else []:
                row = estimates.pop((month, feature, decile))
                assert row.n == len(values) and row.estimate in values
                assert (values < row.estimate).sum() <= (
                    decile / 10 + 0.001
                ) * row.n + 1
                assert (values <= row.estimate).sum() >= (
                    decile / 10 - 0.001
                ) * row.n - 1
    assert not estimates


def test_decile_error_bound_holds_when_merging_many_full_sketches(spark):
    num_rows = 3_000_000
    # Use a permutation of 0..num_rows - 1 so that each value equals its rank.
    df = spark.range(0, num_rows, 1, 40).selectExpr(
        "'all' AS g", f"id * 7919 % {num_rows} AS x"
    )
    for row in estimate_deciles(df, ["x"], "g").collect():
        assert abs(row.estimate / num_rows - row.decile / 10) < 0.001


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = index_by_key(
        approx_cardinality(spark, data_dir), "field_name", "batch_month"
    )
    source_pdf = pd.read_parquet(f"{data_dir}/subscriber_months.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    for month, group_pdf in [(None, source_pdf), *source_pdf.groupby("batch_month")]:
        for field in COLUMNS:
            row = estimates.pop((field, month))
            exact_distinct = group_pdf[field].nunique()
            assert row.value_count == group_pdf[field].count() >= row.distinct_estimate
            assert abs(row.distinct_estimate - exact_distinct) <= max(
                2, 0.05 * exact_distinct
            )
            assert (row.distinct_estimate == 0) == (exact_distinct == 0)
    assert not estimates


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    estimates = index_by_key(
        approx_score_metrics(spark, data_dir), "model_name", "batch_month"
    )
    for exact in run_sql("monthly_metrics", data_dir).to_pylist():
        row = estimates.pop((exact["model_name"], exact["batch_month"]))
        assert (row.positives, row.negatives) == (
            exact["tp"] + exact["fn"],
            exact["fp"] + exact["tn"],
        )
        assert row.auc_roc == pytest.approx(exact["auc_roc"], abs=0.005)
        assert row.auc_pr == pytest.approx(exact["auc_pr"], abs=0.01)
    assert not estimates
