"""Small test cases with hand-calculated expected results, independent of both the jobs and their SQL."""

from __future__ import annotations

import hashlib
import math

import pytest

from holdfast.catalog import JOBS
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    customer,
    month_start,
    payload,
    request,
    run_sql,
    score,
    make_scoring_run,
    subscriber,
)


def in_january(number: int, **changes) -> dict:
    return subscriber(number, batch_month=month_start(1), loaded_at=at(0), **changes)


def make_trial(
    trial_id: int, kind: str, auc_pr: float | None, recall: float = 0.5, **changes
) -> dict:
    row = {
        "trial_id": trial_id,
        "study_id": 1,
        "model_family": "logistic",
        "trial_kind": kind,
        "params": "{}",
    }
    return (
        row
        | {
            "metrics": {"auc_pr": auc_pr, "recall_pos": recall},
            "created_at": at(trial_id),
        }
        | changes
    )


@pytest.fixture
def simple_model(tables):
    """Return the input tables with a model whose log-odds are 1 - tenure / 10."""
    (tables.folder / "model_terms.parquet").unlink()
    defaults = {"category": "", "center": 0.0, "spread": 1.0, "fill_value": 0.0}
    terms = [("intercept", "", 1.0), ("number", "tenure", -0.1)]
    tables.add(
        "model_terms",
        [
            {"term": k, "term_kind": k, "feature": f, "weight": w, **defaults}
            for k, f, w in terms
        ],
    )
    return tables


def test_quantile_bins_include_upper_bound(spark, tables):
    tables.add(
        "subscribers",
        [subscriber(n, tenure=n, churn="Yes" if n <= 3 else "No") for n in range(17)],
    )
    bins = index_by_key(
        JOBS["churn_by_quantile_bin"](spark, tables.path), "variable", "bin"
    )
    assert [bins["tenure", n][2:] for n in (0, 1, 7)] == [
        (0, 2, 3, 3, 100),
        (2, 4, 2, 1, 50),
        (14, 16, 2, 0, 0),
    ]
    assert bins["monthly_charges", 0][2:6] == (50, 50, 17, 4) and len(bins) == 8 + 1 + 1


def test_histogram_range_is_computed_per_class(spark, tables):
    tables.add(
        "subscribers",
        [
            *(subscriber(tenure=months) for months in (0, 1, 2, 80)),
            subscriber(churn="Yes"),
        ],
    )
    bins = index_by_key(
        JOBS["class_histograms"](spark, tables.path).filter("variable = 'tenure'"),
        "churn",
        "bin",
    )
    assert len(bins) == 80 and {key: row[3:] for key, row in bins.items() if row.n} == {
        ("No", 0): (0, 2, 2),
        ("No", 1): (2, 4, 1),
        ("No", 39): (78, 80, 1),
        ("Yes", 20): (10, 10.025, 1),
    }


def test_hash_split_uses_md5_of_customer_id(spark, tables):
    tables.add(
        "subscriber_months", [*map(in_january, range(40)), in_january(0, churn="Yes")]
    )
    actual = index_by_key(JOBS["hash_split"](spark, tables.path), "customer_id")
    for number in range(40):
        hash_fraction = (
            int(hashlib.md5(f"{customer(number)}|42".encode()).hexdigest()[:8], 16)
            / 2**32
        )
        expected_split = (
            "test"
            if hash_fraction < 0.15
            else "validation" if hash_fraction < 0.3 else "train"
        )
        assert actual[customer(number)][1:] == (
            expected_split,
            1 + (number == 0),
            number == 0,
        )


def test_best_trials_ranks_by_auc_pr_then_recall_then_lowest_id(spark, tables):
    sweep = [
        make_trial(2, "univariate", 0.5, swept_param="c"),
        make_trial(3, "univariate", 0.625, swept_param="c"),
    ]
    grid = [
        make_trial(4, "grid", 0.75),
        make_trial(5, "grid", 0.75, 0.875),
        make_trial(6, "grid", 0.75, 0.875),
    ]
    tables.add(
        "experiment_runs",
        [make_trial(1, "default", 0.5), *sweep, *grid, make_trial(7, "grid", math.nan)],
    )
    best_by_scope = index_by_key(JOBS["best_trials"](spark, tables.path), "scope")
    assert {
        scope: (row.trials, row.trial_id, row.gain)
        for scope, row in best_by_scope.items()
    } == {
        "study": (6, 5, 0.25),
        "family": (6, 5, 0.25),
        "param": (2, 3, 0.125),
    }


def test_failed_grid_trial_remains_pending(spark, tables):
    completed = [
        make_trial(1, "grid", 0.5, params='{"c": "1"}'),
        make_trial(2, "random", 0.5, params='{ "c":"10" }'),
    ]
    failed = [
        make_trial(trial_id, "grid", None, params='{"c": "0.1"}') for trial_id in (3, 4)
    ]
    tables.add("experiment_runs", completed + failed)
    pending_df = JOBS["pending_grid_trials"](spark, tables.path).filter(
        "model_family = 'logistic'"
    )
    assert dict(pending_df.select("params", "failed_attempts").collect()) == {
        "c=0.01": 0,
        "c=0.1": 2,
    }


def test_customers_are_ranked_by_highest_risk_row(spark, simple_model):
    rows = [
        in_january(1, tenure=40),
        in_january(1, tenure=0),
        in_january(3, tenure=10),
        in_january(2, tenure=10),
    ]
    simple_model.add("subscriber_months", rows)
    ranked = (
        JOBS["top_risk_reasons"](spark, simple_model.path).orderBy("rank").collect()
    )
    assert [row.customer_id for row in ranked] == [
        customer(1),
        customer(2),
        customer(3),
    ]
    assert [row.churn_prob for row in ranked] == pytest.approx(
        [1 / (1 + math.exp(-1)), 0.5, 0.5]
    )
    assert ranked[0].reasons == [
        "tenure",
        "addon_missing_count",
        "avg_monthly_charge_hist",
    ]


def test_request_performance_uses_latest_prediction_per_customer(spark, simple_model):
    calls = [(1, 40), (1, 40), (1, 2), (2, 5), (3, 30), (9, 1)]
    requests = [
        request(hour, payload(number, tenure=tenure))
        for hour, (number, tenure) in enumerate(calls)
    ]
    simple_model.add("score_requests", requests)
    simple_model.add(
        "subscriber_months",
        [in_january(1, churn="Yes"), in_january(2), in_january(3, churn="Yes")],
    )
    (row,) = JOBS["request_performance"](spark, simple_model.path).collect()
    assert row[1:] == pytest.approx(
        (5, 3, 1, 1, 1, 0, 0.5, 0.5, 0.5, 1 / 3, 0.5, (1 + 2 / 3) / 2)
    )


def test_shadow_comparison_uses_customers_scored_by_both_models(spark, tables):
    tables.add(
        "scoring_runs", [make_scoring_run(1), make_scoring_run(2, model_name="forest")]
    )
    tables.add(
        "subscriber_months",
        [in_january(1, churn="Yes"), in_january(2), in_january(3, churn="Yes")],
    )
    scores = [
        (1, 1, 0.9),
        (1, 1, 0.2),
        (1, 2, 0.3),
        (1, 3, 0.9),
        (2, 1, 0.8),
        (2, 2, 0.1),
    ]
    tables.add(
        "score_history",
        [
            score(n, customer(c), prob, run_id=run)
            for n, (run, c, prob) in enumerate(scores)
        ],
    )
    assert JOBS["shadow_comparison"](spark, tables.path).collect() == [
        ("forest", month_start(1), 2, 1, 0.5, 1, 0, 1, True)
    ]


def test_approx_cardinality_is_zero_for_empty_table(spark, tables):
    tables.add("subscriber_months", [])
    assert [
        row[1:] for row in JOBS["approx_cardinality"](spark, tables.path).collect()
    ] == [(None, 0, 0)] * 21


def test_eda_report_writes_all_tables_and_lineage(spark, awkward, warehouse):
    findings_df = JOBS["eda_report"](spark, awkward, warehouse.root)
    profiles = [
        "target_balance",
        "categorical_profile",
        "numeric_profile",
        "class_histograms",
    ]
    for name in [
        *profiles,
        "churn_by_category",
        "churn_by_quantile_bin",
        "churn_by_tenure_bin",
    ]:
        assert_same_rows(warehouse.read(f"eda_{name}"), run_sql(name, awkward))
    assert_same_rows(
        warehouse.read("eda_correlations"), run_sql("numeric_correlations", awkward)
    )
    assert warehouse.read("eda_missing_counts").count() == 21
    lineage_row = warehouse.read("lineage").first()
    assert lineage_row.inputs["cleaned_subscribers"].rows == len(
        run_sql("clean_subscribers", awkward)
    )
    assert lineage_row.outputs["eda_findings"].rows == findings_df.count()
