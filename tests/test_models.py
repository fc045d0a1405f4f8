"""Tests for model training, persistence and tuning. Ensembles are kept small, as size doesn't affect the code path."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from holdfast.models import newton
from holdfast.models.datasets import Splits, TrainingSet, sample_rows
from holdfast.models.families import FAMILIES, Forest
from holdfast.models.model import ChurnModel
from holdfast.models.search import MODEL_METRICS_TABLE, SearchSpace, Trial, run_trials
from holdfast.operators.features import featurize
from holdfast.operators.metrics import METRICS
from holdfast.operators.scoring import LinearModel, ModelUnavailable
from holdfast.operators.splitting import stratified_split
from holdfast.sources.digests import observe_digest
from holdfast.sources.tables import read_table
from tests.awkward_data import make_valid_row
from tests.support import (
    SMALL_ENSEMBLE_PARAMS,
    compute_reference_metrics,
    index_by_key,
    make_dataframe,
    get_physical_plan,
    subscriber,
)


@pytest.fixture(scope="module")
def splits(spark) -> Splits:
    rng = random.Random(11)
    edge_cases = [
        {"tenure": None},
        {"contract": None},
        {"contract": ""},
        {"monthly_charges": 1e6},
        {"gender": "?"},
    ] * 4
    rows = [make_valid_row(rng, i) for i in range(1500)]
    rows[: len(edge_cases)] = [
        row | overrides for row, overrides in zip(rows, edge_cases)
    ]
    return Splits(featurize(stratified_split(make_dataframe(spark, rows))))


def probabilities(model, df) -> dict[str, float]:
    return dict(model.score(df).select("customer_id", "churn_prob").collect())


def build_design_matrix(training_set: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    rows = training_set.weighted(1, 1).collect()
    return np.array([[*row.inputs.toArray(), 1] for row in rows]), np.array(
        [row.label for row in rows]
    )


def assert_fit_minimizes_objectives(
    training_set: TrainingSet, objectives: list[newton.Objective]
) -> None:
    inputs, labels = build_design_matrix(training_set)
    penalty_mask = np.append(np.ones(inputs.shape[1] - 1), 0)
    for objective, weights in zip(
        objectives, newton.fit(training_set, objectives), strict=True
    ):
        residuals = np.where(labels, objective.weight_yes, objective.weight_no) * (
            1 / (1 + np.exp(-inputs @ weights)) - labels
        )
        gradient = (
            objective.c * residuals @ inputs
            + (1 - objective.l1_ratio) * penalty_mask * weights
        )
        l1_penalty = objective.l1_ratio * penalty_mask
        kkt_violation = np.where(
            weights != 0,
            np.abs(gradient + l1_penalty * np.sign(weights)),
            np.abs(gradient) - l1_penalty,
        )
        assert kkt_violation.max() < 1e-4 * objective.c * training_set.size, objective


def test_logistic_fit_satisfies_optimality_conditions(splits, monkeypatch):
    training_set = splits.training_set
    monkeypatch.setattr(
        newton,
        "MAX_CELLS",
        10 * (training_set.preprocessor.width + 1) * newton.DENSE_INPUTS,
    )
    objectives = [
        newton.Objective(c, l1_ratio, *training_set.class_weights(class_weight))
        for c, l1_ratio, class_weight in product(
            [0.001, 0.05, 100], [0, 0.5, 1], ["balanced", "none"]
        )
    ]
    assert_fit_minimizes_objectives(training_set, objectives)


def test_high_cardinality_fit_has_duality_gap_within_tolerance(spark):
    rng = random.Random(5)
    rare_categories = (
        {"payment_method": f"way {i % 2200}", "gender": f"kind {i % 301}"}
        for i in range(5000)
    )
    training_set = TrainingSet(
        featurize(
            make_dataframe(
                spark,
                (
                    make_valid_row(rng, i) | overrides
                    for i, overrides in enumerate(rare_categories)
                ),
            )
        )
    )
    assert training_set.preprocessor.width > 2500
    class_weights = training_set.class_weights("balanced")
    objectives = [
        newton.Objective(*penalty, *class_weights)
        for penalty in ((1, 0), (2, 0.5), (2, 1), (0.01, 1))
    ]
    inputs, labels = build_design_matrix(training_set)
    for objective, weights in zip(
        objectives, newton.fit(training_set, objectives), strict=True
    ):
        log_odds = inputs @ weights
        row_weights = objective.c * np.where(labels, *class_weights)
        coefs = weights[:-1]
        penalty = (
            objective.l1_ratio * np.abs(coefs).sum()
            + (1 - objective.l1_ratio) * coefs @ coefs / 2
        )
        primal_value = (
            row_weights @ (np.logaddexp(0, log_odds) - labels * log_odds) + penalty
        )

        # The dual objective at the residuals is a lower bound on the minimum.
        residuals = 1 / (1 + np.exp(-log_odds)) - labels
        abs_gradient = np.abs((row_weights * residuals) @ inputs[:, :-1])
        if objective.l1_ratio == 1:
            residuals = residuals / max(abs_gradient.max(), 1)
            conjugate = 0
        else:
            conjugate = (
                np.maximum(abs_gradient - objective.l1_ratio, 0) ** 2
            ).sum() / (2 * (1 - objective.l1_ratio))
        probs = residuals + labels
        dual_value = (
            -row_weights @ (probs * np.log(probs) + (1 - probs) * np.log1p(-probs))
            - conjugate
        )
        assert primal_value == pytest.approx(dual_value, rel=1e-4), objective


@pytest.mark.parametrize("l1_ratio", ["0", "0.5", "1"])
def test_dense_block_size_does_not_affect_predictions(splits, monkeypatch, l1_ratio):
    overrides = {"c": "0.02", "l1_ratio": l1_ratio}
    expected = probabilities(
        ChurnModel.fit("logistic", splits.training_set, overrides), splits.validation
    )
    monkeypatch.setattr(newton, "DENSE_INPUTS", 3)
    actual = probabilities(
        ChurnModel.fit("logistic", splits.training_set, overrides), splits.validation
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_exported_terms_reproduce_fitted_model_scores(spark, splits, awkward):
    model = ChurnModel.fit("logistic", splits.training_set)
    scored_df = model.score(
        featurize(read_table(spark, awkward, "subscribers"))
    ).withColumnRenamed("churn_prob", "fitted")
    fitted, exported = zip(
        *LinearModel.load(model.terms())
        .score(scored_df)
        .select("fitted", "churn_prob")
        .collect()
    )
    assert exported == pytest.approx(fitted, abs=1e-12)


@pytest.mark.parametrize("family", FAMILIES)
def test_each_family_trains_reproducibly_and_round_trips_through_storage(
    spark, splits, tmp_path, family
):
    # Observing metrics makes the session unserializable; scoring must still work.
    observe_digest(splits.test)[0].count()
    overrides = SMALL_ENSEMBLE_PARAMS.get(family)
    model = ChurnModel.fit(family, splits.training_set, overrides)
    scored = model.score(splits.validation).collect()
    metrics = compute_reference_metrics(
        (row.churn_prob, row.churn == "Yes") for row in scored
    )
    assert metrics["auc_roc"] > 0.75 and metrics["recall_pos"] > 0.6
    assert model.evaluate(splits.validation) == pytest.approx(metrics)

    expected = pytest.approx(
        {row.customer_id: row.churn_prob for row in scored}, abs=1e-9
    )
    refitted = ChurnModel.fit(
        family, TrainingSet(splits.train.repartition(5)), overrides
    )
    assert probabilities(refitted, splits.validation) == expected
    assert (
        probabilities(
            ChurnModel.load(spark, model.save(str(tmp_path / "model"))),
            splits.validation,
        )
        == expected
    )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_shared_ensemble_fit_matches_standalone_fits(splits, monkeypatch, name):
    monkeypatch.setattr(Forest, "trees_per_block", 2)
    family = FAMILIES[name]
    sampling = {"row_share": "0.8", "input_share": "0.7"} if name == "boosted" else {}
    variants = [
        family.settings({"trees": num_trees, "max_depth": 3, **sampling})
        for num_trees in (3, 4, 6)
    ]
    for shared in ChurnModel.fit_all(family, splits.training_set, variants)[:2]:
        standalone = ChurnModel.fit(name, splits.training_set, shared.settings)
        assert probabilities(shared, splits.validation) == pytest.approx(
            probabilities(standalone, splits.validation)
        )


@pytest.mark.parametrize(
    "name, estimator", [("forest", RandomForestClassifier), ("boosted", GBTClassifier)]
)
def test_node_table_scores_match_source_mllib_model(
    splits, monkeypatch, name, estimator
):
    mllib_models, original_fit = [], estimator.fit
    monkeypatch.setattr(
        estimator,
        "fit",
        lambda self, df: mllib_models.append(original_fit(self, df)) or mllib_models[0],
    )
    model = ChurnModel.fit(name, splits.training_set, {"trees": "7", "max_depth": "9"})
    encoded_df = model.preprocessor.with_vector(
        model.preprocessor.encode(splits.validation)
    )
    for vector, probability in encoded_df.select("inputs", model.probability).collect():
        assert probability == pytest.approx(
            mllib_models[0].predictProbability(vector)[1], abs=1e-12
        )


def test_forests_are_pruned_to_max_depth_and_min_split(splits):
    variants = [
        FAMILIES["forest"].settings({"trees": 4} | overrides)
        for overrides in ({}, {"max_depth": 3}, {"min_split": 90})
    ]
    unpruned, depth_pruned, split_pruned = ChurnModel.fit_all(
        FAMILIES["forest"], splits.training_set, variants
    )
    standalone = ChurnModel.fit("forest", splits.training_set, depth_pruned.settings)
    assert probabilities(depth_pruned, splits.validation) == pytest.approx(
        probabilities(standalone, splits.validation)
    )
    for model, min_split_range in (
        (unpruned, range(10, 90)),
        (split_pruned, range(90, 200)),
    ):
        nodes = model.classifier.to_pylist()
        assert (
            min(node["rows"] for node in nodes if node["left"] >= 0) in min_split_range
        )
        assert min(node["rows"] for node in nodes) < 45


@pytest.mark.parametrize(
    "distinct, copies, wanted", [(3000, 0, 50), (100, 2900, 50), (40, 0, 30), (0, 0, 5)]
)
def test_sample_rows_matches_top_n_of_full_hash_sort(spark, distinct, copies, wanted):
    ids = sorted(
        map(str, range(distinct)),
        key=lambda customer_id: hashlib.md5(f"{customer_id}|7".encode()).hexdigest(),
    )
    ids = [None, *ids, *ids[-1:] * copies]
    df = make_dataframe(
        spark,
        ({"customer_id": customer_id} for customer_id in reversed(ids)),
        "customer_id string",
    ).repartition(5)
    assert [
        row.customer_id for row in sample_rows(df, len(ids), wanted, seed=7).collect()
    ] == ids[:wanted]


def test_sample_rows_sorts_by_precomputed_hash(spark):
    sample_df = sample_rows(
        spark.range(3000).selectExpr("string(id) AS customer_id"), 3000, 50
    )
    (sort_line,) = (
        line
        for line in get_physical_plan(sample_df).splitlines()
        if "NULLS FIRST" in line
    )
    assert "md5" not in sort_line and sample_df.columns == ["customer_id"]


def test_equivalent_settings_share_a_model_key(splits):
    variants = [
        {},
        {"max_depth": "30"},
        {"min_split": "10"},
        {"max_rows": "9999"},
        {"min_split": "11"},
    ]
    keys = [
        Trial("forest", "grid", settings).model_key(splits.training_set)
        for settings in variants
    ]
    assert keys[0] == keys[1] == keys[2] == keys[3] != keys[4]


def test_invalid_training_inputs_and_missing_model_raise(spark, splits, tmp_path):
    with pytest.raises(ValueError, match="Unknown model family"):
        ChurnModel.fit("oracle", splits.training_set)
    with pytest.raises(ValueError, match="Unknown settings"):
        ChurnModel.fit("logistic", splits.training_set, {"trees": "3"})
    with pytest.raises(ValueError, match="both classes"):
        TrainingSet(featurize(make_dataframe(spark, [subscriber(1), subscriber(2)])))
    with pytest.raises(ModelUnavailable):
        ChurnModel.load(spark, str(tmp_path))


def test_search_space_generates_grids_sweeps_and_reproducible_unique_samples():
    space = SearchSpace({"logistic": {"c": ["0.1", "1", "10"], "l1_ratio": ["0", "1"]}})
    grid = space.combinations("logistic")
    assert len(grid) == 6 and len(space.grid_trials("logistic")) == 7
    assert sorted(space.draw("logistic", 99), key=str) == sorted(grid, key=str)
    assert (
        space.draw("logistic", 4)
        == space.draw("logistic", 4)
        != space.draw("logistic", 4, seed=1)
    )
    kinds = [trial.kind for trial in space.exploring_trials("logistic", 4)]
    assert kinds == ["default"] + ["univariate"] * 5 + ["random"] * 4


def test_trials_are_ranked_and_metrics_match_standalone_fits(splits, warehouse):
    trials = [
        Trial("logistic", "default"),
        Trial("logistic", "grid", {"c": "0.0001", "l1_ratio": "1"}),
        Trial("boosted", "grid", {"trees": "2", "max_depth": "2"}),
        Trial("boosted", "grid", {"trees": "5", "max_depth": "2"}),
        Trial(
            "forest",
            "grid",
            {
                "trees": "100",
                "max_depth": "2",
                "bootstrap": "false",
                "split_inputs": "all",
            },
        ),
    ]
    results = index_by_key(run_trials(warehouse, splits, trials), "rank")
    ranked = [results[rank] for rank in range(1, len(trials) + 1)]
    assert [row.auc_pr for row in ranked] == sorted(
        (row.auc_pr for row in ranked), reverse=True
    )
    assert (ranked[-1].params, ranked[-1].auc_roc, ranked[-1].best_in_family) == (
        "c=0.0001,l1_ratio=1",
        0.5,
        False,
    )
    assert sorted(row.model_family for row in ranked if row.best_in_family) == sorted(
        FAMILIES
    )
    for row in ranked[:-1]:
        expected = ChurnModel.fit(
            row.model_family, splits.training_set, row.settings
        ).evaluate(splits.validation)
        assert {metric: row[metric] for metric in METRICS} == pytest.approx(expected)


def test_search_skips_trials_already_evaluated_on_same_data(splits, warehouse):
    def run_and_count_total_fits(search_splits: Splits, *c_values: str) -> int:
        trials = [Trial("logistic", "grid", {"c": c}) for c in c_values]
        assert run_trials(warehouse, search_splits, trials).count() == len(trials)
        return warehouse.read(MODEL_METRICS_TABLE).count()

    assert run_and_count_total_fits(splits, "1", "2") == 2
    assert run_and_count_total_fits(splits, "1", "2", "3") == 3
    assert (
        run_and_count_total_fits(Splits(splits.customers.filter("tenure > 1")), "1")
        == 4
    )
