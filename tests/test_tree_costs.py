"""Test that tree training and scoring optimizations reduce work while preserving results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from holdfast.models.classifiers import TreeEnsemble
from holdfast.models.datasets import TrainingSet, with_class_weights
from holdfast.models.families import ESTIMATOR_COLUMNS, FAMILIES
from holdfast.models.model import ChurnModel
from holdfast.models.preprocessing import NO_SLOT
from holdfast.operators.features import featurize
from holdfast.sources.storage import materialize
from tests.awkward_data import make_valid_row
from tests.support import make_dataframe, get_physical_plan


@pytest.fixture(scope="module")
def customers(spark):
    """Build features with synthetic payment methods: 30 with 3 customers each, and 18 single-class ones with 4 to 12.

    Each of the 18 has a unique label and size combination, since floating-point error breaks ties in split gain.
    """
    rng = random.Random(2)
    rare_overrides = [
        {"payment_method": f"rare {churn} {size}", "churn": churn}
        for churn in ("Yes", "No")
        for size in range(4, 13)
        for _ in range(size)
    ]
    all_overrides = (
        rare_overrides + [{"payment_method": f"too rare {i}"} for i in range(30)] * 3
    )
    rows = [make_valid_row(rng, i) for i in range(2500)]
    rows[: len(all_overrides)] = [
        row | overrides for row, overrides in zip(rows, all_overrides)
    ]
    return materialize(featurize(make_dataframe(spark, rows)))


@pytest.fixture(scope="module")
def training(customers) -> TrainingSet:
    return TrainingSet(customers)


@pytest.mark.parametrize(
    "sampling, spared",
    [({}, 39), ({"row_share": "0.8"}, 39), ({"input_share": "0.7"}, 0)],
)
def test_boosted_stumps_match_on_reduced_and_full_features(
    customers, training, monkeypatch, sampling, spared
):
    fitted, original_fit = {}, GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda self, df: fitted.setdefault(self, original_fit(self, df)),
    )
    overrides = {
        "trees": "30",
        "max_depth": "1",
        "learning_rate": "0.3",
        "positive_weight": "2",
        **sampling,
    }
    model = ChurnModel.fit("boosted", training, overrides)
    ((estimator, gbt_model),) = fitted.items()
    assert gbt_model.numFeatures == training.preprocessor.width - spared

    reduced = training.narrowed(training.size, 4)
    split_slots = set(model.classifier["slot"].to_pylist())
    is_paired = reduced.subtracted != NO_SLOT
    assert split_slots & set(reduced.added[is_paired]) and split_slots & set(
        reduced.subtracted[is_paired]
    )
    reference_model = original_fit(estimator, training.weighted(2.0, 1.0))
    sample_df = customers.filter("payment_method LIKE '%rare%' OR tenure % 10 = 0")
    encoded_df = model.preprocessor.with_vector(model.preprocessor.encode(sample_df))
    for vector, probability in encoded_df.select("inputs", model.probability).collect():
        assert probability == pytest.approx(
            reference_model.predictProbability(vector)[1], abs=1e-12
        )


@pytest.mark.parametrize("row_share", [1.0, 0.8])
def test_deeper_trees_on_reduced_features_diverge_only_on_tied_splits(
    spark, customers, training, row_share
):
    def fit_gbt(df):
        params = {
            "maxIter": 20,
            "maxDepth": 2,
            "stepSize": 0.3,
            "minInstancesPerNode": 4,
            "seed": 42,
        }
        model = GBTClassifier(
            subsamplingRate=row_share, **params, **ESTIMATOR_COLUMNS
        ).fit(df)
        nodes = TreeEnsemble.of(spark, model, F.col("gain")).nodes
        gains = np.split(
            nodes["value"].to_numpy(), np.flatnonzero(nodes["is_root"].to_numpy())[1:]
        )
        predictions = [
            [row.prediction for row in tree.transform(df).drop("inputs").collect()]
            for tree in model.trees
        ]
        return model, gains, np.array(predictions)

    reduced = training.narrowed(training.size, 4)
    model, gains, predictions = fit_gbt(with_class_weights(reduced.rows, 2.0, 1.0))
    _, full_gains, full_predictions = fit_gbt(training.weighted(2.0, 1.0))
    for tree_index in range(len(gains)):
        assert sorted(gains[tree_index]) == pytest.approx(
            sorted(full_gains[tree_index]), abs=1e-12
        )
        if predictions[tree_index] != pytest.approx(
            full_predictions[tree_index], abs=1e-9
        ):
            break
    remapped_ensemble = reduced.widen(
        TreeEnsemble.of(spark, model, F.col("prediction"))
    )
    totals = [
        row[0]
        for row in training.preprocessor.encode(customers)
        .select(remapped_ensemble.total())
        .collect()
    ]
    assert sorted(totals) == pytest.approx(sorted(predictions.sum(axis=0)), abs=1e-12)


@pytest.mark.parametrize(
    "name, sizes",
    [("forest", [(5, 0), (5, 12), (5, 3)]), ("boosted", [(2, 6), (5, 6)])],
)
def test_truncated_ensembles_share_traversal_and_match_individual_scores(
    customers, training, name, sizes
):
    family = FAMILIES[name]
    param_grid = [
        family.settings({"trees": num_trees, "max_depth": depth})
        for num_trees, depth in sizes
    ]
    unrelated_model = ChurnModel.fit(
        name, training, {"trees": "3", "max_depth": "4", "max_bins": "5"}, seed=1
    )
    models = [unrelated_model, *ChurnModel.fit_all(family, training, param_grid)]
    encoded_df = training.preprocessor.encode(customers)
    joint_df = encoded_df.select(
        "customer_id",
        F.array(*family.probabilities([model.classifier for model in models])),
    )
    individual_df = encoded_df.select(
        "customer_id", F.array(*(model.probability for model in models))
    )
    assert dict(joint_df.collect()) == dict(individual_df.collect())
    assert (
        get_physical_plan(joint_df.toDF("customer_id", "scores")).count("total(") == 2
    )


def test_tree_training_avoids_many_small_partitions(spark, customers):
    replicated_df = customers.crossJoin(spark.range(12)).withColumn(
        "customer_id", F.concat_ws("-", "customer_id", "id")
    )
    weighted_df = TrainingSet(materialize(replicated_df.drop("id"))).weighted(1, 1)
    assert (weighted_df.count(), weighted_df.rdd.getNumPartitions()) == (30_000, 3)
