"""Candidate model families and the mapping from their settings to estimator parameters.

Settings are strings, as in the `search_space` table. To add a family, add an instance to FAMILIES.
"""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.models import newton
from holdfast.models.classifiers import TreeEnsemble, linear_score, totals
from holdfast.models.datasets import LABEL, WEIGHT, TrainingSet, with_class_weights
from holdfast.models.preprocessing import INPUTS
from holdfast.operators.scoring import logistic
from holdfast.parallel import map_concurrently
from holdfast.session import use_small_broadcast_blocks
from holdfast.sources.records import typed_literal

Settings = Mapping[str, str]
EffectiveParams = dict[str, Any]

ESTIMATOR_COLUMNS = {"featuresCol": INPUTS, "labelCol": LABEL, "weightCol": WEIGHT}
# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30
# Trees are fitted on a stratified sample of at most `max_rows` rows, because a deep model's size grows with the row
# count. Numeric features split only at the edges of `max_bins` quantile bins, which Spark estimates from ~10,000 rows.
TREE_BOUNDS = {"max_rows": "100000", "max_bins": "32"}


class ModelFamily(ABC):
    """Base class for fitting and scoring classifiers, each stored as an Arrow table of fitted parameters."""

    name: str
    defaults: Settings

    def settings(self, overrides: Settings | None = None) -> dict[str, str]:
        """Return the default settings with the overrides applied."""
        overrides = {
            param: str(setting) for param, setting in (overrides or {}).items()
        }
        if unknown := overrides.keys() - self.defaults.keys():
            raise ValueError(
                f"Unknown settings for the {self.name} family: {sorted(unknown)}"
            )
        return {**self.defaults, **overrides}

    @abstractmethod
    def effective(self, settings: Settings, training: TrainingSet) -> EffectiveParams:
        """Resolve settings to estimator parameters, including the `rows` count. Equal parameters give equal models."""

    @abstractmethod
    def shared_work(self, params: EffectiveParams) -> Hashable:
        """Return a grouping key for models that can be trained in a single `fit` call."""

    @abstractmethod
    def fit(
        self, training: TrainingSet, param_sets: Sequence[EffectiveParams], seed: int
    ) -> list[pa.Table]:
        """Fit one classifier per parameter set. All sets must have the same `shared_work` key."""

    @abstractmethod
    def probabilities(self, classifiers: Sequence[pa.Table]) -> list[Column]:
        """Return each classifier's churn probability column for encoded rows.

        When selected together, the columns share computation where possible.
        """

    def probability(self, classifier: pa.Table) -> Column:
        """Return the churn probability column for encoded rows."""
        return self.probabilities([classifier])[0]

    def serial_steps(self, params: EffectiveParams) -> int:
        """Estimate the number of sequential Spark jobs in a fit."""
        return 10


class Logistic(ModelFamily):
    """Minimizes c * weighted log loss + l1_ratio * |w| + (1 - l1_ratio) * |w|^2 / 2 over all training rows."""

    name = "logistic"
    defaults = {"c": "1", "l1_ratio": "0", "class_weight": "balanced"}

    def effective(self, settings: Settings, training: TrainingSet) -> EffectiveParams:
        return {
            "rows": training.size,
            "class_weights": training.class_weights(settings["class_weight"]),
            "c": float(settings["c"]),
            "l1_ratio": float(settings["l1_ratio"]),
        }

    def shared_work(self, params: EffectiveParams) -> Hashable:
        return self.name

    def fit(
        self, training: TrainingSet, param_sets: Sequence[EffectiveParams], seed: int
    ) -> list[pa.Table]:
        objectives = [
            newton.Objective(p["c"], p["l1_ratio"], *p["class_weights"])
            for p in param_sets
        ]
        return [
            pa.table({"weight": weights})
            for weights in newton.fit(training, objectives)
        ]

    def probabilities(self, classifiers: Sequence[pa.Table]) -> list[Column]:
        return [logistic(linear_score(classifier)) for classifier in classifiers]


def _drop_params(params: EffectiveParams, *names: str) -> EffectiveParams:
    return {name: value for name, value in params.items() if name not in names}


def _fit(estimator: Estimator, train_df: DataFrame) -> Model:
    use_small_broadcast_blocks(train_df.sparkSession)
    return estimator.fit(train_df)


def _tree_settings(settings: Settings, training: TrainingSet) -> EffectiveParams:
    return {
        "rows": min(int(settings["max_rows"]), training.size),
        "maxBins": int(settings["max_bins"]),
        "maxDepth": (
            MAX_TREE_DEPTH
            if settings["max_depth"] == "none"
            else int(settings["max_depth"])
        ),
    }


class Forest(ModelFamily):
    """A random forest, trained with Spark ML as independent blocks of trees in parallel.

    Spark plans each level of a forest in a single thread, which is slow for deep forests with many nodes; blocks
    parallelize that work. Trees are built top-down, so forests that differ only in `trees`, `max_depth` and
    `min_split` are pruned from the same fitted forest.
    """

    name = "forest"
    defaults = {
        "trees": "300",
        "max_depth": "none",
        "min_split": "2",
        "min_leaf": "5",
        "split_inputs": "sqrt",
        "impurity": "gini",
        "bootstrap": "true",
        "class_weight": "balanced",
        **TREE_BOUNDS,
    }
    trees_per_block = 50
    # Limit concurrency, because each running block caches its own copy of the training data.
    _running_blocks = threading.BoundedSemaphore(6)

    def effective(self, settings: Settings, training: TrainingSet) -> EffectiveParams:
        bootstrap = settings["bootstrap"].lower() == "true"
        min_leaf = int(settings["min_leaf"])
        return _tree_settings(settings, training) | {
            "class_weights": training.class_weights(settings["class_weight"]),
            # Without row or feature sampling, all trees would be identical.
            "numTrees": (
                int(settings["trees"])
                if bootstrap or settings["split_inputs"] != "all"
                else 1
            ),
            "min_split": max(int(settings["min_split"]), 2 * min_leaf),
            "minInstancesPerNode": min_leaf,
            "featureSubsetStrategy": settings["split_inputs"],
            "impurity": settings["impurity"],
            "bootstrap": bootstrap,
        }

    def shared_work(self, params: EffectiveParams) -> Hashable:
        return (
            self.name,
            *_drop_params(params, "numTrees", "maxDepth", "min_split").values(),
        )

    def fit(
        self, training: TrainingSet, param_sets: Sequence[EffectiveParams], seed: int
    ) -> list[pa.Table]:
        deepest = max(param_sets, key=lambda params: params["maxDepth"])
        train_df = training.weighted(*deepest["class_weights"], deepest["rows"], seed)

        def split_into_blocks(params: EffectiveParams) -> list[range]:
            tree_ids = range(params["numTrees"])
            return [
                tree_ids[start : start + self.trees_per_block]
                for start in tree_ids[:: self.trees_per_block]
            ]

        def fit_block(block: range) -> TreeEnsemble:
            estimator = RandomForestClassifier(
                **_drop_params(
                    deepest, "rows", "class_weights", "min_split", "numTrees"
                ),
                numTrees=len(block),
                # Spark adds the partition index to the seed, so block seeds must be far apart.
                seed=seed + (block.start << 24),
                # Avoid sending the whole forest to every task at each level.
                cacheNodeIds=True,
                checkpointInterval=5,
                **ESTIMATOR_COLUMNS,
            )
            retained, churned = (F.col("impurityStats")[label] for label in (0, 1))
            with self._running_blocks:
                return TreeEnsemble.of(
                    train_df.sparkSession,
                    _fit(estimator, train_df),
                    churned / (retained + churned),
                )

        blocks = list(
            {block for params in param_sets for block in split_into_blocks(params)}
        )
        fitted = dict(
            zip(blocks, map_concurrently(train_df.sparkSession, fit_block, blocks))
        )

        def build_forest(params: EffectiveParams) -> pa.Table:
            forest = TreeEnsemble.joined([fitted[b] for b in split_into_blocks(params)])
            depth = params["maxDepth"]
            return (
                forest.cut(params["numTrees"], depth, params["min_split"])
                .decisive(depth)
                .nodes
            )

        return [build_forest(params) for params in param_sets]

    def probabilities(self, classifiers: Sequence[pa.Table]) -> list[Column]:
        forests = [TreeEnsemble(classifier) for classifier in classifiers]
        return [total / forest.count for forest, total in zip(forests, totals(forests))]


class GradientBoostedTrees(ModelFamily):
    """Spark ML's gradient-boosted trees with logistic loss. A model with fewer trees is a prefix of a larger one.

    `min_leaf_weight`, `leaf_penalty` and `min_gain` are defined in terms of the loss Hessian, which first-order
    boosting doesn't compute. They are converted using the maximum per-row Hessian, 1/4: the weight to a minimum leaf
    size, the penalty to the shrinkage of an average leaf, and the gain to a per-row gain at the root.
    `input_share` applies per split.
    """

    name = "boosted"
    defaults = {
        "trees": "300",
        "max_depth": "5",
        "learning_rate": "0.075",
        "row_share": "1",
        "input_share": "1",
        "min_leaf_weight": "1",
        "min_gain": "0",
        "leaf_penalty": "0",
        "positive_weight": "balanced",
        **TREE_BOUNDS,
    }
    row_curvature = 0.25

    def effective(self, settings: Settings, training: TrainingSet) -> EffectiveParams:
        tree_params = _tree_settings(settings, training)
        weight = settings["positive_weight"]
        root_weight = self.row_curvature * tree_params["rows"]
        shrinkage = (
            1
            + float(settings["leaf_penalty"])
            * 2 ** tree_params["maxDepth"]
            / root_weight
        )
        return tree_params | {
            "class_weights": (
                (
                    training.negatives / training.positives
                    if weight == "balanced"
                    else float(weight)
                ),
                1.0,
            ),
            "maxIter": int(settings["trees"]),
            "stepSize": float(settings["learning_rate"]) / shrinkage,
            "subsamplingRate": float(settings["row_share"]),
            "featureSubsetStrategy": str(float(settings["input_share"])),
            "minInstancesPerNode": max(
                1, math.ceil(float(settings["min_leaf_weight"]) / self.row_curvature)
            ),
            "minInfoGain": 2 * float(settings["min_gain"]) / root_weight,
        }

    def shared_work(self, params: EffectiveParams) -> Hashable:
        return self.name, *_drop_params(params, "maxIter").values()

    def serial_steps(self, params: EffectiveParams) -> int:
        return params["maxIter"] * params["maxDepth"]

    def fit(
        self, training: TrainingSet, param_sets: Sequence[EffectiveParams], seed: int
    ) -> list[pa.Table]:
        largest = max(param_sets, key=self.serial_steps)

        def fit_ensemble(train_df: DataFrame) -> TreeEnsemble:
            estimator = GBTClassifier(
                **_drop_params(largest, "rows", "class_weights"),
                seed=seed,
                **ESTIMATOR_COLUMNS,
            )
            model = _fit(estimator, train_df)
            node_value = (
                F.col("prediction")
                * typed_literal(model.treeWeights, "array<double>")[F.col("treeID")]
            )
            return TreeEnsemble.of(train_df.sparkSession, model, node_value)

        # Feature subsampling must draw each input separately, so inputs can't be bundled.
        if float(largest["featureSubsetStrategy"]) < 1:
            ensemble = fit_ensemble(
                training.weighted(*largest["class_weights"], largest["rows"], seed)
            )
        else:
            reduced = training.narrowed(
                largest["rows"], largest["minInstancesPerNode"], seed
            )
            ensemble = reduced.widen(
                fit_ensemble(
                    with_class_weights(reduced.rows, *largest["class_weights"])
                )
            )
        return [ensemble.cut(p["maxIter"], p["maxDepth"]).nodes for p in param_sets]

    def probabilities(self, classifiers: Sequence[pa.Table]) -> list[Column]:
        # Spark's margin is half the log-odds.
        return [
            logistic(2 * total)
            for total in totals(
                [TreeEnsemble(classifier) for classifier in classifiers]
            )
        ]


# In order of preference when candidates tie.
FAMILIES: dict[str, ModelFamily] = {
    family.name: family for family in (Logistic(), Forest(), GradientBoostedTrees())
}


def get_family(name: str) -> ModelFamily:
    if name not in FAMILIES:
        raise ValueError(
            f"Unknown model family {name!r}; the families are {list(FAMILIES)}"
        )
    return FAMILIES[name]
