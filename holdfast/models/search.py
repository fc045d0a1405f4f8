"""Hyperparameter tuning with grid search, univariate sweeps and seeded random search.

Each trial is fitted the same way as a standalone model of its family and evaluated on the full validation
set. A search never reads the test set or accesses the model registry.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import DEFAULT_SEED
from holdfast.functions.labels import churned
from holdfast.models.datasets import PROVENANCE_FIELDS, Splits, TrainingSet
from holdfast.models.families import EffectiveParams, Settings, get_family
from holdfast.models.model import ChurnModel, Metrics, model_selection_key
from holdfast.models.preprocessing import SCALED_COLUMNS
from holdfast.operators.metrics import METRIC_FIELDS, METRICS, evaluate
from holdfast.operators.studies import describe_settings
from holdfast.parallel import map_concurrently
from holdfast.sources.records import MAX_RECORDS, collect_bounded, records_frame
from holdfast.sources.storage import materialize
from holdfast.sources.warehouse import Warehouse

# (model family, serialized effective params)
ModelKey = tuple[str, str]

# Limit concurrency because each running fit caches its own copy of the training data.
MAX_CONCURRENT_FITS = 12

# Number of random search trials per model family.
RANDOM_BUDGETS = {"logistic": 20, "forest": 40, "boosted": 40}

MODEL_METRICS_TABLE = "measured_models"
MODEL_METRICS_FIELDS = f"model_family string, effective string, seed bigint, {PROVENANCE_FIELDS}, {METRIC_FIELDS}"
RESULT_FIELDS = (
    "model_family string, trial_kind string, swept_param string, params string, settings map<string, string>,"
    f" effective string, seed bigint, {PROVENANCE_FIELDS}, {METRIC_FIELDS}, rank int, best_in_family boolean"
)


@dataclass(frozen=True)
class Trial:
    family: str
    kind: str
    overrides: Settings = field(default_factory=dict)
    swept_param: str | None = None

    @property
    def settings(self) -> dict[str, str]:
        return get_family(self.family).settings(self.overrides)

    def effective(self, training_set: TrainingSet) -> EffectiveParams:
        return get_family(self.family).effective(self.settings, training_set)

    def model_key(self, training_set: TrainingSet) -> ModelKey:
        """Return a deduplication key shared by trials that produce the same model."""
        return self.family, describe_settings(self.effective(training_set))


@dataclass(frozen=True)
class SearchSpace:
    """Candidate hyperparameter values, keyed by model family and param."""

    options: Mapping[str, Mapping[str, Sequence[str]]]

    @classmethod
    def load(cls, search_space: DataFrame, search_kind: str) -> SearchSpace:
        options_df = search_space.filter(
            search_space.search_kind == search_kind
        ).select("model_family", "param", "setting")
        options = {}
        for family, param, value in sorted(
            set(collect_bounded(options_df, "search settings"))
        ):
            options.setdefault(family, {}).setdefault(param, []).append(value)
        return cls(options)

    def combinations(self, family: str) -> list[dict[str, str]]:
        """Return every combination in the family's parameter grid."""
        param_grid = self.options[family]
        if math.prod(map(len, param_grid.values())) > MAX_RECORDS:
            raise ValueError(
                f"The grid of the {family} family has more than {MAX_RECORDS} combinations"
            )
        return [
            dict(zip(param_grid, values)) for values in product(*param_grid.values())
        ]

    def draw(
        self, family: str, budget: int, seed: int = DEFAULT_SEED
    ) -> list[dict[str, str]]:
        """Sample up to `budget` combinations by grid index, without replacement."""
        param_grid = self.options[family]
        grid_size = math.prod(map(len, param_grid.values()))
        samples = []
        for grid_index in random.Random(seed).sample(
            range(grid_size), min(budget, grid_size)
        ):
            combination = {}
            for param, values in param_grid.items():
                grid_index, value_index = divmod(grid_index, len(values))
                combination[param] = values[value_index]
            samples.append(combination)
        return samples

    def grid_trials(self, family: str) -> list[Trial]:
        """Return the default trial and one trial per grid combination."""
        return [
            Trial(family, "default"),
            *(Trial(family, "grid", c) for c in self.combinations(family)),
        ]

    def exploring_trials(
        self, family: str, budget: int, seed: int = DEFAULT_SEED
    ) -> list[Trial]:
        """Return the default trial, a univariate sweep of each param and up to `budget` random trials."""
        sweep_trials = (
            Trial(family, "univariate", {param: value}, param)
            for param, values in self.options[family].items()
            for value in values
        )
        random_trials = (
            Trial(family, "random", combination)
            for combination in self.draw(family, budget, seed)
        )
        return [Trial(family, "default"), *sweep_trials, *random_trials]


def _load_cached_metrics(
    warehouse: Warehouse, run_metadata: Mapping[str, Any]
) -> dict[ModelKey, Metrics]:
    """Load the metrics saved by previous searches with the same seed and data."""
    if not warehouse.exists(MODEL_METRICS_TABLE):
        return {}
    rows = collect_bounded(
        warehouse.matching(MODEL_METRICS_TABLE, run_metadata), "measured models"
    )
    return {
        (row.model_family, row.effective): {name: row[name] for name in METRICS}
        for row in rows
    }


def _group_trials(
    trials: Sequence[Trial], training_set: TrainingSet
) -> list[list[Trial]]:
    """Deduplicate trials by model key and group those that share training work.

    Groups with the most sequential jobs come first to avoid stragglers.
    """
    unique_trials = {trial.model_key(training_set): trial for trial in trials}.values()
    groups = defaultdict(list)
    for trial in sorted(
        unique_trials,
        key=lambda t: -get_family(t.family).serial_steps(t.effective(training_set)),
    ):
        groups[
            get_family(trial.family).shared_work(trial.effective(training_set))
        ].append(trial)
    return list(groups.values())


def _evaluate_trials(
    warehouse: Warehouse, splits: Splits, trials: Sequence[Trial], seed: int
) -> None:
    """Fit and evaluate trial groups concurrently, saving each group's metrics as soon as it completes."""
    training_set = splits.training_set
    encoded_df = training_set.preprocessor.encode(splits.validation)
    validation_df = materialize(
        encoded_df.select(churned().alias("positive"), *SCALED_COLUMNS, "active_slots")
    )

    def evaluate_group(group: Sequence[Trial]) -> None:
        family = get_family(group[0].family)
        models = ChurnModel.fit_all(
            family, training_set, [trial.settings for trial in group], seed
        )
        probabilities = F.array(
            *family.probabilities([model.classifier for model in models])
        )
        scores_df = validation_df.select(
            "positive", F.posexplode(probabilities).alias("model", "churn_prob")
        )
        records = [
            {
                "model_family": group[0].family,
                "effective": describe_settings(
                    group[metrics.model].effective(training_set)
                ),
                "seed": seed,
                **splits.provenance,
                **metrics.asDict(),
            }
            for metrics in collect_bounded(evaluate(scores_df, ["model"]), "models")
        ]
        warehouse.record(MODEL_METRICS_TABLE, records, MODEL_METRICS_FIELDS)

    map_concurrently(
        warehouse.spark,
        evaluate_group,
        _group_trials(trials, training_set),
        MAX_CONCURRENT_FITS,
    )


def run_trials(
    warehouse: Warehouse,
    splits: Splits,
    trials: Sequence[Trial],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the trials and return one RESULT_FIELDS row for each, ranked by `model_selection_key`.

    `effective` holds the params passed to the estimator. Models with metrics already in the warehouse are
    not refitted, so an interrupted search resumes where it stopped.
    """
    run_metadata = {"seed": seed, **splits.provenance}
    if not run_metadata["validation_rows"]:
        raise ValueError("There are no validation rows to judge the trials on")
    training_set, metrics = splits.training_set, _load_cached_metrics(
        warehouse, run_metadata
    )
    if pending := [
        trial for trial in trials if trial.model_key(training_set) not in metrics
    ]:
        _evaluate_trials(warehouse, splits, pending, seed)
        metrics = _load_cached_metrics(warehouse, run_metadata)

    ranked = sorted(
        trials,
        key=lambda trial: model_selection_key(metrics[trial.model_key(training_set)]),
        reverse=True,
    )
    best_by_family = {trial.family: trial for trial in reversed(ranked)}
    results = (
        {
            "model_family": trial.family,
            "trial_kind": trial.kind,
            "swept_param": trial.swept_param,
            "params": describe_settings(trial.overrides) or "default",
            "settings": trial.settings,
            "effective": describe_settings(trial.effective(training_set)),
            **run_metadata,
            **metrics[trial.model_key(training_set)],
            "rank": rank,
            "best_in_family": trial is best_by_family[trial.family],
        }
        for rank, trial in enumerate(ranked, start=1)
    )
    return records_frame(warehouse.spark, results, RESULT_FIELDS)
