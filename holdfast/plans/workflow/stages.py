"""Churn workflow stages. They exchange data only through the warehouse, so each can run independently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, require_columns
from holdfast.functions.labels import DECISION_THRESHOLD
from holdfast.models import release, tracking
from holdfast.models.datasets import Splits
from holdfast.models.families import Logistic, Settings
from holdfast.operators import splitting
from holdfast.operators.cleaning import CLEANING_STEPS
from holdfast.operators.explaining import Explainer
from holdfast.operators.features import (
    DERIVED_FEATURES,
    FEATURE_TABLE_COLUMNS,
    add_features,
)
from holdfast.operators.quality import APPROVED, QualityGateError
from holdfast.operators.scoring import LinearModel, predictions
from holdfast.operators.splitting import TEST, TRAIN, VALIDATION
from holdfast.parallel import run_concurrently
from holdfast.plans.inputs import production_model
from holdfast.plans.intake.jobs import approved_rows, deliveries_digest
from holdfast.session import fully_compiled
from holdfast.sources.digests import Digest, digest
from holdfast.sources.predictions import PREDICTIONS, publish_predictions
from holdfast.sources.tables import table_path
from holdfast.sources.warehouse import MissingTable, Warehouse

STAGE_LOG = "stage_log"
STAGE_LOG_FIELDS = (
    "stage string, stage_no int, call_no int, rows_in bigint, rows_out bigint"
)


class UnknownStage(ValueError):
    """Raised when a requested stage is not part of the workflow."""


@dataclass(frozen=True)
class Context:
    """Shared context passed to each stage. `overrides` holds training settings by model family."""

    warehouse: Warehouse
    data_dir: str
    trains_own_model: bool
    overrides: Mapping[str, Settings] | None

    def stored(self, name: str) -> DataFrame:
        """Read an upstream stage's table. Raises if its row count differs from the count recorded on write."""
        df = self.warehouse.read(name)
        expected_count = self.warehouse.digest(name).rows
        if (actual_count := df.count()) != expected_count:
            raise MissingTable(
                f"Table '{name}' has {actual_count} of the {expected_count} rows that were written"
            )
        return df

    @cached_property
    def splits(self) -> Splits:
        """The stored splits, cached so that stages in one run share their digests, preprocessing and encoded rows."""
        return Splits(self.stored("splits"))

    def digests(self, *names: str) -> dict[str, Digest]:
        return {name: self.warehouse.digest(name) for name in names}

    def model(self) -> tuple[LinearModel, str]:
        """Return the model used by the explain and predict stages, and its source path."""
        if self.trains_own_model:
            model = LinearModel.load(self.stored(release.PRODUCTION_TERMS))
            return (
                model,
                release.selections(self.warehouse, Logistic.name)[-1].export_path,
            )
        return production_model(self.warehouse.spark, self.data_dir), table_path(
            self.data_dir, "model_terms"
        )


@dataclass(frozen=True)
class Outcome:
    """Digests of a stage's inputs and outputs. The primary table comes first in each mapping."""

    inputs: Mapping[str, Digest]
    outputs: Mapping[str, Digest]
    details: Mapping[str, Any] = field(default_factory=dict)


def clean(context: Context) -> Outcome:
    warehouse = context.warehouse
    approved_df = approved_rows(warehouse, context.data_dir)
    input_digest = deliveries_digest(warehouse)
    if (
        context.trains_own_model
        and warehouse.read("file_verdicts")
        .filter(F.col("status") == APPROVED)
        .isEmpty()
    ):
        raise QualityGateError(
            "No delivered file was approved; the reasons are in file_verdicts"
        )
    warehouse.publish("cleaned", approved_df.drop("file_id"), traced=True)
    return Outcome(
        {"extract_files": input_digest},
        context.digests("cleaned"),
        {"steps": CLEANING_STEPS},
    )


def features(context: Context) -> Outcome:
    cleaned_df = context.stored("cleaned")
    require_columns(cleaned_df.columns, COLUMNS)
    context.warehouse.publish("features", add_features(cleaned_df), traced=True)
    return Outcome(
        context.digests("cleaned"),
        context.digests("features"),
        {"features": DERIVED_FEATURES},
    )


def split(context: Context) -> Outcome:
    warehouse = context.warehouse
    features_df = context.stored("features")
    require_columns(features_df.columns, FEATURE_TABLE_COLUMNS, ordered=True)
    deduped_df = splitting.deduplicate_customers(features_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "splits", splitting.stratify(deduped_df), partition_by="split", traced=True
        ),
        lambda: warehouse.publish(
            "split_dropped",
            splitting.dropped_rows(features_df, deduped_df),
            traced=True,
        ),
    )
    output_digests = context.digests("splits", "split_dropped")
    return Outcome(
        context.digests("features"), output_digests, splitting.DEFAULT_PLAN.describe()
    )


def _model_stage_result(
    context: Context, splits: Splits, split_names: Sequence[str], log_table: str
) -> Outcome:
    """Build the result of a stage that reads the named splits and appends to a log table."""
    records_df = context.warehouse.read(log_table).select(
        F.to_json(F.struct("*")).alias("record")
    )
    return Outcome(
        {name: splits.digests[name] for name in split_names},
        {log_table: digest(records_df)},
    )


def train(context: Context) -> Outcome:
    splits = context.splits
    if not tracking.candidates_are_current(
        context.warehouse, splits, context.overrides
    ):
        tracking.train_candidates(context.warehouse, splits, context.overrides)
    return _model_stage_result(
        context, splits, [TRAIN, VALIDATION], tracking.EXPERIMENTS
    )


def track(context: Context) -> Outcome:
    splits = context.splits
    families = [
        record.model_family
        for record in tracking.register_candidates(context.warehouse)
    ]
    tracking.check_reload(context.warehouse, splits.validation, families)
    return _model_stage_result(context, splits, [VALIDATION], tracking.RELOAD_CHECKS)


def select(context: Context) -> Outcome:
    splits = context.splits
    release.select_and_promote(context.warehouse, splits)
    return _model_stage_result(context, splits, [TEST], release.SELECTIONS)


def adopt(context: Context) -> Outcome:
    warehouse = context.warehouse
    splits = context.splits
    # The explainer only supports logistic models, so that family needs a champion even if another was selected.
    if (
        not warehouse.exists(release.SELECTIONS)
        or release.selections(warehouse)[-1].model_family != Logistic.name
    ):
        release.select_and_promote(warehouse, splits, Logistic.name)
    release.challenge(warehouse, splits, context.stored("features"))
    return _model_stage_result(context, splits, [TRAIN, VALIDATION], release.DECISIONS)


def explain(context: Context) -> Outcome:
    warehouse = context.warehouse
    validation_df = splitting.only(VALIDATION, context.stored("splits"))
    model, model_path = context.model()
    explainer, input_digest = run_concurrently(
        warehouse.spark,
        lambda: Explainer.fit(model, validation_df),
        lambda: digest(validation_df),
    )
    warehouse.publish(
        "feature_importance", explainer.importance(validation_df), traced=True
    )
    details = {"model": model_path, "background_rows": explainer.background_rows}
    return Outcome(
        {VALIDATION: input_digest}, context.digests("feature_importance"), details
    )


def predict(context: Context) -> Outcome:
    model, model_path = context.model()
    churn_rate = publish_predictions(
        context.warehouse, predictions(model.score(context.stored("features")))
    )
    details = {
        "model": model_path,
        "threshold": DECISION_THRESHOLD,
        "predicted_churn_rate": churn_rate,
    }
    return Outcome(context.digests("features"), context.digests(PREDICTIONS), details)


Stage = Callable[[Context], Outcome]

# Full workflow, including training a model on the delivered files.
REBUILD_STAGES: tuple[Stage, ...] = (
    clean,
    features,
    split,
    train,
    track,
    select,
    adopt,
    explain,
    predict,
)
# Scoring workflow: skips training and uses the exported model in `model_terms`.
RESCORE_STAGES: tuple[Stage, ...] = (clean, features, split, explain, predict)


@fully_compiled
def run_stages(
    spark: SparkSession,
    data_dir: str,
    out: str,
    names: Sequence[str] | None = None,
    workflow: Sequence[Stage] = REBUILD_STAGES,
    overrides: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Run the named stages (all by default) in workflow order and return the stage log."""
    stage_names = [stage.__name__ for stage in workflow]
    if unknown_names := [name for name in names or [] if name not in stage_names]:
        raise UnknownStage(
            f"Unknown stages {unknown_names}; the stages are {stage_names}"
        )

    warehouse = Warehouse(spark, out)
    context = Context(warehouse, data_dir, train in workflow, overrides)
    call_no = 1 + (
        warehouse.read(STAGE_LOG).agg(F.max("call_no")).first()[0]
        if warehouse.exists(STAGE_LOG)
        else 0
    )
    for stage_no, (name, stage) in enumerate(zip(stage_names, workflow), start=1):
        if not names or name in names:
            _log_stage(
                warehouse,
                {"stage": name, "stage_no": stage_no, "call_no": call_no},
                stage(context),
            )
    return warehouse.read(STAGE_LOG)


def _log_stage(warehouse: Warehouse, entry: dict[str, Any], result: Outcome) -> None:
    rows_in, rows_out = (
        next(iter(digests.values())).rows for digests in (result.inputs, result.outputs)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.log_lineage(
            entry["stage"], result.inputs, result.outputs, **result.details
        ),
        lambda: warehouse.record(
            STAGE_LOG,
            [{**entry, "rows_in": rows_in, "rows_out": rows_out}],
            STAGE_LOG_FIELDS,
        ),
    )
