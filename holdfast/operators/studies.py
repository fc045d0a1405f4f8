"""Model selection and registry decisions computed from the trials and events of multiple studies.

Study sizes are heavily skewed, so trials and events are always aggregated before being joined to a table
with one row per study, and no window is partitioned by study.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import json_text
from holdfast.functions.labels import case_when
from holdfast.functions.numbers import finite_or_null, is_finite
from holdfast.functions.planning import computed_once
from holdfast.operators.metrics import is_improvement
from holdfast.sources.records import records_array

STUDY = "study_id"
FAMILY = "model_family"
VERSION = "version_no"
TRIAL = "trial_id"
REGISTER = "register"
PROMOTE = "promote"
ARCHIVE = "archive"
DISCARD = "discard"
DATA_DIGESTS = ["train_sha256", "validation_sha256"]


def _is_event_kind(kind: str) -> Column:
    return F.col("event_kind") == kind


def _event_order(kind: str) -> Column:
    """Return a chronological sort key for events of `kind`. Others get null, which min_by and max_by ignore."""
    return F.when(_is_event_kind(kind), F.struct("event_at", "event_id"))


def _has_finite_metrics() -> Column:
    return F.coalesce(
        is_finite("metrics.auc_pr") & is_finite("metrics.recall_pos"), F.lit(False)
    )


def usable_trials(trials: DataFrame) -> DataFrame:
    """Filter to trials with finite selection metrics and flatten those into `auc_pr` and `recall_pos`."""
    return (
        trials.filter(_has_finite_metrics())
        .select("*", "metrics.auc_pr", "metrics.recall_pos")
        .drop("metrics")
    )


def _best(*columns: str) -> Column:
    """Build an aggregate selecting the best trial by average precision, then recall, then lowest trial ID."""
    sort_key = F.struct("auc_pr", "recall_pos", F.bitwise_not(TRIAL))
    return F.max_by(F.struct(TRIAL, *columns, "auc_pr", "recall_pos"), sort_key).alias(
        "best"
    )


def best_trials(trials: DataFrame) -> DataFrame:
    """Return the best trial per study, family and swept parameter, with its gain over the family's default."""
    kind = F.col("trial_kind")
    param = F.col("swept_param")
    valid_trials = usable_trials(trials).withColumn(
        "swept_param", F.when(kind == "univariate", param)
    )
    scope = (
        F.when(F.grouping(FAMILY) == 1, "study")
        .when(F.grouping(param) == 1, "family")
        .otherwise("param")
    )
    best_by_scope = (
        valid_trials.withColumn("trial_family", F.col(FAMILY))
        .groupingSets(
            [[STUDY], [STUDY, FAMILY], [STUDY, FAMILY, param]], STUDY, FAMILY, param
        )
        .agg(scope.alias("scope"), F.count("*").alias("trials"), _best("trial_family"))
        .filter((F.col("scope") != "param") | param.isNotNull())
        .withColumn(FAMILY, F.col("best.trial_family"))
    )
    baselines = (
        valid_trials.filter(kind == "default")
        .groupBy(STUDY, FAMILY)
        .agg(F.max("auc_pr").alias("default"))
    )
    return best_by_scope.join(baselines, [STUDY, FAMILY], "left").select(
        STUDY,
        "scope",
        FAMILY,
        param,
        "trials",
        f"best.{TRIAL}",
        "best.auc_pr",
        "best.recall_pos",
        (F.col("best.auc_pr") - F.col("default")).alias("gain"),
    )


def select_winners(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Select each study's best default trial and the latest unarchived version of its family to promote."""
    candidates = usable_trials(trials).filter(F.col("trial_kind") == "default")
    winners = candidates.groupBy(STUDY).agg(_best(FAMILY)).select(STUDY, "best.*")

    version_events = events.filter(F.col(VERSION).isNotNull())
    archived = (
        version_events.filter(_is_event_kind(ARCHIVE))
        .select(STUDY, VERSION, F.lit(True).alias("archived"))
        .distinct()
    )
    latest_version = F.max(F.when(F.col("archived").isNull(), F.col(VERSION)))
    family_versions = (
        version_events.filter(_is_event_kind(REGISTER))
        .select(STUDY, FAMILY, VERSION)
        .distinct()
        .join(archived, [STUDY, VERSION], "left")
        .groupBy(STUDY, FAMILY)
        .agg(
            latest_version.alias(VERSION),
            F.when(latest_version.isNull(), "all_archived")
            .otherwise("promoted")
            .alias("outcome"),
        )
    )
    return (
        winners.join(family_versions, [STUDY, FAMILY], "left")
        .fillna("unregistered", "outcome")
        .select(*winners.columns, VERSION, "outcome")
    )


def version_states(
    events: DataFrame,
    registry_col: str = STUDY,
    detail_cols: Sequence[str] = (FAMILY, TRIAL),
) -> DataFrame:
    """Return the state of every registered version. Version numbers are scoped to `registry_col`.

    The values of `detail_cols` come from the version's first registration event.
    """
    version_events = events.filter(F.col(VERSION).isNotNull())
    production_versions = (
        version_events.filter(_is_event_kind(PROMOTE))
        .groupBy(registry_col)
        .agg(
            F.max_by(VERSION, _event_order(PROMOTE)).alias(VERSION),
            F.lit(True).alias("in_production"),
        )
    )
    registration = F.struct(*detail_cols, F.col("event_at").alias("registered_at"))
    return (
        version_events.groupBy(registry_col, VERSION)
        .agg(
            F.min_by(registration, _event_order(REGISTER)).alias("registration"),
            F.count_if(_is_event_kind(PROMOTE)).alias("promotions"),
            F.max(F.when(_is_event_kind(PROMOTE), F.col("event_at"))).alias(
                "last_promoted_at"
            ),
            F.bool_or(_is_event_kind(ARCHIVE)).alias("archived"),
        )
        .filter(F.col("registration").isNotNull())
        .select(
            registry_col,
            VERSION,
            "registration.*",
            "promotions",
            "last_promoted_at",
            "archived",
        )
        .join(production_versions, [registry_col, VERSION], "left")
        .fillna(False, "in_production")
    )


def challenger_decisions(trials: DataFrame, events: DataFrame) -> DataFrame:
    """Decide per study whether to 'adopt' or 'discard' the best challenger on the champion's validation data.

    The decision is 'skip' if a challenger with the same params and data was previously discarded. The
    result also includes the challenger's family, params and data digests.
    """
    valid_trials = usable_trials(trials)
    promoted = (
        events.filter(_is_event_kind(PROMOTE))
        .groupBy(STUDY)
        .agg(F.max_by(TRIAL, _event_order(PROMOTE)).alias(TRIAL))
    )
    champions = promoted.join(valid_trials.drop(STUDY), TRIAL).select(
        STUDY,
        "validation_sha256",
        F.struct(TRIAL, "auc_pr", "recall_pos").alias("champion"),
    )
    challengers = (
        valid_trials.join(promoted, [STUDY, TRIAL], "left_anti")
        .groupBy(STUDY, "validation_sha256")
        .agg(_best(FAMILY, "params", "train_sha256"))
        .select(STUDY, "validation_sha256", "best.*")
    )

    canonical_params = json_text.canonical(F.col("params")).alias("settings")
    join_keys = [STUDY, FAMILY, *DATA_DIGESTS]
    discarded_trials = (
        events.filter(_is_event_kind(DISCARD))
        .select(STUDY, TRIAL)
        .distinct()
        .join(trials.drop(STUDY), TRIAL)
        .select(*join_keys, canonical_params, F.lit(True).alias("turned_down"))
        .distinct()
    )

    auc_pr_gain = F.col("auc_pr") - F.col("champion.auc_pr")
    recall_gain = F.col("recall_pos") - F.col("champion.recall_pos")
    decision = F.when(F.col("turned_down"), "skip").when(
        is_improvement(auc_pr_gain, recall_gain), "adopt"
    )
    return (
        challengers.join(champions, [STUDY, "validation_sha256"])
        .select("*", canonical_params)
        .join(discarded_trials, [*join_keys, "settings"], "left")
        .select(
            STUDY,
            F.col(f"champion.{TRIAL}").alias("champion_trial_id"),
            F.col(TRIAL).alias("challenger_trial_id"),
            auc_pr_gain.alias("auc_pr_gain"),
            recall_gain.alias("recall_gain"),
            decision.otherwise("discard").alias("decision"),
            FAMILY,
            "params",
            *DATA_DIGESTS,
        )
    )


def revert_decisions(events: DataFrame) -> DataFrame:
    """Use test metrics to decide per study whether to 'keep' the production version or 'revert' to the previous one.

    The result also includes both full promotion events as the structs `current` and `previous`.
    """
    promotion = F.col("promotion")
    promoted_versions = (
        events.filter(
            F.col(VERSION).isNotNull()
            & (_is_event_kind(PROMOTE) | _is_event_kind(ARCHIVE))
        )
        .groupBy(STUDY, VERSION)
        .agg(
            F.max_by(F.struct(*events.columns), _event_order(PROMOTE)).alias(
                "promotion"
            ),
            F.bool_or(_is_event_kind(ARCHIVE)).alias("archived"),
        )
        .filter(promotion.isNotNull())
    )
    latest_promotion = F.max_by(
        promotion, F.struct("promotion.event_at", "promotion.event_id")
    )
    current = promoted_versions.groupBy(STUDY).agg(latest_promotion.alias("current"))
    previous = (
        promoted_versions.filter(~F.col("archived"))
        .join(
            current.select(STUDY, f"current.{VERSION}"), [STUDY, VERSION], "left_anti"
        )
        .groupBy(STUDY)
        .agg(latest_promotion.alias("previous"))
    )

    auc_pr_gain, recall_gain = (
        finite_or_null(F.col(f"current.{metric}"))
        - finite_or_null(F.col(f"previous.{metric}"))
        for metric in ("test_auc_pr", "test_recall")
    )
    cases = [
        (F.col("previous").isNull(), "no_previous"),
        (auc_pr_gain.isNull() | recall_gain.isNull(), "undecided"),
        (is_improvement(auc_pr_gain, recall_gain), "keep"),
    ]
    decision = case_when(cases, default="revert")
    current_version = F.col(f"current.{VERSION}")
    previous_version = F.col(f"previous.{VERSION}")
    return current.join(previous, STUDY, "left").select(
        STUDY,
        current_version.alias("current_version"),
        previous_version.alias("previous_version"),
        auc_pr_gain.alias("auc_pr_gain"),
        recall_gain.alias("recall_gain"),
        decision.alias("decision"),
        F.when(decision == "revert", previous_version)
        .otherwise(current_version)
        .alias("production_version"),
        "current",
        "previous",
    )


def revert_events(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Build the promote, archive and discard events for each rollback, ordered after all existing `events`."""
    null_metric = F.lit(None).cast("double")
    reverted_promotion = (
        F.col("current")
        .withField("test_auc_pr", null_metric)
        .withField("test_recall", null_metric)
    )
    rollback_events = F.array(
        F.col("previous"),
        reverted_promotion.withField("event_kind", F.lit(ARCHIVE)),
        reverted_promotion.withField("event_kind", F.lit(DISCARD)).withField(
            VERSION, F.lit(None).cast("int")
        ),
    )
    max_event_id, max_event_at = (
        events.agg(F.max(name)).scalar() for name in ("event_id", "event_at")
    )
    return (
        decisions.filter(F.col("decision") == "revert")
        .select(F.inline(rollback_events))
        .withColumn("event_id", max_event_id + 1 + F.monotonically_increasing_id())
        .withColumn(
            "event_at",
            F.greatest(
                max_event_at, F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
            ),
        )
    )


def describe_settings(params: Mapping[str, str]) -> str:
    """Format hyperparameters as comma-separated 'name=value' pairs, sorted by name."""
    return ",".join(f"{name}={value}" for name, value in sorted(params.items()))


def pending_trials(
    trials: DataFrame, param_grids: Mapping[str, Sequence[Mapping[str, str]]]
) -> DataFrame:
    """Return the grid combinations with no successful trial per study and family, with failed attempt counts."""
    combinations = records_array(
        (
            {
                FAMILY: family,
                "params": describe_settings(params),
                "json": json.dumps(params),
            }
            for family, grid in param_grids.items()
            for params in grid
        ),
        f"{FAMILY} string, params string, json string",
    )
    grid_df = (
        trials.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(combinations))
        .select(FAMILY, "params", json_text.canonical(F.col("json")).alias("settings"))
    )
    # Safe to broadcast: the grid comes from driver memory, so its size does not grow with the data.
    attempts = (
        trials.select(
            STUDY,
            FAMILY,
            "metrics",
            json_text.canonical(F.col("params")).alias("settings"),
        )
        .transform(computed_once, "settings")
        .join(F.broadcast(grid_df), [FAMILY, "settings"])
        .groupBy(STUDY, FAMILY, "params")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.bool_or(_has_finite_metrics()).alias("done"),
        )
    )
    return (
        trials.select(STUDY)
        .distinct()
        .select(STUDY, F.inline(combinations))
        .join(attempts, [STUDY, FAMILY, "params"], "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            STUDY,
            FAMILY,
            "params",
            F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"),
        )
    )
