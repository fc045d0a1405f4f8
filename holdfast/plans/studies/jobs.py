"""Model selection, champion/challenger and rollback decisions from `experiment_runs` and `registry_events`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.search import SearchSpace
from holdfast.operators import studies
from holdfast.operators.studies import DATA_DIGESTS, FAMILY, STUDY, VERSION
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import Warehouse


def _read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_runs")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_events")


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each study's best trial overall, per family and per swept parameter, and its gain over the defaults."""
    return studies.best_trials(_read_trials(spark, data_dir))


def select_winners(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Select each study's winning candidate, and write the version to promote to `production_aliases`."""
    warehouse = Warehouse(spark, out)
    winners_df = studies.select_winners(
        _read_trials(spark, data_dir), _read_events(spark, data_dir)
    )
    winners_df = warehouse.publish("study_winners", winners_df)
    promoted_df = winners_df.filter(F.col("outcome") == "promoted")
    warehouse.publish(
        "production_aliases",
        promoted_df.select(STUDY, F.lit("production").alias("alias"), FAMILY, VERSION),
    )
    return winners_df


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current state of every registered version from the event history."""
    return studies.version_states(_read_events(spark, data_dir))


def challenger_decisions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decide for each study whether the best challenger replaces the champion.

    Adopt and discard decisions are appended idempotently to `study_decisions`.
    """
    decisions_df = materialize(
        studies.challenger_decisions(
            _read_trials(spark, data_dir), _read_events(spark, data_dir)
        )
    )
    decided_df = decisions_df.filter(F.col("decision") != "skip").withColumn(
        "decided_at", F.current_timestamp()
    )
    Warehouse(spark, out).append_absent(
        "study_decisions",
        decided_df,
        [STUDY, "champion_trial_id", "challenger_trial_id"],
    )
    return decisions_df.drop(FAMILY, "params", *DATA_DIGESTS)


def revert_decisions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the studies whose production version didn't outperform the previous version on test data.

    Writes `registry_events` with the full event history plus the new rollback events.
    """
    events_df = _read_events(spark, data_dir)
    decisions_df = materialize(studies.revert_decisions(events_df))
    Warehouse(spark, out).publish(
        "registry_events",
        events_df.unionByName(studies.revert_events(decisions_df, events_df)),
    )
    return decisions_df.drop("current", "previous")


def pending_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each study's untrained parameter combinations, so an interrupted grid search can resume."""
    search_space = SearchSpace.load(read_table(spark, data_dir, "search_space"), "grid")
    grids = {
        family: search_space.combinations(family) for family in search_space.options
    }
    return studies.pending_trials(_read_trials(spark, data_dir), grids)
