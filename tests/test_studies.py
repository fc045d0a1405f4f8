"""Tests for the tables written by the study tracking jobs."""

from __future__ import annotations

from holdfast.operators import studies
from holdfast.plans.studies import jobs
from holdfast.sources.tables import read_table
from tests.support import index_by_key


def test_promoted_studies_get_a_production_alias(spark, awkward, warehouse):
    winners = jobs.select_winners(spark, awkward, warehouse.root).collect()
    aliases = dict(
        warehouse.read("production_aliases").select("study_id", "version_no").collect()
    )
    assert aliases and aliases == {
        row.study_id: row.version_no for row in winners if row.outcome == "promoted"
    }


def test_decision_log_is_idempotent_and_excludes_skips(spark, samples, warehouse):
    for _ in range(2):
        decisions = jobs.challenger_decisions(
            spark, str(samples / "sf0.01"), warehouse.root
        ).collect()
    assert {row.decision for row in decisions} == {"adopt", "discard", "skip"}
    stored = index_by_key(warehouse.read("study_decisions"), "study_id")
    assert set(stored) == {row.study_id for row in decisions if row.decision != "skip"}
    assert all(row.validation_sha256 for row in stored.values())


def test_revert_events_restore_the_previous_version_and_keep_history(
    spark, awkward, warehouse
):
    reverts = (
        jobs.revert_decisions(spark, awkward, warehouse.root)
        .filter("decision = 'revert'")
        .collect()
    )
    before_df = read_table(spark, awkward, "registry_events")
    after_df = warehouse.read("registry_events")
    assert reverts and before_df.exceptAll(after_df).isEmpty()
    assert len(index_by_key(after_df, "event_id")) == before_df.count() + 3 * len(
        reverts
    )

    state_by_study = index_by_key(studies.revert_decisions(after_df), "study_id")
    archived = set(
        after_df.filter("event_kind = 'archive'")
        .select("study_id", "version_no")
        .collect()
    )
    for revert in reverts:
        assert (
            state_by_study[revert.study_id].current_version == revert.previous_version
        )
        assert (revert.study_id, revert.current_version) in archived
