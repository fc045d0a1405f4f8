from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.status import PSI_THRESHOLDS
from holdfast.operators.drift import feature_drift
from holdfast.operators.monitoring import escalate_warnings
from holdfast.plans.monitoring.jobs import monitor_batches
from tests.support import index_by_key, make_dataframe, month_start


def checks(spark, reference, periods: dict[str, list], dtype: str = "double") -> dict:
    reference_df = make_dataframe(spark, ({"x": x} for x in reference), f"x {dtype}")
    current_df = make_dataframe(
        spark,
        ({"p": p, "x": x} for p, values in periods.items() for x in values),
        f"p string, x {dtype}",
    )
    features = (["x"], []) if dtype == "double" else ([], ["x"])
    return index_by_key(feature_drift(reference_df, current_df, "p", *features), "p")


def test_psi_thresholds_are_inclusive(spark):
    psi_df = make_dataframe(
        spark, ({"x": x} for x in [None, 0.099, 0.1, 0.249, 0.25]), "x double"
    )
    statuses = [
        row[0] for row in psi_df.select(PSI_THRESHOLDS.status(F.col("x"))).collect()
    ]
    assert statuses == [None, "ok", "warn", "warn", "alert"]


def test_psi_increases_with_distribution_shift(spark):
    rng = np.random.default_rng(4)
    reference = rng.normal(size=1001)
    periods = {
        "same": reference,
        "nudged": reference + 0.4,
        "moved": reference + 3,
        "empty": [None],
    }
    actual = checks(spark, reference, periods)
    assert [actual[name].status for name in periods] == ["ok", "warn", "alert", None]
    assert (
        actual["same"].psi,
        actual["empty"].current_rows,
        actual["empty"].reference_rows,
    ) == (0, 0, 1001)


def test_psi_matches_hand_computed_value(spark):
    # The decile edges of 0..10 are the integers themselves, so the last bin holds 9 and 10 and the others one value each.
    reference_dist = np.array([1] * 9 + [2]) / 11 + 1e-6
    current_dist = np.array([1, 2] + [0] * 7 + [1]) / 4 + 1e-6
    actual = checks(spark, range(11), {"p": [-5, 1, 1.5, 99]})
    assert actual["p"].psi == pytest.approx(
        ((reference_dist - current_dist) * np.log(reference_dist / current_dist)).sum()
    )


def test_psi_compares_minimums_for_constant_reference(spark):
    periods = {
        "same": [5, 5],
        "wider": [5, 9],
        "lower": [4, 5],
        "higher": [6],
        "empty": [None],
    }
    actual = checks(spark, [5, 5, None], periods)
    assert [actual[name].psi for name in periods] == [0, 0, 0.5, 0.5, None]


def test_categorical_drift_detects_new_and_missing_categories(spark):
    periods = {"same": [*"aaab", None], "swapped": "bbba", "replaced": "bcde"}
    actual = checks(spark, "aaab", periods, "string")
    assert [
        (actual[name].measure, actual[name].new_categories) for name in periods
    ] == [(0, 0), (0.5, 0), (0.75, 3)]


def test_warnings_escalate_only_in_consecutive_months(spark):
    statuses = {
        1: "warn",
        2: "warn",
        3: "alert",
        4: "warn",
        6: "warn",
        7: "ok",
        8: "warn",
    }
    rows = [
        {"batch_month": month_start(month), "check_name": "a", "status": status}
        for month, status in statuses.items()
    ]
    rows.append({"batch_month": month_start(2), "check_name": "b", "status": "ok"})
    report_df = make_dataframe(
        spark, rows, "batch_month date, check_name string, status string"
    )
    actual = index_by_key(escalate_warnings(report_df), "check_name", "batch_month")
    history = [actual["a", month_start(month)] for month in statuses]
    assert [row.final_status for row in history] == [
        "warn",
        "alert",
        "alert",
        "warn",
        "warn",
        "ok",
        "warn",
    ]
    assert [row.streak for row in history] == [1, 2, 3, 4, 1, 0, 1]
    assert (
        actual["b", month_start(2)].hold_decisions
        and not actual["a", month_start(4)].hold_decisions
    )


def test_monitoring_report_summarizes_statuses_and_records_lineage(
    spark, awkward, samples, warehouse
):
    reference_dir = str(samples / "sf0.001")
    report_df = monitor_batches(spark, awkward, warehouse.root, reference_dir)
    summary = warehouse.read("monitoring_summary").collect()
    assert sum(row.ok + row.warn + row.alert for row in summary) == report_df.count()
    lineage = warehouse.read("lineage").first()
    assert (
        set(lineage.inputs) == {"reference", "current", "scores"}
        and reference_dir in lineage.details["sources"]
    )
