"""Tests for feature engineering, dataset splitting and preprocessing."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from holdfast.contract import RAW_TYPES, SchemaError
from holdfast.models.preprocessing import SCALED_COLUMNS, Preprocessor
from holdfast.operators import splitting
from holdfast.operators.features import FEATURE_TABLE_COLUMNS, featurize
from holdfast.operators.splitting import SplitPlan
from holdfast.plans.preparation.jobs import (
    build_features,
    encode_batches,
    stratified_split,
)
from holdfast.sources.digests import digest
from holdfast.sources.tables import read_table
from tests.support import index_by_key, customer, make_dataframe, subscriber


def test_features_at_tenure_boundaries(spark):
    tenures = [None, -1, 0, 3, 4, 5, 6, 59, 60, 72, 73]
    rows = index_by_key(
        featurize(
            make_dataframe(
                spark, [subscriber(tenure=t, total_charges="60") for t in tenures]
            )
        ),
        "tenure",
    )
    expected_bins = [
        None,
        None,
        "0-5",
        "0-5",
        "0-5",
        "0-5",
        "6-11",
        "48-59",
        "60-72",
        "60-72",
        None,
    ]
    assert [rows[t].tenure_bin for t in tenures] == expected_bins
    assert [t for t in tenures if rows[t].is_new_client == "Yes"] == [-1, 0, 3]
    assert [rows[t].avg_monthly_charge_hist for t in tenures[:4]] == [0, 0, 0, 20]


def test_feature_lineage_records_input_and_output_digests(spark, tables, warehouse):
    reordered_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sorted(RAW_TYPES.items())
    )
    tables.add("subscribers", [subscriber(1), subscriber(2)], reordered_schema)
    features_df = build_features(spark, tables.path, warehouse.root)
    lineage = warehouse.read("lineage").first()
    assert tuple(features_df.columns) == FEATURE_TABLE_COLUMNS
    assert lineage.inputs["subscribers"] == (
        2,
        21,
        digest(read_table(spark, tables.path, "subscribers")).sha256,
    )
    assert lineage.outputs["features"] == (2, 28, digest(features_df).sha256)
    assert "tenure_bin" in lineage.details["features"]


def test_build_features_raises_on_schema_mismatch(spark, tables):
    tables.add("subscribers", [subscriber()], "customer_id string, tenure int")
    with pytest.raises(SchemaError, match="gender"):
        build_features(spark, tables.path)


def make_labelled_df(spark, num_churned: int, num_retained: int):
    rows = (
        {"customer_id": customer(n), "churn": "Yes" if n < num_churned else "No"}
        for n in range(num_churned + num_retained)
    )
    return make_dataframe(spark, rows, "customer_id string, churn string")


def get_split_assignments(df, plan=splitting.DEFAULT_PLAN) -> dict[str, str]:
    return dict(
        splitting.stratified_split(df, plan).select("customer_id", "split").collect()
    )


@pytest.mark.parametrize(
    ("leavers", "stayers", "expected"),
    [
        (
            1869,
            5174,
            {"train": (1308, 3621), "validation": (281, 776), "test": (280, 777)},
        ),
        (0, 20, {"train": (0, 14), "validation": (0, 3), "test": (0, 3)}),
        (1, 1, {"train": (0, 0), "validation": (0, 1), "test": (1, 0)}),
    ],
)
def test_split_sizes_are_exact_and_stratified(spark, leavers, stayers, expected):
    counts = Counter(
        (r.split, r.churn)
        for r in splitting.stratified_split(
            make_labelled_df(spark, leavers, stayers)
        ).collect()
    )
    assert {
        split: (counts[split, "Yes"], counts[split, "No"]) for split in expected
    } == expected


def test_split_depends_on_plan_but_not_on_partitioning_or_duplicates(spark):
    df = make_labelled_df(spark, 50, 150)
    assert (
        get_split_assignments(df)
        == get_split_assignments(df.union(df).repartition(7))
        != get_split_assignments(df, SplitPlan(seed=1))
    )
    even_split = get_split_assignments(
        df, SplitPlan(test=Fraction(1, 2), validation=Fraction(0))
    )
    assert Counter(even_split.values()) == {"train": 100, "test": 100}


def test_invalid_rows_are_quarantined_with_drop_reason(spark, tables, warehouse):
    conflicting = [subscriber(2), subscriber(2, total_charges="500.0")]
    tables.add(
        "subscribers",
        [subscriber(1)] * 2
        + conflicting
        + [subscriber(3, churn="yes"), subscriber(customer_id=None)],
    )
    assert stratified_split(spark, tables.path, warehouse.root).collect() == [
        (customer(1), "No", "test")
    ]
    reasons = Counter(
        row.dropped_for for row in warehouse.read("split_dropped").collect()
    )
    assert reasons == {"conflicting_id": 2, "no_label": 1, "no_id": 1}
    assert warehouse.read("splits").columns == [*FEATURE_TABLE_COLUMNS, "split"]
    lineage = warehouse.read("lineage").first()
    assert [lineage.outputs[split].rows for split in splitting.SPLITS] == [
        0,
        0,
        1,
    ] and lineage.details["seed"] == "42"


def test_preprocessing_applies_train_statistics_only(spark):
    train_rows = [
        subscriber(tenure=tenure, gender=gender, partner=None)
        for tenure, gender in [(1, "b"), (2, "b"), (3, "a"), (10, "a"), (None, None)]
    ]
    preprocessor = Preprocessor.fit(featurize(make_dataframe(spark, train_rows)))
    slots = index_by_key(preprocessor.slots, "feature", "category")
    imputed = [1, 2, 3, 10, 2.5]
    assert slots["tenure", None][3:] == pytest.approx(
        (2.5, np.mean(imputed), np.std(imputed))
    )
    assert slots["monthly_charges", None][3:] == (50, 50, 1)
    assert not any(feature == "partner" for feature, _ in slots)

    unseen_rows = [
        subscriber(1, gender="b", tenure=1000),
        subscriber(2, gender=None, tenure=None),
        subscriber(3, gender="c"),
    ]
    first, second, third = sorted(
        preprocessor.encode(featurize(make_dataframe(spark, unseen_rows))).collect()
    )
    slot_a = slots["gender", "a"].slot
    slot_b = slots["gender", "b"].slot
    assert [
        {slot_a, slot_b} & set(row.active_slots) for row in (first, second, third)
    ] == [{slot_b}, {slot_a}, set()]
    assert (first.tenure_z, second.tenure_z) == pytest.approx(
        (np.array([1000, 2.5]) - 3.7) / np.std(imputed)
    )


def test_stored_feature_vectors_follow_slot_order(spark, awkward, warehouse):
    encode_batches(spark, awkward, warehouse.root)
    slot_names = dict(warehouse.read("slots").select("slot", "name").collect())
    assert slot_names[0] == "tenure" and "gender_Male" in slot_names.values()
    for row in warehouse.read("encoded_batches").collect():
        expected = np.zeros(len(slot_names))
        expected[row.active_slots], expected[:5] = 1, [
            row[name] for name in SCALED_COLUMNS
        ]
        assert (row.inputs.toArray() == expected).all()
