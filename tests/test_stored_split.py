"""Tests for the materialized dataset split, which is read repeatedly during training."""

from __future__ import annotations

from holdfast.operators.features import featurize
from holdfast.operators.splitting import deduplicate_customers, stratify
from holdfast.plans.inputs import split_features
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan


def test_materialized_split_does_not_recompute_cleaning(spark, awkward):
    stored_df = split_features(spark, awkward)
    recomputed_df = featurize(
        stratify(deduplicate_customers(read_table(spark, awkward, "subscribers")))
    )
    assert "RLIKE" in get_physical_plan(
        recomputed_df
    ) and "RLIKE" not in get_physical_plan(stored_df)
    assert stored_df.drop("split").columns == recomputed_df.drop("split").columns
    assert_same_rows(stored_df, recomputed_df.select(stored_df.columns).toArrow())
