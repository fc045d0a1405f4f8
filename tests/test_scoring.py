from __future__ import annotations

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdfast.contract import RAW_TYPES, SchemaError
from holdfast.operators import requests
from holdfast.operators.explaining import Explainer
from holdfast.operators.features import MODEL_FEATURES, featurize
from holdfast.operators.scoring import LinearModel, ModelUnavailable, Term
from holdfast.plans.inputs import production_model
from holdfast.plans.scoring.jobs import predict_subscribers
from holdfast.sources.tables import SCHEMAS, read_table
from tests.support import customer, make_dataframe, payload, request, subscriber

SMALL_MODEL = LinearModel(
    (
        Term("intercept", "intercept", "", "", -1.0, 0.0, 1.0, 1.0),
        Term("tenure", "number", "tenure", "", 2.0, 10.0, 4.0, 12.0),
        Term("gender_Male", "indicator", "gender", "Male", 1.0, 0.0, 1.0, 0.0),
        Term("gender_Female", "indicator", "gender", "Female", 0.25, 0.0, 1.0, 1.0),
    )
)


def test_nulls_are_imputed_and_unknown_categories_are_ignored(spark):
    cases = [
        ({"gender": "Male"}, 0),
        ({"gender": "male"}, -1),
        ({"gender": None, "tenure": None}, 0.25),
    ]
    features_df = featurize(
        make_dataframe(
            spark,
            [subscriber(i, **overrides) for i, (overrides, _) in enumerate(cases)],
        )
    )
    actual = [
        row.churn_prob
        for row in SMALL_MODEL.score(features_df).orderBy("customer_id").collect()
    ]
    assert actual == pytest.approx(
        [1 / (1 + math.exp(-log_odds)) for _, log_odds in cases]
    )


def test_extreme_values_saturate_probabilities_at_zero_and_one(spark):
    features_df = featurize(
        make_dataframe(
            spark, [subscriber(1, tenure=-(10**9)), subscriber(2, tenure=10**9)]
        )
    )
    assert sorted(
        row.churn_prob for row in SMALL_MODEL.score(features_df).collect()
    ) == [0, 1]


def test_model_load_rejects_missing_intercept_or_unknown_features(spark, tables):
    terms_df = read_table(spark, tables.path, "model_terms")
    for invalid_df in (
        terms_df.filter("term_kind != 'intercept'"),
        terms_df.replace("gender", "churn", "feature"),
    ):
        with pytest.raises(ModelUnavailable):
            LinearModel.load(invalid_df)


def test_contributions_are_additive_and_constant_features_tie_at_zero(spark, tables):
    features_df = featurize(
        make_dataframe(
            spark,
            [subscriber(i, gender=["Male", "Female", None][i % 3]) for i in range(30)],
        )
    )
    explainer = Explainer.fit(production_model(spark, tables.path), features_df, size=7)
    residual_expr = F.abs(
        F.first(F.col("log_odds") - F.col("base_value")) - F.sum("contribution")
    )
    residuals = (
        explainer.contributions(features_df)
        .groupBy("customer_id")
        .agg(residual_expr)
        .collect()
    )
    assert (
        explainer.background_rows == 7
        and max(residual for _, residual in residuals) < 1e-12
    )

    ranking = [
        row.feature
        for row in explainer.importance(features_df).orderBy("rank").collect()
    ]
    assert ranking == ["gender", *sorted(set(MODEL_FEATURES) - {"gender"})]


def raw_schema_without(column: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_TYPES.items() if name != column
    )


def test_unlabelled_rows_are_written_as_ordered_csv_with_lineage(
    spark, tables, warehouse
):
    rows = [
        subscriber(3),
        subscriber(1, tenure=1, contract="Month-to-month"),
        subscriber(2),
        subscriber(4),
    ]
    tables.add("subscribers", rows, raw_schema_without("churn"))
    predict_subscribers(spark, tables.path, warehouse.root, threshold=0.4)
    part_files = sorted((Path(warehouse.root) / "predictions_csv").glob("*/*.csv"))
    records = [
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    ]
    assert [record["customer_id"] for record in records] == [
        customer(i) for i in (1, 2, 3, 4)
    ]
    assert [record["churn_class"] for record in records] == ["Yes", "No", "No", "No"]
    lineage = warehouse.read("lineage").first()
    assert (lineage.details["threshold"], lineage.details["predicted_churn_rate"]) == (
        "0.4",
        "0.25",
    )
    assert (
        lineage.inputs["subscribers"].rows == lineage.outputs["predictions"].rows == 4
    )


def test_missing_customer_id_column_raises_schema_error(spark, tables):
    tables.add("subscribers", [subscriber()], raw_schema_without("customer_id"))
    with pytest.raises(SchemaError, match="customer_id"):
        predict_subscribers(spark, tables.path)


def test_parse_requests_reports_first_error_per_invalid_field(spark, contract):
    expected = {
        payload(tenure="7", senior_citizen=1.0, customer_id="any text"): {},
        payload(tenure=0, without=["total_charges"]): {},
        payload(total_charges=None): {"total_charges": "missing"},
        payload(tenure=73, without=["total_charges", "gender"]): {
            "tenure": "range",
            "gender": "missing",
        },
        payload(tenure=7.5, monthly_charges=True): {
            "tenure": "type",
            "monthly_charges": "type",
        },
        payload(customer_id=5, gender="5", partner=5): {
            "customer_id": "type",
            "gender": "domain",
            "partner": "type",
        },
        payload(customer_id="", Gender="Male"): {
            "customer_id": "domain",
            "Gender": "unknown",
        },
        payload() + "}": {"body": "malformed"},
    }
    parsed_df = requests.parse_requests(
        make_dataframe(
            spark, (request(1, body) for body in expected), SCHEMAS["score_requests"]
        ),
        contract,
    )
    assert {row.payload: dict(row.errors) for row in parsed_df.collect()} == expected
