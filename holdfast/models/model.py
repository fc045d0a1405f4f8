"""A fitted churn model: the classifier together with the preprocessor used to train it."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.hashing import DEFAULT_SEED
from holdfast.functions.labels import churned
from holdfast.models.datasets import TrainingSet
from holdfast.models.families import ModelFamily, Logistic, Settings, get_family
from holdfast.models.preprocessing import Preprocessor, slot_name
from holdfast.operators.metrics import METRICS, evaluate
from holdfast.operators.scoring import ModelUnavailable
from holdfast.parallel import run_concurrently
from holdfast.sources.records import typed_literal, records_frame
from holdfast.sources.storage import FileSystem

Metrics = dict[str, float | None]

DESCRIPTION_FILE = "model.json"
INTERCEPT_SLOT = -1


@dataclass(frozen=True)
class ChurnModel:
    family: ModelFamily
    settings: Settings
    preprocessor: Preprocessor
    classifier: pa.Table

    @classmethod
    def fit_all(
        cls,
        family: ModelFamily,
        training: TrainingSet,
        variants: Sequence[Settings],
        seed: int = DEFAULT_SEED,
    ) -> list[ChurnModel]:
        """Fit one model per variant. All must have complete settings and the same `ModelFamily.shared_work` key."""
        fitted = family.fit(
            training,
            [family.effective(settings, training) for settings in variants],
            seed,
        )
        return [
            cls(family, settings, training.preprocessor, table)
            for settings, table in zip(variants, fitted)
        ]

    @classmethod
    def fit(
        cls,
        family_name: str,
        training: TrainingSet,
        overrides: Settings | None = None,
        seed: int = DEFAULT_SEED,
    ) -> ChurnModel:
        family = get_family(family_name)
        return cls.fit_all(family, training, [family.settings(overrides)], seed)[0]

    @property
    def probability(self) -> Column:
        """The churn probability column for rows encoded by the preprocessor."""
        return self.family.probability(self.classifier)

    def score(self, features: DataFrame) -> DataFrame:
        """Add `churn_prob` to feature rows."""
        return self.preprocessor.encode(features).select(
            *features.columns, self.probability.alias("churn_prob")
        )

    def evaluate(self, labelled_df: DataFrame) -> Metrics:
        """Compute the model's METRICS on labelled feature rows."""
        return collect_metrics(self.score(labelled_df))

    def coefficients(self) -> DataFrame:
        """Return a logistic model's slots with their `weight`, plus the intercept at INTERCEPT_SLOT."""
        if not isinstance(self.family, Logistic):
            raise ValueError(f"A {self.family.name} model has no coefficients")
        weights = self.classifier["weight"].to_pylist()
        slots = self.preprocessor.slots
        weights_col = typed_literal(weights, "array<double>")
        intercept = {
            "slot": INTERCEPT_SLOT,
            "feature": "intercept",
            "fill_value": 1.0,
            "center": 0.0,
            "spread": 1.0,
            "weight": weights[-1],
        }
        coefficients_df = slots.withColumn("weight", weights_col[F.col("slot")])
        return coefficients_df.union(
            records_frame(
                slots.sparkSession, [intercept], coefficients_df.schema.toDDL()
            )
        )

    def terms(self) -> DataFrame:
        """Return a logistic model as the terms table that `LinearModel` uses for scoring and explanations."""
        is_intercept = F.col("slot") == INTERCEPT_SLOT
        kind = (
            F.when(is_intercept, "intercept")
            .when(F.col("category").isNull(), "number")
            .otherwise("indicator")
        )
        return self.coefficients().select(
            slot_name().alias("term"),
            kind.alias("term_kind"),
            F.when(is_intercept, "").otherwise(F.col("feature")).alias("feature"),
            F.coalesce("category", F.lit("")).alias("category"),
            "weight",
            "center",
            "spread",
            "fill_value",
        )

    def save(self, path: str) -> str:
        """Write everything needed for scoring to a new directory and return its path."""
        spark = self.preprocessor.slots.sparkSession
        indexed = self.classifier.append_column(
            "position", [np.arange(len(self.classifier))]
        )
        run_concurrently(
            spark,
            lambda: self.preprocessor.slots.write.parquet(f"{path}/slots"),
            lambda: _arrow_to_dataframe(spark, indexed).write.parquet(
                f"{path}/classifier"
            ),
        )
        # Write the metadata last, because its presence marks the save as complete.
        metadata = {"family": self.family.name, "settings": dict(self.settings)}
        FileSystem(spark, path).write_text(
            f"{path}/{DESCRIPTION_FILE}", json.dumps(metadata)
        )
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModel:
        fs = FileSystem(spark, path)
        if not fs.glob(f"{path}/{DESCRIPTION_FILE}"):
            raise ModelUnavailable(f"There is no complete model in {path}")
        metadata = json.loads(fs.read_text(f"{path}/{DESCRIPTION_FILE}"))
        family = get_family(metadata["family"])
        indexed, preprocessor = run_concurrently(
            spark,
            lambda: spark.read.parquet(f"{path}/classifier").toArrow(),
            lambda: Preprocessor(spark.read.parquet(f"{path}/slots")),
        )
        return cls(
            family,
            metadata["settings"],
            preprocessor,
            indexed.sort_by("position").drop_columns("position"),
        )


def _arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame. `createDataFrame` would embed every forest node in the query plan."""
    return spark.range(0, 1, 1, 1).mapInArrow(
        lambda _: iter(table.to_batches()), from_arrow_schema(table.schema)
    )


def collect_metrics(scored_df: DataFrame) -> Metrics:
    """Compute METRICS over all scored, labelled rows as a single group."""
    outcomes_df = scored_df.select(
        F.lit("all").alias("rows"), "churn_prob", churned().alias("positive")
    )
    result = evaluate(outcomes_df, ["rows"]).select(*METRICS).first()
    if result is None:
        raise ValueError("There are no rows to evaluate the model on")
    return result.asDict()


def model_selection_key(metrics: Metrics) -> tuple[float, float]:
    """Return the sort key for model selection: average precision (lowest if undefined), then recall."""
    return -1.0 if metrics["auc_pr"] is None else metrics["auc_pr"], metrics[
        "recall_pos"
    ]
