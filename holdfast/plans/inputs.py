"""Input data and model loaders shared across job packages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast.contract import ID, TARGET
from holdfast.models.model import ChurnModel
from holdfast.models.registry import ModelRegistry
from holdfast.operators.features import featurize
from holdfast.operators.outcomes import LIVE_MODEL
from holdfast.operators.scoring import LinearModel, ModelUnavailable
from holdfast.operators.splitting import (
    deduplicate_customers,
    stratified_split,
    stratify,
)
from holdfast.operators.store import DEFAULT_VERSION
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import Warehouse


def subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the labelled extract, cleaned and with derived features."""
    return featurize(read_table(spark, data_dir, "subscribers"))


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the monthly batches, cleaned and with derived features."""
    return featurize(read_table(spark, data_dir, "subscriber_months"))


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per valid customer in the labelled extract, with its `split`.

    Deduplication runs on the raw rows, since cleaning can make conflicting rows identical.
    """
    return stratified_split(
        read_table(spark, data_dir, "subscribers"), prepare=featurize
    )


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ID, label and `split` columns of `split_features`, at a much lower cost."""
    return stratify(
        deduplicate_customers(
            read_table(spark, data_dir, "subscribers"), keep=[ID, TARGET]
        )
    )


def production_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the exported model from the `model_terms` table."""
    try:
        return LinearModel.load(read_table(spark, data_dir, "model_terms"))
    except AnalysisException as error:
        raise ModelUnavailable(
            f"The production model can't be read from {data_dir}"
        ) from error


@dataclass(frozen=True)
class Scorer:
    """A model with the name and version under which its predictions are stored."""

    model: LinearModel | ChurnModel
    name: str
    version: str


def load_scorer(
    warehouse: Warehouse, data_dir: str, family: str | None = None
) -> Scorer:
    """Load the production version of `family` from the registry, or the exported model if `family` is None."""
    if family is None:
        return Scorer(
            production_model(warehouse.spark, data_dir), LIVE_MODEL, DEFAULT_VERSION
        )
    version = ModelRegistry(warehouse).require_production(family)
    return Scorer(
        ChurnModel.load(warehouse.spark, version.model_path),
        family,
        str(version.version_no),
    )
