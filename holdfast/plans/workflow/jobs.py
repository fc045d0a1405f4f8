"""Jobs that run the end-to-end workflow."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.contract import ID, TARGET
from holdfast.functions.labels import churn_class
from holdfast.models.families import Logistic, Settings
from holdfast.models.registry import ModelRegistry
from holdfast.models.release import PRODUCTION_TERMS
from holdfast.operators.scoring import LinearModel
from holdfast.plans.workflow.stages import RESCORE_STAGES, run_stages
from holdfast.sources.warehouse import Warehouse


def churn_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    overrides: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Run a full rebuild from the delivered files: clean, split, train, release, explain and predict.

    Returns the customers in all splits, scored by the resulting production logistic model.
    """
    warehouse = Warehouse(spark, out)
    run_stages(spark, data_dir, warehouse.root, overrides=overrides)
    version_no = ModelRegistry(warehouse).production(Logistic.name).version_no
    scored_df = LinearModel.load(warehouse.read(PRODUCTION_TERMS)).score(
        warehouse.read("splits")
    )
    return scored_df.select(
        ID,
        TARGET,
        "split",
        F.lit(version_no).alias("version_no"),
        "churn_prob",
        churn_class(),
    )


def resume_stages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Prepare and score the delivered files in two separate runs that share state only through storage.

    Returns the stage log.
    """
    root = Warehouse(spark, out).root
    run_stages(spark, data_dir, root, ["clean", "features"], RESCORE_STAGES)
    return run_stages(
        spark, data_dir, root, ["predict", "explain", "split"], RESCORE_STAGES
    ).drop("created_at")
