"""Publish the current predictions as a table for downstream jobs and as CSV for users and external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID, YES
from holdfast.parallel import run_concurrently
from holdfast.sources.warehouse import Warehouse

PREDICTIONS = "predictions"
PREDICTIONS_CSV = "predictions_csv"


def publish_predictions(
    warehouse: Warehouse, predictions_df: DataFrame
) -> float | None:
    """Overwrite the table and the CSV export (sorted by customer id), and return the predicted churn rate."""
    stored_df = warehouse.publish(PREDICTIONS, predictions_df, traced=True)
    # A global sort scans its input twice, so sort the stored predictions to avoid rescoring. The row id
    # mitigates skew by letting the sort split a hot key across tasks.
    sorted_df = (
        stored_df.withColumn("row", F.monotonically_increasing_id())
        .orderBy(ID, "row")
        .drop("row")
    )
    _, churn_rate = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(PREDICTIONS_CSV, sorted_df, file_format="csv"),
        lambda: stored_df.agg(F.avg((F.col("churn_class") == YES).cast("int"))).first()[
            0
        ],
    )
    return churn_rate
