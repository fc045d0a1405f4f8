"""Streaming jobs that consume scores from `score_history`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.labels import (
    DECISION_THRESHOLD,
    churned,
    is_predicted_churn,
    is_labelled,
)
from holdfast.functions.numbers import ratio_or_zero, sum_where
from holdfast.operators.metrics import CONFUSION_COUNTS
from holdfast.operators.outcomes import (
    CUSTOMER_MONTH,
    MONTH,
    valid_scores,
    with_run_metadata,
)
from holdfast.parallel import run_concurrently
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.merged_table import MergedTable, merge_by_order
from holdfast.streaming.runner import deduplicate_stream, run_stream

# A customer's score count increases monotonically, so the row with the highest count is the latest.
LATEST_RISK = MergedTable("latest_risk", [ID], merge_by_order(ID, F.max_by, ["scores"]))

MODEL_MONTH = ["model_name", MONTH]
COUNTS = (*CONFUSION_COUNTS, "waiting")


def _stream_deduplicated_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    scores = valid_scores(stream_table(spark, data_dir, "score_history"))
    return deduplicate_stream(
        scores.select("score_id", ID, "churn_prob", *columns), ["score_id"]
    )


def _risk_rows(scores: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Merge new scores with the same customers' existing risk rows, returning one row per customer."""
    score = F.struct("predicted_at", "score_id", "churn_prob")
    # Spark applies the rank filter within each partition before the shuffle, which avoids skew from hot keys.
    recency_window = Window.partitionBy(ID).orderBy(
        F.desc("predicted_at"), F.desc("score_id")
    )
    recent_df = scores.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") <= 2
    )
    totals = scores.groupBy(ID).agg(
        F.count("*").alias("scores"), F.max("churn_prob").alias("max_prob")
    )
    partial_aggs = totals.unionByName(
        recent_df.select(ID, F.array(score).alias("recent")), allowMissingColumns=True
    )
    if existing_df is not None:
        partial_aggs = partial_aggs.unionByName(
            existing_df.select(partial_aggs.columns)
        )

    recent_scores = F.slice(
        F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, 2
    )
    latest_score = F.col("recent")[0]
    previous_prob = F.get("recent", 1)["churn_prob"]
    was_not_at_risk = previous_prob.isNull() | (previous_prob < DECISION_THRESHOLD)
    return (
        partial_aggs.groupBy(ID)
        .agg(
            F.sum("scores").alias("scores"),
            F.max("max_prob").alias("max_prob"),
            recent_scores.alias("recent"),
        )
        .withColumns(
            {
                "latest_prob": latest_score["churn_prob"],
                "latest_at": latest_score["predicted_at"],
                "previous_prob": previous_prob,
                "newly_at_risk": (latest_score["churn_prob"] >= DECISION_THRESHOLD)
                & was_not_at_risk,
            }
        )
    )


def stream_latest_risk(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update `latest_risk` with each customer's last two churn probabilities and a `newly_at_risk` flag.

    Scores are ordered by event time (`predicted_at`), regardless of how late they arrive.
    """
    warehouse = Warehouse(spark, out)

    def write_batch(batch_df: DataFrame, batch_warehouse: Warehouse) -> None:
        scores = batch_df.filter(F.col(ID).isNotNull())
        LATEST_RISK.add(
            batch_warehouse,
            _risk_rows(
                scores,
                LATEST_RISK.rows_for(batch_warehouse, scores.select(ID).distinct()),
            ),
        )

    run_stream(
        _stream_deduplicated_scores(spark, data_dir, "predicted_at"),
        warehouse,
        "latest_risk",
        write_batch,
        every=every,
    )
    return LATEST_RISK.read(warehouse).drop("recent")


def _sum_score_counts(events: DataFrame) -> DataFrame:
    """Sum positive and negative prediction counts per customer, month and model. Label rows have a null model."""
    return events.groupBy(*CUSTOMER_MONTH, "model_name").agg(
        F.sum("flagged").alias("flagged"),
        F.sum("cleared").alias("cleared"),
        F.bool_or("positive").alias("positive"),
    )


CUSTOMER_SCORE_COUNTS = MergedTable("score_evidence", CUSTOMER_MONTH, _sum_score_counts)


def _signed_confusion_counts(score_counts: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate customer score counts and labels into `COUNTS` per model and month, multiplied by `sign`."""
    is_positive = F.col("positive")
    predicted_pos = sign * F.col("flagged")
    predicted_neg = sign * F.col("cleared")
    return (
        score_counts.withColumn(
            "positive", F.bool_or(is_positive).over(Window.partitionBy(*CUSTOMER_MONTH))
        )
        .filter(F.col("model_name").isNotNull())
        .groupBy(*MODEL_MONTH)
        .agg(
            sum_where(is_positive, predicted_pos).alias("tp"),
            sum_where(~is_positive, predicted_pos).alias("fp"),
            sum_where(is_positive, predicted_neg).alias("fn"),
            sum_where(~is_positive, predicted_neg).alias("tn"),
            sum_where(is_positive.isNull(), predicted_pos + predicted_neg).alias(
                "waiting"
            ),
        )
    )


def _update_confusion(events: DataFrame, warehouse: Warehouse) -> None:
    """Retract the previous confusion counts for the batch's customers and recompute them with the new events."""
    new_df = _sum_score_counts(events)
    existing_df = CUSTOMER_SCORE_COUNTS.rows_for(
        warehouse, events.select(*CUSTOMER_MONTH).distinct()
    )
    if existing_df is None:
        counts = _signed_confusion_counts(new_df)
    else:
        totals = warehouse.read("monthly_confusion").drop("recall_pos")
        # Keep the batch on the left so the union is planned in its session, whose partition counts are sized for it.
        changes = (
            _signed_confusion_counts(new_df.union(existing_df))
            .union(_signed_confusion_counts(existing_df, sign=-1))
            .union(totals)
        )
        counts = changes.groupBy(*MODEL_MONTH).agg(
            *(F.sum(name).alias(name) for name in COUNTS)
        )
    recall = ratio_or_zero("tp", F.col("tp") + F.col("fn"))
    run_concurrently(
        events.sparkSession,
        lambda: warehouse.publish(
            "monthly_confusion", counts.withColumn("recall_pos", recall)
        ),
        lambda: CUSTOMER_SCORE_COUNTS.add(warehouse, new_df),
    )


def stream_label_join(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Update `monthly_confusion` for each model as scores and labels arrive in any order.

    A stream-stream join couldn't retract a score's count when a 'Yes' label overrides a 'No', and would send
    all scores for a hot key to one task. Both streams are aggregated per customer and month instead.
    """
    warehouse = Warehouse(spark, out)
    runs = read_table(spark, data_dir, "scoring_runs")
    labels = (
        stream_table(spark, data_dir, "subscriber_months")
        .filter(is_labelled() & F.col(ID).isNotNull())
        .select(*CUSTOMER_MONTH, churned().alias("positive"))
    )

    def write_batch(batch_df: DataFrame, batch_warehouse: Warehouse) -> None:
        predicted_pos = is_predicted_churn().cast("int")
        is_score = F.col("score_id").isNotNull()
        scores = with_run_metadata(batch_df.filter(is_score).drop(MONTH), runs).select(
            ID,
            *MODEL_MONTH,
            predicted_pos.alias("flagged"),
            (1 - predicted_pos).alias("cleared"),
        )
        batch_labels = batch_df.filter(~is_score).select(labels.columns)
        _update_confusion(
            scores.unionByName(batch_labels, allowMissingColumns=True), batch_warehouse
        )

    events = _stream_deduplicated_scores(spark, data_dir, "run_id").unionByName(
        labels, allowMissingColumns=True
    )
    run_stream(events, warehouse, "label_join", write_batch, every=every)
    return warehouse.read("monthly_confusion")
