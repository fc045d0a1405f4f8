"""Retention analytics: survival curves, calibration, cumulative gains and profit-maximizing thresholds.

Scored rows have the grouping columns, `churn_prob` and a boolean `positive`, as in `metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.labels import churned, is_predicted_churn, is_labelled
from holdfast.functions.numbers import sum_where
from holdfast.operators.metrics import ranked_scores

HORIZON_MONTHS = 72
# The value of contacting one customer who would have churned, in multiples of the cost per contact.
CHURNER_VALUES = (2, 3, 5, 10, 20)


def survival_curves(
    customers_df: DataFrame, by: Sequence[str], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate for each group and observed tenure.

    Active customers are `at_risk` up to their tenure and then `censored`, so new accounts don't inflate long-term
    retention. Tenures beyond `horizon` are censored at the horizon, which also bounds the rows per group. Rows
    without a label, or with a null or negative tenure, are excluded. `standard_error` uses Greenwood's formula.
    """
    tenure = F.col("tenure")
    events = F.col("churned")
    at_risk = F.col("at_risk")
    is_event = churned() & (tenure <= horizon)
    observed_df = customers_df.filter(is_labelled() & (tenure >= 0))
    counts_df = observed_df.groupBy(
        *by, F.least(tenure, F.lit(horizon)).alias("tenure")
    ).agg(
        F.count_if(is_event).alias("churned"), F.count_if(~is_event).alias("censored")
    )
    asc_window, desc_window = (
        Window.partitionBy(*by).orderBy(order) for order in (tenure, tenure.desc())
    )
    survival = F.product(1 - events / at_risk).over(asc_window)
    greenwood_sum = F.sum(
        F.coalesce(F.try_divide(events / at_risk, at_risk - events), F.lit(0.0))
    ).over(asc_window)
    return counts_df.withColumn(
        "at_risk", F.sum(events + F.col("censored")).over(desc_window)
    ).withColumns(
        {
            "hazard": events / at_risk,
            "survival": survival,
            "standard_error": survival * F.sqrt(greenwood_sum),
        }
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute mean probability, observed churn rate and Brier score per group and non-empty equal-width bin."""
    probability = F.col("churn_prob")
    outcome = F.col("positive").cast("double")
    bin_index = F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    return scored_df.groupBy(*by, bin_index.alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg(probability).alias("mean_prob"),
        F.avg(outcome).alias("churn_rate"),
        F.avg((probability - outcome) ** 2).alias("brier"),
    )


def cumulative_gains(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative gains per group and `decile`, at the highest threshold that flags that share of rows.

    Tied scores are flagged together, so `contacted` may exceed the share. `lift` is the churn rate of contacted rows
    divided by the group's churn rate. Both `lift` and `captured` (recall) are null for groups with no churners.
    """
    true_positives = F.col("pos_so_far")
    total_positives = F.col("pos_total")
    decile = F.col("decile")
    contacted = true_positives + F.col("neg_so_far")
    total_count = total_positives + F.col("neg_total")
    count_above = contacted - F.col("pos") - F.col("neg")
    deciles_df = ranked_scores(scored_df, by).withColumn(
        "decile", F.explode(F.sequence(F.lit(1), F.lit(10)))
    )
    return deciles_df.filter(
        (10 * count_above < decile * total_count)
        & (decile * total_count <= 10 * contacted)
    ).select(
        *by,
        decile,
        F.col("churn_prob").alias("threshold"),
        contacted.alias("contacted"),
        true_positives.alias("leavers"),
        F.try_divide(true_positives, total_positives).alias("captured"),
        F.try_divide(true_positives / contacted, total_positives / total_count).alias(
            "lift"
        ),
    )


def best_thresholds(
    scored_df: DataFrame,
    by: Sequence[str],
    churner_values: Sequence[int] = CHURNER_VALUES,
) -> DataFrame:
    """Find the threshold that maximizes `profit` per group and `leaver_value`, plus the `default_profit` at 0.5.

    Profit is `leaver_value` times the number of churners contacted, minus 1 per contact. Ties go to the highest
    threshold. If no threshold is profitable, `contacted` is 0 and the threshold is null.
    """
    churner_value = F.col("leaver_value")
    true_positives = F.col("pos_so_far")
    contacted = true_positives + F.col("neg_so_far")
    candidate = F.struct(
        (churner_value * true_positives - contacted).alias("profit"),
        F.col("churn_prob").alias("threshold"),
        contacted.alias("contacted"),
        true_positives.alias("leavers"),
    )
    scenarios_df = ranked_scores(scored_df, by).withColumn(
        "leaver_value", F.explode(F.lit(list(churner_values)))
    )
    best_df = scenarios_df.groupBy(*by, churner_value).agg(
        F.max(F.when(candidate["profit"] > 0, candidate)).alias("best"),
        sum_where(
            is_predicted_churn(), (churner_value - 1) * F.col("pos") - F.col("neg")
        ).alias("default_profit"),
    )
    return best_df.select(*by, churner_value, "best.*", "default_profit").fillna(
        0, ["profit", "contacted", "leavers"]
    )
