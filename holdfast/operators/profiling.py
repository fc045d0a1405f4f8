"""Profiling of cleaned subscriber data: variable distributions and churn rates across them.

Rows are first aggregated into frequency tables, `category_counts` and `value_counts`. Profiles, bins and
rates are all derived from those, so a report with many tables still scans the input only a few times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.contract import COLUMNS, ID, NO, TARGET, YES
from holdfast.functions.labels import churned, is_labelled
from holdfast.functions.numbers import correlation, percent, sum_where, weighted_moments
from holdfast.operators.features import NEW_CLIENT_MONTHS, TENURE_LABELS, tenure_bin
from holdfast.operators.ordered import exact_quantiles
from holdfast.operators.partitioning import SHARD, with_shard
from holdfast.sources.records import names_frame, records_frame

NUMERIC_VARIABLES = ("tenure", "monthly_charges", "total_charges")
CATEGORICAL_VARIABLES = tuple(
    name for name in COLUMNS if name not in (ID, TARGET, *NUMERIC_VARIABLES)
)

OUTLIER_IQR_MULTIPLIER = 1.5
LONG_TENURE_MONTHS = 60
# IDs of the exploration report findings that compare the categories of a single variable.
CATEGORY_FINDINGS = {
    "contract": "F3",
    "payment_method": "F4",
    "internet_service": "F5",
    "senior_citizen": "F7",
}
# KLL sketches of this size have a rank error within 0.0002 at 99% confidence, a fifth of the documented bound.
SKETCH_SIZE = 16_384


def _frequencies(unpivoted_df: DataFrame, value_col: str) -> DataFrame:
    return unpivoted_df.groupBy("variable", value_col).agg(
        F.count("*").alias("n"),
        F.count("left").alias("labelled"),
        F.count_if("left").alias("churned"),
    )


def _is_churned() -> Column:
    """Return whether the customer churned, or null for an unlabelled row."""
    return F.when(is_labelled(), churned()).alias("left")


def category_counts(
    cleaned_df: DataFrame, variables: Sequence[str] = CATEGORICAL_VARIABLES
) -> DataFrame:
    """Count total (`n`), `labelled` and `churned` rows per `variable` and `category`, including null categories."""
    wide_df = cleaned_df.select(_is_churned(), *variables)
    return _frequencies(
        wide_df.unpivot("left", list(variables), "variable", "category"), "category"
    )


def value_counts(
    cleaned_df: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Count total (`n`), `labelled` and `churned` rows per `variable` and non-null `value`."""
    wide_df = cleaned_df.select(
        _is_churned(), *(F.col(name).cast("double") for name in variables)
    )
    unpivoted_df = wide_df.unpivot("left", list(variables), "variable", "value")
    return _frequencies(unpivoted_df.filter(F.col("value").isNotNull()), "value")


def _churn_rates(counts_df: DataFrame, *by: Column | str) -> DataFrame:
    labelled_count = F.sum("labelled")
    churned_count = F.sum("churned")
    return (
        counts_df.filter(F.col("labelled") > 0)
        .groupBy(*by)
        .agg(
            labelled_count.alias("n"),
            churned_count.alias("churned"),
            percent(churned_count, labelled_count).alias("churn_pct"),
        )
    )


def _with_variable_stats(
    counts_df: DataFrame, stats_df: DataFrame, on: Sequence[str] = ("variable",)
) -> DataFrame:
    """Broadcast-join per-variable statistics. With one or two rows per variable, the broadcast stays small."""
    return counts_df.join(F.broadcast(stats_df), list(on))


def _quantiles(value_counts_df: DataFrame, parts: int) -> DataFrame:
    quantiles_by_variable = exact_quantiles(value_counts_df, "variable", parts)
    records = (
        {"variable": variable, "quantiles": quantiles}
        for variable, quantiles in quantiles_by_variable.items()
    )
    return records_frame(
        value_counts_df.sparkSession,
        records,
        "variable string, quantiles array<double>",
    )


def target_balance(df: DataFrame) -> DataFrame:
    """Return one row per class, even if it is absent, with its percentage of all rows and the class ratio."""
    counts_df = df.agg(
        F.count_if(F.col(TARGET) == NO).alias("stayed"),
        F.count_if(churned()).alias("left"),
        F.count("*").alias("rows"),
    )
    retained_count = F.col("stayed")
    churned_count = F.col("left")
    total_count = F.col("rows")
    return counts_df.select(
        "*",
        F.stack(F.lit(2), F.lit(NO), retained_count, F.lit(YES), churned_count).alias(
            TARGET, "n"
        ),
    ).select(
        TARGET,
        "n",
        percent(F.col("n"), total_count).alias("pct"),
        (total_count - retained_count - churned_count).alias("unlabelled"),
        F.try_divide(retained_count, churned_count).alias("no_to_yes"),
    )


def categorical_profile(category_counts_df: DataFrame) -> DataFrame:
    """Compute each category's count and percentage of all rows from `category_counts`."""
    totals_df = category_counts_df.groupBy("variable").agg(F.sum("n").alias("rows"))
    return _with_variable_stats(category_counts_df, totals_df).select(
        "variable", "category", "n", percent(F.col("n"), F.col("rows")).alias("pct")
    )


def churn_by_category(category_counts_df: DataFrame) -> DataFrame:
    """Compute the churn rate of each non-null category from `category_counts`."""
    return _churn_rates(
        category_counts_df.filter(F.col("category").isNotNull()), "variable", "category"
    )


def numeric_profile(
    value_counts_df: DataFrame, variables: Sequence[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Compute each variable's moments, exact quartiles and Tukey outlier count from materialized `value_counts`."""
    value, n = F.col("value"), F.col("n")
    p25, p50, p75 = (F.col("quantiles")[index] for index in (1, 2, 3))
    outlier_margin = OUTLIER_IQR_MULTIPLIER * (p75 - p25)
    mean, sum_squared_deviations = weighted_moments(value, n, median=p50)
    profile_df = (
        _with_variable_stats(value_counts_df, _quantiles(value_counts_df, 4))
        .groupBy("variable")
        .agg(
            F.sum(n).alias("n"),
            mean.alias("mean"),
            F.sqrt(F.try_divide(sum_squared_deviations, F.sum(n) - 1)).alias("std"),
            F.min(value).alias("min_value"),
            F.first(p25).alias("p25"),
            F.first(p50).alias("p50"),
            F.first(p75).alias("p75"),
            F.max(value).alias("max_value"),
            sum_where(
                (value < p25 - outlier_margin) | (value > p75 + outlier_margin), n
            ).alias("outliers"),
        )
    )
    variables_df = names_frame(value_counts_df.sparkSession, "variable", variables)
    return variables_df.join(profile_df, "variable", "left").fillna(
        0, ["n", "outliers"]
    )


def churn_by_quantile_bin(value_counts_df: DataFrame, bins: int = 8) -> DataFrame:
    """Compute the churn rate in equal-frequency, right-closed bins from materialized `value_counts`.

    Duplicate bin edges are merged. A variable with at most `bins` distinct values gets one bin per value.
    """
    value = F.col("value")
    edges = F.col("edges")
    bin_index = F.col("bin")
    labelled_df = value_counts_df.filter(F.col("labelled") > 0).withColumn(
        "n", F.col("labelled")
    )
    stats_df = (
        _quantiles(labelled_df, bins)
        .select("variable", F.array_distinct("quantiles").alias("edges"))
        .join(
            labelled_df.groupBy("variable").agg((F.count("*") <= bins).alias("few")),
            "variable",
        )
    )
    num_edges_below = F.greatest(
        F.size(F.filter(edges, lambda edge: edge < value)), F.lit(1)
    )
    is_low_cardinality = F.col("few")
    binned_df = (
        _with_variable_stats(labelled_df, stats_df)
        .withColumn("bin", F.when(~is_low_cardinality, num_edges_below - 1))
        .withColumns(
            {
                "lo": F.coalesce(edges[bin_index], value),
                "hi": F.coalesce(edges[bin_index + 1], value),
            }
        )
    )
    value_rank = F.row_number().over(Window.partitionBy("variable").orderBy("lo")) - 1
    return _churn_rates(binned_df, "variable", "bin", "lo", "hi").withColumn(
        "bin", F.coalesce("bin", value_rank)
    )


def _tenure_counts(value_counts_df: DataFrame) -> DataFrame:
    return value_counts_df.filter(F.col("variable") == "tenure").withColumnRenamed(
        "value", "tenure"
    )


def churn_by_tenure_bin(value_counts_df: DataFrame) -> DataFrame:
    """Compute the churn rate in each fixed tenure band from `value_counts`."""
    binned_df = (
        _tenure_counts(value_counts_df)
        .withColumn("tenure_bin", tenure_bin())
        .dropna(subset="tenure_bin")
    )
    bin_index = F.array_position(F.lit(list(TENURE_LABELS)), F.col("tenure_bin")) - 1
    return _churn_rates(binned_df, "tenure_bin", bin_index.cast("int").alias("bin"))


def class_histograms(value_counts_df: DataFrame, bins: int = 40) -> DataFrame:
    """Build equal-width histograms over each class's own range from `value_counts`, including empty bins."""
    value = F.col("value")
    start = F.col("start")
    end = F.col("end")
    bin_index = F.col("bin")
    group_cols = ["variable", TARGET]
    retained_count = F.col("labelled") - F.col("churned")
    class_counts_df = value_counts_df.select(
        "variable",
        value,
        F.stack(F.lit(2), F.lit(NO), retained_count, F.lit(YES), "churned").alias(
            TARGET, "n"
        ),
    ).filter(F.col("n") > 0)

    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = class_counts_df.groupBy(*group_cols).agg(
        (F.min(value) - padding).alias("start"), (F.max(value) + padding).alias("end")
    )
    assigned_bin = F.least(
        F.floor(F.try_divide((value - start) * bins, end - start)), F.lit(bins - 1)
    )
    binned_df = _with_variable_stats(class_counts_df, ranges_df, group_cols).withColumn(
        "bin", assigned_bin.cast("int")
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*group_cols, bin_index)
        .agg(
            F.first(start + bin_index * (end - start) / bins).alias("lo"),
            F.first(start + (bin_index + 1) * (end - start) / bins).alias("hi"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        )
    )


def correlations(
    cleaned_df: DataFrame, variables: Iterable[str] = NUMERIC_VARIABLES
) -> DataFrame:
    """Compute pairwise Pearson correlations of the variables and the 0/1 target, excluding nulls per pair."""
    numeric_df = cleaned_df.select(
        *(F.col(name).cast("double") for name in variables),
        _is_churned().cast("double").alias(TARGET),
    )
    pair_structs = (
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.regr_count(a, b).alias("n"),
            correlation(F.col(a), F.col(b)).alias("r"),
        )
        for a, b in combinations(numeric_df.columns, 2)
    )
    return numeric_df.agg(F.array(*pair_structs).alias("pairs")).select(
        F.inline("pairs")
    )


def summarize_findings(
    balance_df: DataFrame,
    category_counts_df: DataFrame,
    value_counts_df: DataFrame,
    correlations_df: DataFrame,
) -> DataFrame:
    """Summarize the key churn findings as rows of `finding`, `subject`, row count `n` and `measure`.

    The arguments are the outputs of `target_balance`, `category_counts`, `value_counts` and `correlations` (the last
    on labelled rows only). The measure is a churn percentage, except for F9, which is a correlation with `total_charges`.
    """

    def compute_churn_rate(
        counts_df: DataFrame, finding: str, subject: str
    ) -> DataFrame:
        labelled_count = F.coalesce(F.sum("labelled"), F.lit(0))
        return counts_df.agg(
            F.lit(finding),
            F.lit(subject),
            labelled_count,
            percent(F.sum("churned"), labelled_count),
        )

    class_counts_df = balance_df.select(
        F.col("n").alias("labelled"),
        F.when(churned(), F.col("n")).otherwise(0).alias("churned"),
    )
    tenure_counts_df = _tenure_counts(value_counts_df)
    category_findings_df = (
        churn_by_category(
            category_counts_df.filter(F.col("variable").isin(*CATEGORY_FINDINGS))
        )
        .replace(CATEGORY_FINDINGS, subset="variable")
        .select("variable", "category", "n", "churn_pct")
    )
    total_charges_corr_df = correlations_df.filter(
        F.col("variable_b") == "total_charges"
    )
    return (
        compute_churn_rate(class_counts_df, "F1", "all")
        .union(
            compute_churn_rate(
                tenure_counts_df.filter(F.col("tenure") <= NEW_CLIENT_MONTHS),
                "F2",
                "new",
            )
        )
        .union(
            compute_churn_rate(
                tenure_counts_df.filter(F.col("tenure") >= LONG_TENURE_MONTHS),
                "F2",
                "long",
            )
        )
        .union(category_findings_df)
        .union(total_charges_corr_df.select(F.lit("F9"), "variable_a", "n", "r"))
        .toDF("finding", "subject", "n", "measure")
    )


def estimate_deciles(df: DataFrame, features: Sequence[str], by: str) -> DataFrame:
    """Estimate nine deciles per group and feature within a rank error of 0.001, with the exact non-null count."""
    sketch_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.kll_sketch_agg_double(F.col(name).cast("double"), SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        for name in features
    )
    ranks = F.lit([decile / 10 for decile in range(1, 10)])
    estimates = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE), ranks
    )
    return (
        with_shard(df.select(by, *features))
        .groupBy(by, SHARD)
        .agg(F.array(*sketch_structs).alias("features"))
        .select(by, F.inline("features"))
        .filter(F.col("n") > 0)
        .groupBy(by, "feature")
        .agg(F.sum("n").alias("n"), estimates.alias("estimates"))
        .select(
            by, "feature", "n", F.posexplode("estimates").alias("index", "estimate")
        )
        .select(by, "feature", (F.col("index") + 1).alias("decile"), "n", "estimate")
    )
