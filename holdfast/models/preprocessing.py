"""Imputation, scaling and one-hot encoding, fitted on training rows and stored as a table of slots.

A slot is one position in the model's input vector. Its value is (v - center) / spread, where v is the
numeric feature value, the 0/1 indicator for the slot's category, or `fill_value` if the feature is null.
The statistics are computed here because Spark ML's imputer only approximates the median and its scaler
uses the sample standard deviation.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import weighted_moments
from holdfast.functions.planning import without_whole_stage_codegen
from holdfast.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.operators.ordered import RunningTotals, exact_quantiles
from holdfast.operators.partitioning import lookup_join
from holdfast.parallel import run_concurrently
from holdfast.sources.records import (
    collect_bounded,
    typed_literal,
    records_frame,
    text_array,
)
from holdfast.sources.storage import materialize

INPUTS = "inputs"
SCALED_COLUMNS = tuple(f"{name}_z" for name in NUMERIC_FEATURES)
# Features with more categories than this are encoded with a lookup join instead of an array literal.
MAX_INLINE_CATEGORIES = 256
NO_SLOT = -1


def fit_slots(train: DataFrame) -> DataFrame:
    """Build the slot table: numeric features first, then each categorical feature's values in code point order."""
    numeric_df, categorical_df = run_concurrently(
        train.sparkSession,
        lambda: _numeric_slots(train),
        lambda: _categorical_slots(train),
    )
    return categorical_df.unionByName(numeric_df, allowMissingColumns=True)


def _numeric_slots(train: DataFrame) -> DataFrame:
    value = F.col("value")
    n = F.col("n")
    median = F.col("fill_value")
    counts_df = materialize(
        train.select(*(F.col(name).cast("double") for name in NUMERIC_FEATURES))
        .unpivot([], list(NUMERIC_FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )
    quantiles = exact_quantiles(counts_df.filter(value.isNotNull()), "feature", 2)
    medians = (
        {
            "slot": slot,
            "feature": name,
            "fill_value": quantiles[name][1] if name in quantiles else 0.0,
        }
        for slot, name in enumerate(NUMERIC_FEATURES)
    )
    slots = records_frame(
        train.sparkSession, medians, "slot int, feature string, fill_value double"
    )

    mean, sum_squares = weighted_moments(F.coalesce(value, median), n, median)
    stats_df = (
        counts_df.join(F.broadcast(slots), "feature")
        .groupBy("feature")
        .agg(
            mean.alias("center"),
            F.nullif(F.sqrt(sum_squares / F.sum(n)), F.lit(0.0)).alias("spread"),
        )
    )
    return slots.join(stats_df, "feature", "left").fillna(
        {"center": 0.0, "spread": 1.0}
    )


def _categorical_slots(train: DataFrame) -> DataFrame:
    category = F.col("category")
    counts_df = materialize(
        train.select(
            F.posexplode(F.array(*CATEGORICAL_FEATURES)).alias("feature", "category")
        )
        .filter(category.isNotNull())
        .groupBy("feature", category)
        .agg(F.count("*").alias("n"), F.lit(1).alias("slots"))
        .withColumn("feature", text_array(CATEGORICAL_FEATURES)[F.col("feature")])
    )
    most_frequent = F.min_by(category, F.struct(-F.col("n"), category))
    stats_df = counts_df.groupBy("feature").agg(
        F.count("*").alias("size"), most_frequent.alias("mode")
    )
    stats_by_feature = {
        row.feature: row for row in collect_bounded(stats_df, "features")
    }

    layout, next_slot = [], len(NUMERIC_FEATURES)
    for name in CATEGORICAL_FEATURES:
        if name in stats_by_feature:
            layout.append(
                {
                    "feature": name,
                    "first_slot": next_slot,
                    "mode": stats_by_feature[name].mode,
                }
            )
            next_slot += stats_by_feature[name].size
    blocks_df = records_frame(
        train.sparkSession, layout, "feature string, first_slot int, mode string"
    )
    indexed_df = RunningTotals(["feature"], "category", ["slots"]).of(counts_df)
    return indexed_df.join(F.broadcast(blocks_df), "feature").select(
        (F.col("first_slot") + F.col("slots_so_far") - 1).cast("int").alias("slot"),
        "feature",
        category,
        (category == F.col("mode")).cast("double").alias("fill_value"),
        F.lit(0.0).alias("center"),
        F.lit(1.0).alias("spread"),
    )


def slot_name() -> Column:
    return F.concat_ws("_", "feature", "category")


class Preprocessor:
    """Encodes features using a fitted slot table. Nothing is refitted, so each row is encoded independently."""

    def __init__(self, slots: DataFrame):
        self.slots = slots
        blocks_df = slots.groupBy("feature").agg(
            F.min("slot").alias("first_slot"),
            F.count("*").alias("size"),
            F.max_by(
                F.struct("slot", "fill_value", "center", "spread"), "fill_value"
            ).alias("fill"),
        )
        self._blocks = {
            block.feature: block for block in collect_bounded(blocks_df, "features")
        }
        self.width = sum(block.size for block in self._blocks.values())
        self.categorical = [
            name for name in CATEGORICAL_FEATURES if name in self._blocks
        ]

        inline_features = [
            name
            for name in self.categorical
            if self._blocks[name].size <= MAX_INLINE_CATEGORIES
        ]
        inline_df = slots.filter(F.col("feature").isin(*inline_features)).select(
            "slot", "feature", "category"
        )
        self._categories = defaultdict(list)
        for _, feature, category in sorted(
            collect_bounded(inline_df, "inline categories")
        ):
            self._categories[feature].append(category)

    @classmethod
    def fit(cls, train: DataFrame) -> Preprocessor:
        return cls(materialize(fit_slots(train)))

    @property
    def indicator_slots(self) -> list[range]:
        """The slot range of each categorical feature. A row has at most one active slot per range."""
        blocks = (self._blocks[name] for name in self.categorical)
        return [
            range(block.first_slot, block.first_slot + block.size) for block in blocks
        ]

    def encode(self, features: DataFrame) -> DataFrame:
        """Add SCALED_COLUMNS and `active_slots`, the indices of the one-hot slots set to 1.

        Null categories are imputed with the mode. A category unseen in training activates no slot.
        """
        scaled_cols = []
        for name, column in zip(NUMERIC_FEATURES, SCALED_COLUMNS):
            stats = self._blocks[name].fill
            scaled_cols.append(
                (
                    (F.coalesce(name, F.lit(stats.fill_value)) - stats.center)
                    / stats.spread
                ).alias(column)
            )
        df, slots = features, []
        for name in self.categorical:
            df, slot = self._locate(df, name)
            slots.append(F.coalesce(slot, F.lit(self._blocks[name].fill.slot)))
        active_slots = without_whole_stage_codegen(
            F.array_remove(F.array(*slots), NO_SLOT)
        )
        return df.select(
            *features.columns, *scaled_cols, active_slots.alias("active_slots")
        )

    def with_vector(self, encoded_df: DataFrame) -> DataFrame:
        """Add the INPUTS vector to encoded rows. A single encoder call handles all categorical features."""
        df, input_cols = encoded_df, list(SCALED_COLUMNS)
        if vocabulary := [str(slot) for slot in range(len(SCALED_COLUMNS), self.width)]:
            encoder = CountVectorizerModel.from_vocabulary(
                vocabulary, "_slot_names", "_indicators"
            )
            df = encoder.transform(
                df.withColumn(
                    "_slot_names", F.col("active_slots").cast("array<string>")
                )
            )
            input_cols.append("_indicators")
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=INPUTS, handleInvalid="keep"
        ).transform(df)
        return assembled_df.select(*encoded_df.columns, INPUTS)

    def _locate(self, rows: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """Look up each row's slot for a categorical feature.

        Return the DataFrame, joined to the slot table if needed, and the slot column, which is NO_SLOT for unseen
        categories and null for null values.
        """
        block, value = self._blocks[name], F.col(name)
        if name in self._categories:
            slots = typed_literal(
                [NO_SLOT, *range(block.first_slot, block.first_slot + block.size)],
                "array<int>",
            )
            return rows, F.get(
                slots, F.array_position(text_array(self._categories[name]), value)
            )
        slot_col = f"_slot_of_{name}"
        slots = self.slots.filter(F.col("feature") == name).select(
            F.col("category").alias(name), F.col("slot").alias(slot_col)
        )
        return lookup_join(rows, slots, [name], "left"), F.when(
            value.isNotNull(), F.coalesce(slot_col, F.lit(NO_SLOT))
        )
