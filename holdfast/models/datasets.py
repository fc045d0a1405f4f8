"""Datasets for model training and evaluation."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.contract import ID
from holdfast.functions.hashing import DEFAULT_SEED, sampling_key, hex_prefix_to_uint32
from holdfast.functions.labels import churned
from holdfast.models.narrowing import ReducedRows
from holdfast.models.preprocessing import INPUTS, SCALED_COLUMNS, Preprocessor
from holdfast.operators.splitting import SPLITS, TEST, TRAIN, VALIDATION, only
from holdfast.sources.digests import Digest, digests_by
from holdfast.sources.storage import checkpoint, materialize

LABEL, WEIGHT = "label", "weight"
MAX_ROWS_PER_PARTITION = 500_000
# Below this size, the tasks for each tree level spend more time on startup and sending node statistics than on rows.
MIN_ROWS_PER_PARTITION = 32_000
ROWS_PER_PACK = 32


def sample_rows(
    df: DataFrame, total_rows: int, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first `sample_size` of `total_rows` rows in seeded hash order. Rows with a null id sort first.

    Prefilters to about twice the sample size before sorting. Otherwise every task would send its own top rows to a
    single task. The fraction is doubled while too few rows pass, which can happen when many rows share an id.
    """
    sort_key = sampling_key(seed)
    fraction = (2 * sample_size + 100) / max(total_rows, 1)
    while fraction < 1:
        candidates = df.filter(
            F.coalesce(hex_prefix_to_uint32(sort_key), F.lit(0)) <= fraction * 2**32
        )
        if candidates.count() >= sample_size:
            df = candidates
            break
        fraction *= 2
    # Precompute the sort key: ordering by the expression would rehash both ids on every comparison.
    return (
        df.withColumn("_draw", sort_key)
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


def with_class_weights(
    df: DataFrame, pos_weight: float, neg_weight: float
) -> DataFrame:
    return df.withColumn(
        WEIGHT, F.when(F.col(LABEL) == 1, pos_weight).otherwise(neg_weight)
    )


class TrainingSet:
    """Labelled feature rows and the preprocessor fitted on them.

    Each encoding is computed once, when a learner first requests it, and shared by all models.
    """

    def __init__(self, train: DataFrame):
        self.positives, self.negatives = train.agg(
            F.count_if(churned()), F.count_if(~churned())
        ).first()
        if not self.positives or not self.negatives:
            raise ValueError(
                f"Training needs both classes, but {self.positives} left and {self.negatives} stayed"
            )
        self.size = self.positives + self.negatives
        self.preprocessor = Preprocessor.fit(train)
        self._train = train
        self._vectors: dict[tuple[int, ...], DataFrame] = {}
        self._narrowed: dict[tuple[int, ...], ReducedRows] = {}
        self._encoding = threading.RLock()

    def _encoded(self, df: DataFrame) -> DataFrame:
        label = churned().cast("double").alias(LABEL)
        return self.preprocessor.encode(df).select(
            label, *SCALED_COLUMNS, "active_slots"
        )

    @property
    def record_type(self) -> np.dtype:
        """The structured dtype of a packed row. Training rows have one active slot per categorical feature."""
        slots_spec = np.min_scalar_type(self.preprocessor.width), (
            len(self.preprocessor.categorical),
        )
        return np.dtype(
            [
                (LABEL, "u1"),
                ("numbers", "f8", (len(SCALED_COLUMNS),)),
                ("active_slots", *slots_spec),
            ]
        )

    @cached_property
    def packed_rows(self) -> DataFrame:
        """All encoded rows, serialized ROWS_PER_PACK per binary `pack` to avoid per-row conversion on every pass."""
        record_type = self.record_type

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = np.empty(batch.num_rows, record_type)
                records[LABEL] = batch[LABEL].to_numpy()
                records["numbers"] = np.column_stack(
                    [batch[name] for name in SCALED_COLUMNS]
                )
                records["active_slots"] = (
                    batch["active_slots"]
                    .flatten()
                    .to_numpy()
                    .reshape(batch.num_rows, -1)
                )
                packs = [
                    records[i : i + ROWS_PER_PACK].tobytes()
                    for i in range(0, len(records), ROWS_PER_PACK)
                ]
                yield pa.record_batch({"pack": packs})

        return materialize(
            self._encoded(self._train).mapInArrow(pack_batches, "pack binary")
        )

    def weighted(
        self,
        pos_weight: float,
        neg_weight: float,
        num_rows: int | None = None,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Return the label, feature vector and class weight of `num_rows` rows (all by default) for Spark ML."""
        return with_class_weights(
            self._stored_vectors(num_rows or self.size, seed), pos_weight, neg_weight
        )

    def narrowed(
        self, num_rows: int, min_leaf: int, seed: int = DEFAULT_SEED
    ) -> ReducedRows:
        """Return the same sample as `weighted`, reduced and unweighted, for trees that try all features per split."""
        key = num_rows, min_leaf, seed
        with self._encoding:
            if key not in self._narrowed:
                vectors = self._stored_vectors(num_rows, seed)
                self._narrowed[key] = ReducedRows.of(
                    vectors, self.preprocessor.indicator_slots, min_leaf
                )
        return self._narrowed[key]

    def _stored_vectors(self, num_rows: int, seed: int) -> DataFrame:
        with self._encoding:
            if (num_rows, seed) not in self._vectors:
                self._vectors[num_rows, seed] = self._vector_rows(num_rows, seed)
        return self._vectors[num_rows, seed]

    def sample(self, num_rows: int, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return a stratified sample of `num_rows` rows, taking the first rows of each class in seeded hash order."""
        if num_rows >= self.size:
            return self._train
        positives = min(
            max(round(num_rows * self.positives / self.size), 1), num_rows - 1
        )
        churned_df = sample_rows(
            self._train.filter(churned()), self.positives, positives, seed
        )
        return churned_df.union(
            sample_rows(
                self._train.filter(~churned()),
                self.negatives,
                num_rows - positives,
                seed,
            )
        )

    def _vector_rows(self, num_rows: int, seed: int) -> DataFrame:
        # Bootstrap sampling is positional, so partitioning and row order must depend only on the data, not on input
        # files or cluster size. Small datasets get few partitions because each task adds overhead to every iteration.
        preferred_partitions = min(
            math.isqrt(num_rows) // 40, max(num_rows // MIN_ROWS_PER_PARTITION, 3)
        )
        num_partitions = max(
            preferred_partitions, math.ceil(num_rows / MAX_ROWS_PER_PARTITION)
        )
        encoded = self._encoded(
            self.sample(num_rows, seed)
            .repartition(num_partitions, ID)
            .sortWithinPartitions(ID)
        )
        return checkpoint(
            self.preprocessor.with_vector(encoded)
            .select(LABEL, INPUTS)
            .withMetadata(INPUTS, {})
        )

    def class_weights(self, class_weight: str) -> tuple[float, float]:
        """Return the (churned, retained) weights: 1 for 'none', or equal total weight per class for 'balanced'."""
        if class_weight == "balanced":
            return self.size / (2 * self.positives), self.size / (2 * self.negatives)
        if class_weight == "none":
            return 1.0, 1.0
        raise ValueError(
            f"class_weight must be 'balanced' or 'none', not {class_weight!r}"
        )


class Splits:
    """Feature rows with a `split` column. Encodings and digests are computed lazily and cached."""

    def __init__(self, customers: DataFrame):
        self.customers = customers
        self.train, self.validation, self.test = (
            only(split, customers) for split in (TRAIN, VALIDATION, TEST)
        )

    @cached_property
    def training_set(self) -> TrainingSet:
        return TrainingSet(self.train)

    @cached_property
    def digests(self) -> dict[str, Digest]:
        return digests_by(self.customers, "split", SPLITS)

    @property
    def provenance(self) -> dict[str, int | str]:
        """The values of PROVENANCE_FIELDS, which link a result to its source data."""
        train = self.digests[TRAIN]
        validation = self.digests[VALIDATION]
        return {
            "train_rows": train.rows,
            "validation_rows": validation.rows,
            "train_sha256": train.sha256,
            "validation_sha256": validation.sha256,
        }


PROVENANCE_FIELDS = "train_rows bigint, validation_rows bigint, train_sha256 string, validation_sha256 string"
