"""Exact top-k inner-product search over vectors bucketed by norm, based on LEMP (Teflioudi et al., 2015)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from holdfast.llm.arrays import list_array_to_matrix, concat_ranges, run_offsets
from holdfast.llm.vectors import FINITE_VECTORS_SQL, is_finite, norm
from holdfast.sources.records import collect_bounded, records_array, records_frame
from holdfast.sources.storage import materialize

# Maximum ratio between the largest and smallest norm in a norm class.
NORM_CLASS_RATIO = 1.1
# Approximate number of vector components per task on each side (queries and candidates).
BLOCK_COMPONENTS = 2**18
# Number of queries and candidates that a task compares at a time.
QUERY_ROWS, BUCKET_ROWS = 256, 1024
# At or above this local cosine threshold, prune on the query's FOCUS largest coordinates instead of on norm alone.
COORDINATE_THRESHOLD, FOCUS = 0.85, 5
# Cosine tolerance on the pruning bounds, so that rounding errors can't drop a tie.
BOUND_TOLERANCE = 1e-6

BLOCK_KEY = ["length_class", "part", "block"]

# Brute-force DuckDB reference query for the `search_embeddings` job.
TOP_INNER_PRODUCTS_SQL = f"""
WITH fixed AS MATERIALIZED (SELECT vec_id, [floor(1024 * x) FOR x IN vector] AS vector FROM ({FINITE_VECTORS_SQL})),
scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM fixed asking JOIN fixed offered ON asking.vec_id <> offered.vec_id WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, 1-based `rank`, candidate id, `score`.

    Ties are broken by ascending id. Integer vectors are scored exactly as longs, and all others as doubles. Vectors
    with fewer dimensions are zero-padded. Rows with a null id, a null vector, or a null or non-finite component are
    dropped. Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored.

    The highest-norm candidates give each query an initial lower bound on its k-th score, and norm classes that
    can't reach this bound are pruned. The rest are searched block by block, so neither side has to fit in a task or
    be broadcast. Buckets are scanned in descending norm order, tightening the bound after each one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    query_vectors, candidate_vectors = (
        _prepare_vectors(df, id_col, vector_col, score_type)
        for df in (queries, candidates)
    )

    norm_class = F.floor(F.log(NORM_CLASS_RATIO, F.greatest("norm", F.lit(1e-300))))
    candidate_vectors = candidate_vectors.withColumn("length_class", norm_class)
    aggregations = (
        F.count("*").alias("rows"),
        F.max("norm").alias("longest"),
        F.max(F.size("vector")).alias("width"),
    )
    class_stats = collect_bounded(
        candidate_vectors.groupBy("length_class").agg(*aggregations), "length classes"
    )
    query_stats = query_vectors.agg(*aggregations).fillna(0).first()
    if score_type == "long" and any(
        query_stats.longest * stats.longest >= 2**63 for stats in class_stats
    ):
        raise OverflowError(
            "The inner products may not fit in a long; pass the vectors as doubles"
        )
    dim = max(1, query_stats.width, *(stats.width for stats in class_stats))
    top_norm_sample = candidate_vectors.filter(
        _in_top_norm_sample(class_stats, BUCKET_ROWS + k)
    ).toArrow()

    def compute_lower_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for search in _search_in_batches(
                pa.Table.from_batches([batch]), top_norm_sample, k, dim, exclude_own_id
            ):
                yield search.queries.drop_columns("floor").append_column(
                    "floor", pa.array(search.floors)
                )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [
            search.result()
            for search in _search_in_batches(
                query_block, candidate_block, k, dim, exclude_own_id
            )
        ]
        arrow_score_type = pa.int64() if score_type == "long" else pa.float64()
        return pa.Table.from_batches(
            results,
            pa.schema(
                {"query_id": pa.int64(), "id": pa.int64(), "score": arrow_score_type}
            ),
        )

    unbounded_queries = query_vectors.withColumn("floor", F.lit(float("-inf")))
    bounded_queries = materialize(
        unbounded_queries.mapInArrow(compute_lower_bounds, unbounded_queries.schema)
    )
    query_blocks, candidate_blocks = _replicate_to_blocks(
        bounded_queries,
        query_stats.rows,
        candidate_vectors,
        class_stats,
        max(BLOCK_COMPONENTS // dim, BUCKET_ROWS),
    )
    cogrouped = query_blocks.groupBy(*BLOCK_KEY).cogroup(
        candidate_blocks.groupBy(*BLOCK_KEY)
    )
    block_top_k = cogrouped.applyInArrow(
        search_block, f"query_id long, id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return block_top_k.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).filter(F.col("rank") <= k)


def _prepare_vectors(
    rows: DataFrame, id_col: str, vector_col: str, number: str
) -> DataFrame:
    valid_rows = rows.filter(F.col(id_col).isNotNull() & is_finite(F.col(vector_col)))
    by_id = valid_rows.groupBy(F.col(id_col).cast("long").alias("id"))
    deduplicated = by_id.agg(F.max(vector_col).cast(f"array<{number}>").alias("vector"))
    return materialize(deduplicated.withColumn("norm", norm(F.col("vector"))))


def _in_top_norm_sample(class_stats: list[Row], rows: int) -> Column:
    """Return a predicate selecting about `rows` candidates from the top norm classes, sampling the last one needed.

    Any subset of candidates gives valid bounds. A sort with a limit would instead gather `rows` rows from every task.
    """
    norm_class = F.col("length_class")
    for stats in sorted(class_stats, key=lambda stats: -stats.length_class):
        if stats.rows > rows:
            is_sampled = F.pmod(F.xxhash64("id"), F.lit(stats.rows)) < rows
            return (norm_class > stats.length_class) | (
                (norm_class == stats.length_class) & is_sampled
            )
        rows -= stats.rows
    return F.lit(True)


def _replicate_to_blocks(
    queries: DataFrame,
    query_count: int,
    candidates: DataFrame,
    class_stats: list[Row],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides to pair each `block` of queries with each `part` of their unpruned norm classes."""
    class_plans = records_array(
        (
            {**stats.asDict(), "parts": math.ceil(stats.rows / block_rows)}
            for stats in class_stats
        ),
        "length_class long, longest double, parts long",
    )
    num_blocks = F.lit(max(1, math.ceil(query_count / block_rows))).cast("long")
    eligible_classes = F.filter(
        class_plans,
        lambda plan: F.col("norm") * plan.longest * (1 + BOUND_TOLERANCE)
        >= F.col("floor"),
    )
    query_classes = queries.select("*", F.inline(eligible_classes))
    class_records = (
        row.asDict()
        for row in collect_bounded(
            query_classes.select("length_class", "parts").distinct(), "classes"
        )
    )
    required_classes = F.broadcast(
        records_frame(
            queries.sparkSession, class_records, "length_class long, parts long"
        )
    )

    def assign_salt(count: Column) -> Column:
        return F.pmod(F.xxhash64("id"), count)

    def explode_salts(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    required_candidates = candidates.join(required_classes, "length_class")
    return (
        query_classes.withColumn("block", assign_salt(num_blocks)).withColumn(
            "part", explode_salts(F.col("parts"))
        ),
        required_candidates.withColumn("part", assign_salt(F.col("parts"))).withColumn(
            "block", explode_salts(num_blocks)
        ),
    )


def _search_in_batches(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int, exclude_own_id: bool
) -> Iterator[_TopKSearch]:
    """Yield a completed search for each query batch, scanning candidate buckets in descending norm order."""
    sorted_candidates = candidates.sort_by(
        [("norm", "descending"), ("id", "ascending")]
    ).combine_chunks()
    buckets = [
        _VectorBatch(batch, dim)
        for batch in sorted_candidates.to_batches(BUCKET_ROWS)
        if len(batch)
    ]
    for batch in queries.to_batches(QUERY_ROWS):
        search = _TopKSearch(batch, k, dim, exclude_own_id)
        for bucket in buckets:
            search.visit(bucket)
        yield search


class _VectorBatch:
    def __init__(self, rows: pa.RecordBatch, dim: int):
        self.ids = rows["id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.values = list_array_to_matrix(rows["vector"], dim)
        self.directions = self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


class _TopKSearch:
    """Running top-k results for a query batch. `floors` holds the minimum score a new candidate needs per query."""

    def __init__(self, queries: pa.RecordBatch, k: int, dim: int, exclude_own_id: bool):
        self.queries = queries
        self.floors = queries["floor"].to_numpy().copy()
        self._own = _VectorBatch(queries, dim)
        self._k = k
        self._exclude_own_id = exclude_own_id
        self._focus = np.argsort(-np.abs(self._own.directions), axis=1)[:, :FOCUS]
        self._best = (
            np.empty(0, np.intp),
            np.empty(0, np.int64),
            np.empty(0, self._own.values.dtype),
        )

    def result(self) -> pa.RecordBatch:
        query_indices, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._own.ids[query_indices], "id": ids, "score": scores}
        )

    def visit(self, bucket: _VectorBatch) -> None:
        """Search one bucket, choosing each query's pruning strategy from its local threshold.

        The local threshold is the cosine that the bucket's highest-norm vector needs to reach the query's lower
        bound. If it exceeds 1, no vector can qualify and the query skips the bucket.
        """
        max_scores = self._own.norms * bucket.norms[0]
        local_thresholds = np.divide(
            self.floors,
            max_scores,
            out=np.where(self.floors > 0, np.inf, -np.inf),
            where=max_scores > 0,
        )
        for query_mask, prune in (
            (local_thresholds < COORDINATE_THRESHOLD, self._by_length),
            (
                (local_thresholds >= COORDINATE_THRESHOLD)
                & (local_thresholds <= 1 + BOUND_TOLERANCE),
                self._by_coordinates,
            ),
        ):
            if query_mask.any():
                query_indices = np.flatnonzero(query_mask)
                row_indices, candidate_indices = np.nonzero(
                    prune(query_indices, bucket)
                )
                self._verify(query_indices[row_indices], candidate_indices, bucket)

    def _by_length(self, query_indices: np.ndarray, bucket: _VectorBatch) -> np.ndarray:
        """Score the candidates whose norm is large enough for any query, and return a mask of possible top-k pairs."""
        norm_products = np.outer(self._own.norms[query_indices], bucket.norms)
        lower_bounds = self.floors[query_indices, None]
        count = np.count_nonzero(
            (norm_products * (1 + BOUND_TOLERANCE) >= lower_bounds).any(axis=0)
        )
        scores = (
            self._own.directions[query_indices] @ bucket.directions[:count].T
        ) * norm_products[:, :count]
        if count > self._k:
            # The top k may include the query itself, so use the (k + 1)-th score as the bound.
            lower_bounds = np.maximum(
                lower_bounds,
                np.partition(scores, -self._k - 1, axis=1)[:, [-self._k - 1]],
            )
        return scores + BOUND_TOLERANCE * norm_products[:, :1] >= lower_bounds

    def _by_coordinates(
        self, query_indices: np.ndarray, bucket: _VectorBatch
    ) -> np.ndarray:
        """Prune on a cosine upper bound: the product on the focus coordinates plus the largest possible residual."""
        query_coords = np.take_along_axis(
            self._own.directions[query_indices], self._focus[query_indices], axis=1
        )
        candidate_coords = bucket.directions.T[self._focus[query_indices]]
        squared_residuals = np.maximum(1 - (query_coords**2).sum(axis=1), 0)[
            :, None
        ] * np.maximum(1 - (candidate_coords**2).sum(axis=1), 0)
        max_cosines = (
            np.einsum("qf,qfc->qc", query_coords, candidate_coords)
            + np.sqrt(squared_residuals)
            + BOUND_TOLERANCE
        )
        return (
            max_cosines * np.outer(self._own.norms[query_indices], bucket.norms)
            >= self.floors[query_indices, None]
        )

    def _verify(
        self,
        query_indices: np.ndarray,
        candidate_indices: np.ndarray,
        bucket: _VectorBatch,
    ) -> None:
        """Compute exact scores for the pairs, then update each query's top k and lower bound."""
        if self._exclude_own_id:
            ids_differ = self._own.ids[query_indices] != bucket.ids[candidate_indices]
            query_indices, candidate_indices = (
                query_indices[ids_differ],
                candidate_indices[ids_differ],
            )
        offsets = run_offsets(query_indices)
        scores = [
            (
                bucket.values[candidate_indices[start:stop]]
                * self._own.values[query_indices[start]]
            ).sum(axis=1)
            for start, stop in zip(offsets, offsets[1:])
        ]
        query_indices, ids = np.concatenate(
            [self._best[0], query_indices]
        ), np.concatenate([self._best[1], bucket.ids[candidate_indices]])
        scores = np.concatenate([self._best[2], *scores])
        order = np.lexsort((ids, -scores, query_indices))
        ranks = concat_ranges(1, np.diff(run_offsets(query_indices[order])))
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._best = query_indices[top_k], ids[top_k], scores[top_k]
        self.floors[query_indices[kth]] = np.maximum(
            self.floors[query_indices[kth]], scores[kth]
        )
