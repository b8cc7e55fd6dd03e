"""Exact top-k inner-product search by the three-phase uniform threshold (Cao and Wang, 2004).

A score is the sum of partial scores over `m` slices of the dimensions, and each candidate shard
holds one list of partial scores per query and slice.

1. Each shard computes full scores for the top entries of its lists. The k-th best across shards
   is a safe cutoff: k candidates are known to reach it.
2. The cutoff is sent to every shard. A candidate that reaches it scores at least `cutoff / m` in
   some list, so only entries that meet this uniform threshold are needed.
3. Their missing partial scores are looked up, and the top k by exact sum are returned.

Query blocks are paired with candidate shards in tiles of bounded size, so both inputs can be any
size. A shard holds full vectors and computes scores locally: a tile emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartledger.llm.batches import from_lists
from chartledger.operators.grouping import latest_per_key
from chartledger.sources.tables import materialize, scratch_steps

# Inner products of vectors below this squared norm, and all their partial sums, fit in a long.
MAX_SQUARED_NORM = 2.0**62

# Number of queries whose partial scores are held in memory at once.
QUERIES_PER_STEP = 64

MIN_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to `floor(scale * x)`, or null if it is non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: Column | str = "embedding",
    exclude_self: bool = True,
    slices: int = 2,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Vectors must hold integers, such as the output of `quantize`, so scores are exact. Ties go to
    the smaller id. With `exclude_self`, a query is not matched to the candidate with the same id.

    Rows are skipped if the id, vector or any component is null, or if the squared norm reaches
    `MAX_SQUARED_NORM`. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    with scratch_steps(queries.sparkSession) as checkpoints:
        valid_queries, query_count = checkpoints.keep_counting(
            _select_valid_vectors(queries, key, vector)
        )
        valid_candidates, candidate_count = checkpoints.keep_counting(
            _select_valid_vectors(candidates, key, vector)
        )
        num_blocks, num_shards = (
            math.ceil(n / tile_rows) or 1 for n in (query_count, candidate_count)
        )

        def run_phase(
            phase_queries: DataFrame, phase: Callable[[_Tile], pa.Table]
        ) -> DataFrame:
            def search(block: pa.Table, shard: pa.Table) -> pa.Table:
                return phase(_Tile(block, shard, k, slices, exclude_self))

            by_block = _assign_to_tiles(
                phase_queries, "block", num_blocks, "shard", num_shards
            )
            by_shard = _assign_to_tiles(
                valid_candidates, "shard", num_shards, "block", num_blocks
            )
            tiles = by_block.groupBy("block", "shard").cogroup(
                by_shard.groupBy("block", "shard")
            )
            return _rank_top_k(
                tiles.applyInArrow(search, "query_id long, vec_id long, score long"), k
            )

        cutoffs = run_phase(valid_queries, _Tile.list_tops).filter(F.col("rank") == k)
        cutoffs = checkpoints.keep(
            cutoffs.selectExpr("query_id AS id", "score AS cutoff")
        )
        return materialize(
            run_phase(valid_queries.join(cutoffs, "id", "left"), _Tile.above_cutoffs)
        )


def _select_valid_vectors(df: DataFrame, key: str, vector: Column | str) -> DataFrame:
    vectors = df.select(key, vector).toDF("id", "vector")
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError("vectors must hold whole numbers; see `quantized`")
    vectors = vectors.selectExpr(
        "bigint(id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_vectors = vectors.filter(
        F.isnotnull("id") & (squared_norm < MAX_SQUARED_NORM)
    )
    return latest_per_key(valid_vectors, ["id"], ["vector"])


def _assign_to_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-bucket rows by id into `bucket_col`, and replicate them for each `replica_col` value."""
    bucketed = df.withColumn(
        bucket_col, F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
    )
    return bucketed.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scores.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _Tile:
    """A block of queries and a shard of candidates, processed in a single task."""

    def __init__(
        self, block: pa.Table, shard: pa.Table, k: int, slices: int, exclude_self: bool
    ):
        self._block = block
        self._k = k
        self._exclude_own = exclude_self
        self._query_ids = block["id"].to_numpy()
        self._ids = shard["id"].to_numpy()
        queries, vectors = _to_padded_matrices(block["vector"], shard["vector"])

        # Duplicate vectors tie, so keep only their k smallest ids, plus one in case of a self-match.
        group_ids = np.unique(
            vectors.view(f"V{vectors.shape[1] * 8}"), return_inverse=True
        )[1]
        candidate_indices = _top_indices_per_group(
            group_ids.ravel(), [self._ids], k + 1
        )
        self._ids, vectors = self._ids[candidate_indices], vectors[candidate_indices]

        # Floating point is much faster, and exact as long as every sum fits in the mantissa.
        max_norms = [
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (queries, vectors)
        ]
        dtype = np.float64 if math.prod(max_norms) < 2**52 else np.int64
        self._queries = np.array_split(queries.astype(dtype), slices, axis=1)
        self._vectors = np.array_split(vectors.astype(dtype), slices, axis=1)

    def list_tops(self) -> pa.Table:
        """Phase 1: return each query's top k among the highest-scoring candidates of each slice."""
        depth = min(self._k + 1, len(self._ids))
        results = []
        for query_indices, partial_scores in self._steps():
            thresholds = [
                np.partition(scores, -depth, axis=1)[:, [-depth]]
                for scores in partial_scores
            ]
            results.append(
                self._resolve(
                    query_indices,
                    partial_scores,
                    thresholds,
                    np.full(len(query_indices), MIN_SCORE),
                )
            )
        return _score_table(results)

    def above_cutoffs(self) -> pa.Table:
        """Phases 2 and 3: return each query's top k among the candidates that reach its cutoff."""
        cutoffs = self._block["cutoff"].fill_null(MIN_SCORE).to_numpy()
        results = []
        for query_indices, partial_scores in self._steps():
            threshold = cutoffs[query_indices, None] // len(partial_scores)
            results.append(
                self._resolve(
                    query_indices,
                    partial_scores,
                    [threshold] * len(partial_scores),
                    cutoffs[query_indices],
                )
            )
        return _score_table(results)

    def _steps(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of query indices with their partial scores per slice and candidate."""
        for start in range(
            0, len(self._query_ids) if len(self._ids) else 0, QUERIES_PER_STEP
        ):
            query_indices = np.arange(
                start, min(start + QUERIES_PER_STEP, len(self._query_ids))
            )
            yield query_indices, [
                queries[query_indices] @ vectors.T
                for queries, vectors in zip(self._queries, self._vectors)
            ]

    def _resolve(
        self,
        query_indices: np.ndarray,
        partial_scores: list[np.ndarray],
        thresholds: list[np.ndarray],
        cutoffs: np.ndarray,
    ) -> np.ndarray:
        """Select the entries that meet the threshold in any slice, and rank them by full score."""
        meets_threshold = np.logical_or.reduce(
            [
                scores >= threshold
                for scores, threshold in zip(partial_scores, thresholds)
            ]
        )
        row_indices, candidate_indices = np.nonzero(meets_threshold)
        scores = sum(
            partial[row_indices, candidate_indices].astype(np.int64)
            for partial in partial_scores
        )
        entries = np.column_stack(
            [
                self._query_ids[query_indices[row_indices]],
                self._ids[candidate_indices],
                scores,
            ]
        )
        is_self_match = self._exclude_own & (entries[:, 0] == entries[:, 1])
        entries = entries[(scores >= cutoffs[row_indices]) & ~is_self_match]
        return entries[
            _top_indices_per_group(
                entries[:, 0], [-entries[:, 2], entries[:, 1]], self._k
            )
        ]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to the same width."""
    flattened = [
        (values, np.diff(offsets)) for values, offsets in map(from_lists, columns)
    ]
    width = max(lengths.max(initial=1) for _, lengths in flattened)
    matrices = [np.zeros((len(lengths), width), np.int64) for _, lengths in flattened]
    for matrix, (values, lengths) in zip(matrices, flattened):
        matrix[np.arange(width) < lengths[:, None]] = values
    return matrices


def _top_indices_per_group(
    group_ids: np.ndarray, sort_keys: list[np.ndarray], limit: int
) -> np.ndarray:
    """Return the indices of the first `limit` rows in each group, ordered by `sort_keys`."""
    indices = np.lexsort([*reversed(sort_keys), group_ids])
    ranks = np.arange(len(group_ids)) - np.searchsorted(
        group_ids[indices], group_ids[indices]
    )
    return indices[ranks < limit]


def _score_table(results: list[np.ndarray]) -> pa.Table:
    entries = np.concatenate([np.empty((0, 3), np.int64), *results])
    return pa.table(list(entries.T), names=["query_id", "vec_id", "score"])
