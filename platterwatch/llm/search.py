"""Exact top-k inner product search, pruned by segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of n components. Their squared distance is at least the sum over the
segments of n((mean - mean')² + (std - std')²). A vector's *profile* holds its segment means and
standard deviations, scaled by √n. It has the same norm as the vector, so the inner product of two
profiles is an upper bound on that of their vectors. Coarse profiles prune most candidates cheaply,
finer ones prune more, and only the remaining candidates are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384

_REFINEMENT_FACTOR = 4
_BOUNDS_BATCH_SIZE = 2**20
_RELATIVE_TOLERANCE = 1e-9


def quantise_vector(vector_column: str, steps: int) -> Column:
    """Return floor(steps * x) for each component, or null unless all components are finite."""
    doubles = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(steps * x)))


def _compute_profiles(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    segment_size = max(1, math.ceil(vectors.shape[1] / num_segments))
    padded = np.pad(
        vectors.astype(float),
        ((0, 0), (0, num_segments * segment_size - vectors.shape[1])),
    )
    segments = padded.reshape(len(vectors), num_segments, segment_size)
    return math.sqrt(segment_size) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def profiles(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute the profiles of each row, from coarse to fine.

    Levels have 4 segments, then 16 and so on while each segment has at least 4 components.
    Unstructured vectors have nearly equal standard deviations, so those levels cannot prune them.
    The finest level therefore keeps most components as is and summarises only the last eighth.
    """
    levels, num_segments = [], _REFINEMENT_FACTOR
    while not levels or num_segments * _REFINEMENT_FACTOR <= vectors.shape[1]:
        levels.append(_compute_profiles(vectors, num_segments))
        num_segments *= _REFINEMENT_FACTOR
    tail_start = vectors.shape[1] * 7 // 8
    return [
        *levels,
        np.hstack(
            [vectors[:, :tail_start], _compute_profiles(vectors[:, tail_start:], 1)]
        ),
    ]


class ProfiledBlock:
    """A block of integer vectors and their profiles. ``scored`` counts the pairs scored exactly."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.profiles = profiles(vectors)
        self.longest = np.linalg.norm(self.profiles[0], axis=1).max(initial=0)
        self.scored = 0

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` non-self matches as three rows: query ids, ids, scores."""
        results = [np.empty((3, 0), np.int64)]
        batch_size = math.ceil(_BOUNDS_BATCH_SIZE / len(self.ids))
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            for query_id, query, rows in zip(
                batch_ids, batch, self._survivors(batch_ids, batch, k)
            ):
                ids = self.ids[rows]
                scores = self.vectors[rows] @ query
                top_k = np.lexsort((ids, -scores))[:k]
                results.append(
                    [np.full_like(top_k, query_id), ids[top_k], scores[top_k]]
                )
                self.scored += len(rows)
        return np.hstack(results)

    def _survivors(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return, per query, the row indices whose upper bounds meet its threshold at every level.

        Each level computes bounds for all queries at once, over rows still a candidate for any.
        """
        query_profiles = profiles(queries)
        max_scores = np.linalg.norm(query_profiles[0], axis=1) * self.longest
        if max_scores.max() * (1 + _RELATIVE_TOLERANCE) >= 2**63:
            overflow_query_id = query_ids[max_scores.argmax()]
            raise OverflowError(
                f"the scores of query {overflow_query_id} may not fit into 64 bits"
            )
        rows, thresholds = np.arange(len(self.ids)), np.full(len(queries), -math.inf)
        is_candidate = query_ids[:, None] != self.ids
        for query_level, block_level in zip(query_profiles, self.profiles, strict=True):
            bounds = np.where(
                is_candidate, query_level @ block_level[rows].T, -math.inf
            )
            thresholds = np.maximum(thresholds, self._bars(queries, rows, bounds, k))
            is_candidate &= (
                bounds >= (thresholds - _RELATIVE_TOLERANCE * max_scores)[:, None]
            )
            if not (keep_mask := is_candidate.any(axis=0)).all():
                rows, is_candidate = rows[keep_mask], is_candidate[:, keep_mask]
        return [rows[query_mask] for query_mask in is_candidate]

    def _bars(
        self, queries: np.ndarray, rows: np.ndarray, bounds: np.ndarray, k: int
    ) -> np.ndarray:
        """Compute a lower bound on each query's k-th best score by scoring a few promising rows."""
        num_chunks = _REFINEMENT_FACTOR * k
        if not (chunk_size := len(rows) // num_chunks):
            return np.full(len(queries), -math.inf)
        sample_indices = (
            bounds[:, : num_chunks * chunk_size]
            .reshape(-1, num_chunks, chunk_size)
            .argmax(axis=2)
        )
        sample_indices += chunk_size * np.arange(num_chunks)
        scores = np.einsum("qpd,qd->qp", self.vectors[rows[sample_indices]], queries)
        self.scored += scores.size
        is_candidate = np.take_along_axis(bounds, sample_indices, axis=1) > -math.inf
        return np.sort(np.where(is_candidate, scores, -math.inf))[:, -k]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = np.empty((3, 0), np.int64)
    if queries.num_rows and candidates.num_rows:
        vector_columns = queries["vector"], candidates["vector"]
        width = max(
            pc.max(pc.list_value_length(column)).as_py() for column in vector_columns
        )
        query_matrix, candidate_matrix = (
            _to_padded_matrix(column, width) for column in vector_columns
        )
        block = ProfiledBlock(candidates["vec_id"].to_numpy(), candidate_matrix)
        results = block.best(queries["vec_id"].to_numpy(), query_matrix, k)
    return pa.table(list(results), ["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. Both are hash-partitioned
    into blocks of about ``block_rows`` rows, and a task holds one block of each, so either input
    may be arbitrarily large.

    A candidate with the query's id is skipped. Ties go to the smaller id, and if there are fewer
    than ``k`` candidates all are returned. Rows with a null id, vector or component are dropped.
    Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are ranked
    separately, duplicate queries are deduplicated, and different queries with the same id share a
    ranking. An empty input yields empty output, and other columns are ignored. Scores that may
    overflow 64 bits raise an error.
    """

    def assign_blocks(df: DataFrame, block_column: str) -> tuple[DataFrame, Column]:
        """Return the valid rows with their block id, and an array of all block ids."""
        num_blocks = max(1, math.ceil(df.count() / block_rows))
        valid_df = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        valid_df = valid_df.filter(
            F.isnotnull("vec_id") & F.forall("vector", F.isnotnull)
        )
        block_id = F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
        return valid_df.withColumn(block_column, block_id), F.sequence(
            F.lit(0), F.lit(num_blocks - 1)
        )

    query_df, query_block_ids = assign_blocks(queries, "query_block")
    candidate_df, candidate_block_ids = assign_blocks(candidates, "candidate_block")
    query_df = query_df.distinct().withColumn(
        "candidate_block", F.explode(candidate_block_ids)
    )
    candidate_df = candidate_df.withColumn("query_block", F.explode(query_block_ids))
    block_keys = ["query_block", "candidate_block"]
    local_top_k = (
        query_df.groupBy(*block_keys)
        .cogroup(candidate_df.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
