"""Nearest-neighbor search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a permutation prefix: its nearest pivots, in order. Each pivot's
inverted file stores those vectors with the pivot's position in their prefix. Similar vectors have
similar permutations, so a query reads only its own pivots' inverted files, ranks vectors by
Spearman's footrule distance, and reranks the top candidates by exact score.

The index is hash-partitioned by id, so shards stay balanced even when many vectors are similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.texts import positions_in_runs
from tickerlake.operators.per_ticker import repartition_and_group
from tickerlake.session import materialize_as_parquet

_SHARDS_SCHEMA = (
    "shard long, vec_ids array<long>, vectors binary, file_bounds array<long>, "
    "posted_rows binary, posted_places binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double, depth double"
# Maximum number of elements in a matrix chunk that a task holds in memory at once.
_MAX_CHUNK_VALUES = 1 << 22


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` (as doubles), dropping null, zero and non-finite vectors."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.selectExpr(
        "bigint(vec_id)", "cast(embedding AS array<double>) AS embedding"
    ).filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")


def _to_matrix(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ids and each one's lexicographically smallest vector, truncated or zero-padded."""
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    ids = table["vec_id"].to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*matrix.T[::-1], ids] if has_duplicates else [ids])
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, matrix[order[first_indices], :dimensions]


def _iter_row_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    step = max(1, _MAX_CHUNK_VALUES // num_cols)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Append a coordinate that gives all vectors the same norm (Bachrach et al., 2014).

    With that coordinate set to 0 for queries, maximum inner product search reduces to
    nearest-neighbor search.
    """
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each point's `prefix_length` nearest pivots, assuming equal pivot norms."""
    permutations = np.empty((len(points), prefix_length), np.int32)
    for row_slice in _iter_row_slices(len(points), len(pivots)):
        neg_scores = -points[row_slice] @ pivots.T
        nearest = neg_scores.argpartition(prefix_length - 1, axis=1)[:, :prefix_length]
        order = np.take_along_axis(neg_scores, nearest, axis=1).argsort(
            axis=1, kind="stable"
        )
        permutations[row_slice] = np.take_along_axis(nearest, order, axis=1)
    return permutations


def build_inverted_files(
    permutations: np.ndarray, num_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pivot's inverted file bounds, and each posting's row and pivot position."""
    postings = permutations.ravel().argsort(kind="stable")
    rows, positions = np.divmod(postings, permutations.shape[1])
    bounds = permutations.ravel()[postings].searchsorted(np.arange(num_pivots + 1))
    return bounds, rows.astype("<i4"), positions.astype("<i2")


def footrule_distance(
    permutation: np.ndarray, inverted_files: tuple[np.ndarray, ...], num_rows: int
) -> np.ndarray:
    """Return Spearman's footrule distance from a query's permutation to that of each row.

    A pivot missing from a prefix is assigned the position just past its end, so only shared pivots
    reduce a row's distance from the maximum.
    """
    bounds, rows, positions = inverted_files
    lengths = bounds[permutation + 1] - bounds[permutation]
    postings = bounds[permutation].repeat(lengths) + positions_in_runs(lengths)
    max_positions = np.maximum(
        np.arange(len(permutation), dtype=np.int16).repeat(lengths), positions[postings]
    )
    return len(permutation) * (len(permutation) + 1) - 2 * np.bincount(
        rows[postings], len(permutation) - max_positions, num_rows
    )


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index: the materialized `shards`, the `pivots` and the permutation `prefix` length."""

    shards: DataFrame
    shard_count: int
    pivots: np.ndarray
    prefix: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        num_pivots: int = 2048,
        prefix_length: int = 64,
        rows_per_shard: int = 10_000,
    ) -> "PermutationIndex":
        """Index all valid vectors, using a deterministic sample of distinct vectors as pivots."""
        vectors = materialize_as_parquet(filter_valid_vectors(df))
        norm_expr = "aggregate(embedding, 0D, (length, x) -> hypot(length, x))"
        summary_exprs = [
            "count(*)",
            "ifnull(max(size(embedding)), 0)",
            f"ifnull(max({norm_expr}), 1)",
        ]
        count, dimensions, max_norm = vectors.selectExpr(*summary_exprs).first()
        embedding_hash = F.xxhash64("embedding").alias("vec_id")
        pivot_ids = (
            vectors.select(embedding_hash)
            .distinct()
            .orderBy("vec_id")
            .limit(num_pivots)
        )
        sample = (
            vectors.select(embedding_hash, "embedding")
            .join(F.broadcast(pivot_ids), "vec_id")
            .distinct()
        )
        pivots = _augment_vectors(_to_matrix(sample.toArrow(), dimensions)[1], max_norm)
        prefix_length, shard_count = min(prefix_length, len(pivots)), max(
            1, ceil(count / rows_per_shard)
        )

        def build_shard(key: tuple, group: pa.Table) -> pa.Table:
            ids, matrix = _to_matrix(group, dimensions)
            permutations = find_nearest_pivots(
                _augment_vectors(matrix, max_norm), pivots, prefix_length
            )
            bounds, posting_rows, posting_positions = build_inverted_files(
                permutations, len(pivots)
            )
            return pa.table(
                {
                    "shard": [key[0]],
                    "vec_ids": [ids],
                    "vectors": [matrix.astype("<f8").tobytes()],
                    "file_bounds": [bounds],
                    "posted_rows": [posting_rows.tobytes()],
                    "posted_places": [posting_positions.tobytes()],
                }
            )

        sharded_vectors = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count))
        )
        shards = materialize_as_parquet(
            repartition_and_group(sharded_vectors, "shard").applyInArrow(
                build_shard, _SHARDS_SCHEMA
            )
        )
        return cls(shards, shard_count, pivots, prefix_length)

    def search(
        self, queries: DataFrame, k: int, depth: float, rows_per_block: int = 10_000
    ) -> DataFrame:
        """Return each valid query's top `k` hits: `query_id`, `rank`, `vec_id`, `score`, `depth`.

        A hit's depth is the fraction of its shard ranked ahead of it by footrule distance. All
        vectors up to the given `depth`, and at least `k`, are reranked, so a depth of 1 is an exact
        search. Queries are cogrouped with each shard in blocks of about `rows_per_block`. A query
        never matches its own id.
        """
        pivots = self.pivots[:, :-1]
        prefix_length = self.prefix

        def search_block(query_block: pa.Table, shard_table: pa.Table) -> pa.Table:
            hits = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
            for shard in shard_table.to_pylist():
                hits += _search_shard(
                    query_block, shard, pivots, prefix_length, k, depth
                )
            columns = [np.concatenate(column) for column in zip(*hits)]
            return pa.table(columns, ["query_id", "vec_id", "score", "depth"])

        queries = materialize_as_parquet(filter_valid_vectors(queries))
        num_blocks = max(1, ceil(queries.count() / rows_per_block))
        replicated_queries = queries.selectExpr(
            "*",
            f"explode(sequence(0L, {self.shard_count - 1})) AS shard",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        )
        replicated_shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        grouped_sides = (
            repartition_and_group(side, "shard", "block")
            for side in (replicated_queries, replicated_shards)
        )
        hits = (
            next(grouped_sides)
            .cogroup(next(grouped_sides))
            .applyInArrow(search_block, _HITS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", *hits.columns[1:]
        )

    def depth_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> float:
        """Estimate the search depth needed to reach `recall`, from a deterministic query sample."""
        sample = (
            filter_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id"), "embedding")
            .limit(sample_size)
        )
        return (
            self.search(sample, k, 1.0).agg(F.percentile("depth", recall)).first()[0]
            or 0.0
        )


def _search_shard(
    query_block: pa.Table,
    shard: dict,
    pivots: np.ndarray,
    prefix_length: int,
    k: int,
    depth: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    ids = np.array(shard["vec_ids"], np.int64)
    vectors = np.frombuffer(shard["vectors"], "<f8").reshape(len(ids), -1)
    inverted_files = (
        np.array(shard["file_bounds"]),
        np.frombuffer(shard["posted_rows"], "<i4").astype(np.intp),
        np.frombuffer(shard["posted_places"], "<i2"),
    )
    cutoff_index = min(max(ceil(depth * len(ids)), k), len(ids) - 1)
    query_ids, queries = _to_matrix(query_block, vectors.shape[1])
    for query_id, query, permutation in zip(
        query_ids, queries, find_nearest_pivots(queries, pivots, prefix_length)
    ):
        distances = footrule_distance(permutation, inverted_files, len(ids))
        sorted_distances = np.sort(distances)
        candidates = np.flatnonzero(
            (distances <= sorted_distances[cutoff_index]) & (ids != query_id)
        )
        # Unlike a BLAS product, einsum sums every row the same way, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[candidates], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        depths = sorted_distances.searchsorted(distances[candidates[top_k]]) / len(ids)
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[
            top_k
        ], depths


def find_nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, breaking ties by smaller id.

    Both inputs must have `vec_id` and `embedding`. The search depth is tuned on a query sample to
    reach `recall`, so it is low for clustered data and high otherwise. Scores are exact. Null, zero
    and non-finite vectors are ignored, shorter vectors are zero-padded, and rows are deduplicated
    by id.
    """
    index = PermutationIndex.build(vectors)
    return index.search(queries, k, index.depth_for(queries, k, recall)).drop("depth")
