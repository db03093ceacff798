"""Find correlated tickers exactly, without materializing a row for every pair.

Tickers are hashed into blocks of bounded size, so a large industry just produces more blocks. Each
pair of blocks (a tile) is processed in one task, which computes its correlations by chunked matrix
multiplication. A task emits only reduced results: the top peers or one edge per ticker.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import TIE_DECIMALS
from tickerlake.operators.components import find_connected_components
from tickerlake.operators.index import join_index_closes
from tickerlake.operators.joins import join_lookup
from tickerlake.operators.per_ticker import repartition_and_group
from tickerlake.session import materialize

# Tickers per block: 80 MB for a year of returns. Each ticker is shuffled once per block in its pool.
BLOCK_SIZE = 40_000
# Maximum number of correlations a task holds in memory at once (64 MB).
MAX_CHUNK_VALUES = 8_000_000
# Maximum tickers per matrix multiplication chunk and per normalization slice, respectively.
_STRIP_ROWS, _PART_ROWS = 128, 1_000
# Smaller pools are still split into a few blocks for parallelism. This does not affect results.
_SMALL_BLOCK, _FEW_BLOCKS = 4_000, 4


def build_return_vectors(closes: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Build a daily `returns` array for each ticker with a positive close on every index date.

    Tickers with constant returns are excluded because their correlation is undefined.
    """
    trading_day_count = index_closes.select(F.count("*")).scalar()
    returns_expr = "transform(slice(path, 2, size(path)), (day, i) -> day.close / path[i].close - 1)"
    return (
        join_index_closes(closes, index_closes)
        .groupBy("ticker")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bar_date, close_price AS close))) AS path"
            )
        )
        .filter(F.size("path") == trading_day_count)
        .selectExpr("ticker", f"{returns_expr} AS returns")
        .filter("array_min(returns) < array_max(returns)")
    )


@dataclass
class _Block:
    """A block's `pool` and `ticker` columns and matching unit vectors, sorted by ticker."""

    names: pa.Table
    vectors: np.ndarray

    @classmethod
    def gather(cls, parts: list[tuple[pa.RecordBatch, np.ndarray]]) -> "_Block":
        """Merge `parts` into a block sorted by ticker, emptying the list to free its vectors."""
        names = pa.Table.from_batches([part[0] for part in parts])
        sort_order = pc.sort_indices(names["ticker"]).to_numpy()
        vectors = np.empty((len(names), parts[0][1].shape[1]))
        positions = sort_order.argsort()
        while parts:
            part = parts.pop()[1]
            vectors[positions[-len(part) :]], positions = part, positions[: -len(part)]
        return cls(names.take(sort_order), vectors)


def _normalize_returns(batch: pa.RecordBatch, mask: np.ndarray) -> np.ndarray:
    """Center and L2-normalize the selected rows' returns, so dot products are correlations."""
    returns = batch["returns"].flatten().to_numpy(zero_copy_only=False)
    normalized = returns.reshape(len(batch), -1)[mask]
    normalized -= normalized.mean(axis=1, keepdims=True)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    return normalized


def _collect_blocks(batches: Iterator[pa.RecordBatch]) -> dict[int, _Block]:
    """Collect a tile's blocks by block ID, retaining unit vectors instead of the raw returns."""
    parts_by_block = defaultdict(list)
    for batch in batches:
        for start in range(0, len(batch), _PART_ROWS):
            part = batch.slice(start, _PART_ROWS)
            block_ids = part["block"].to_numpy()
            names = part.select(["pool", "ticker"])
            for block_id in np.unique(block_ids).tolist():
                mask = block_ids == block_id
                parts_by_block[block_id].append(
                    (names.filter(mask), _normalize_returns(part, mask))
                )
    return {
        block_id: _Block.gather(parts) for block_id, parts in parts_by_block.items()
    }


def _iter_correlation_chunks(
    row_block: _Block, column_block: _Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the correlation matrix of two blocks as (row offset, chunk of rows) pairs.

    When a block is paired with itself, the diagonal is set to -inf. Chunks share one buffer, so
    each overwrites the previous one.
    """
    column_vectors = column_block.vectors
    chunk_rows = min(max(1, MAX_CHUNK_VALUES // len(column_vectors)), _STRIP_ROWS)
    buffer = np.empty((chunk_rows, len(column_vectors)))
    for start in range(0, len(row_block.vectors), chunk_rows):
        row_vectors = row_block.vectors[start : start + chunk_rows]
        chunk = np.matmul(row_vectors, column_vectors.T, out=buffer[: len(row_vectors)])
        chunk.round(TIE_DECIMALS, out=chunk)
        if row_block is column_block:
            np.fill_diagonal(chunk[:, start:], -np.inf)
        yield start, chunk


def _reduce_tiles(
    vectors: DataFrame,
    reduce_fn: Callable[[_Block, _Block], pa.Table],
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply `reduce_fn` to each pair of ticker-sorted blocks in a `pool`, including self-pairs."""

    def reduce_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = _collect_blocks(batches)
        low = key[1].as_py()
        high = key[2].as_py()
        if low in blocks and high in blocks:
            yield from reduce_fn(
                blocks[low], blocks[high]
            ).combine_chunks().to_batches()

    min_blocks = f"least(ceil(count(*) / {_SMALL_BLOCK}), {_FEW_BLOCKS})"
    block_count = F.expr(
        f"greatest(ceil(count(*) / {block_size}), {min_blocks}) AS blocks"
    )
    tiles = (
        join_lookup(vectors, vectors.groupBy("pool").agg(block_count), "pool")
        .withColumn("block", F.expr("pmod(xxhash64(ticker), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )
    return repartition_and_group(tiles, "pool", "low", "high").applyInArrow(
        reduce_tile, schema
    )


def _iter_top_peers(block: _Block, peers: _Block, count: int) -> Iterator[pa.Table]:
    """Yield the top `count` peers of each ticker in `block`, as one table per chunk and rank."""
    for start, chunk in _iter_correlation_chunks(block, peers):
        names = block.names[start : start + len(chunk)]
        row_indices = np.arange(len(chunk))
        for _ in range(count):
            peer_indices = chunk.argmax(axis=1)
            correlations = chunk[row_indices, peer_indices]
            chunk[row_indices, peer_indices] = -np.inf
            columns = [
                names["pool"],
                names["ticker"],
                peers.names["ticker"].take(peer_indices),
                correlations,
            ]
            candidates = pa.table(
                columns, ["pool", "ticker", "peer_ticker", "correlation"]
            )
            yield candidates.filter(np.isfinite(correlations))


def find_top_peers(
    vectors: DataFrame, group_col: str, count: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each ticker's `count` most correlated peers with the same string in `group_col`."""

    def find_tile_peers(low: _Block, high: _Block) -> pa.Table:
        reverse_peers = [] if low is high else _iter_top_peers(high, low, count)
        return pa.concat_tables([*_iter_top_peers(low, high, count), *reverse_peers])

    pooled_vectors = materialize(
        vectors.selectExpr(f"{group_col} AS pool", "ticker", "returns")
    )
    schema = "pool string, ticker string, peer_ticker string, correlation double"
    rank_expr = (
        "row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer_ticker)"
    )
    return (
        _reduce_tiles(pooled_vectors, find_tile_peers, schema, block_size)
        .withColumn("peer_rank", F.expr(rank_expr))
        .filter(f"peer_rank <= {count}")
        .selectExpr(
            "ticker", "peer_ticker", f"pool AS {group_col}", "peer_rank", "correlation"
        )
    )


def _build_star_edges(low: _Block, high: _Block, threshold: float) -> pa.Table:
    """Return each linked ticker's degree and an edge to its component's root within the tile."""
    tickers = (low.names if low is high else pa.concat_tables([low.names, high.names]))[
        "ticker"
    ]
    high_slice = slice(len(tickers) - len(high.names), None)
    roots = np.arange(len(tickers))
    degrees = np.zeros(len(tickers), np.int64)
    for start, chunk in _iter_correlation_chunks(low, high):
        adjacency = chunk >= threshold
        if low is not high:
            degrees[high_slice] += np.count_nonzero(adjacency, axis=0)
        for row in np.flatnonzero(adjacency.any(axis=1)):
            linked_roots = np.append(
                roots[high_slice][adjacency[row]], roots[start + row]
            )
            degrees[start + row] += len(linked_roots) - 1
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots, kind="table")] = linked_roots.min()
    return pa.table(
        {"ticker": tickers, "hub": tickers.take(roots), "links": degrees}
    ).filter(degrees > 0)


def find_correlated_groups(
    vectors: DataFrame, threshold: float = 0.75, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group tickers into connected components, linked by correlations of at least `threshold`."""
    build_edges = partial(_build_star_edges, threshold=threshold)
    pooled_vectors = materialize(
        vectors.selectExpr("'market' AS pool", "ticker", "returns")
    )
    schema = "ticker string, hub string, links long"
    edges = materialize(_reduce_tiles(pooled_vectors, build_edges, schema, block_size))
    link_counts = edges.groupBy("ticker").agg(F.sum("links").alias("links"))
    components = find_connected_components(edges.select("ticker", "hub")).toDF(
        "ticker", "group_ticker"
    )
    non_root_counts = components.groupBy("group_ticker").agg(
        F.count("*").alias("followers")
    )
    grouped = (
        pooled_vectors.join(link_counts, "ticker", "left")
        .join(components, "ticker", "left")
        .withColumn("group_ticker", F.coalesce("group_ticker", "ticker"))
    )
    return join_lookup(grouped, non_root_counts, "group_ticker", "left").selectExpr(
        "ticker",
        "coalesce(links, 0) AS link_count",
        "group_ticker",
        "coalesce(followers, 0) + 1 AS group_size",
    )
