"""Write a corpus as token id matrices using best-fit-decreasing packing (Ding et al., 2024).

A shard is a matrix with one row per sequence. Each task tokenizes its own partition and packs it
one shard at a time, so tokens are never shuffled. Shards are written as Parquet through Spark's
committer. Rows are stored as raw little-endian bytes, so a column read with Arrow can be viewed
directly as the matrix.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickerlake.llm.tables import select_with_valid_id, sanitized_text
from tickerlake.llm.texts import (
    runs_to_binary,
    lengths_to_offsets,
    flat_bytes,
    positions_in_runs,
)
from tickerlake.llm.tokens import DocumentEncoder

SEQUENCES_SCHEMA = (
    "shard long, row int, n_tokens int, doc_ids array<long>, doc_starts array<long>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary"
)
# A shard id is the partition id shifted left by this many bits, plus a per-partition counter.
_PARTITION_BIT = 20
# Target number of tokens per output batch.
_BATCH_TOKENS = 1 << 18


class CapacitySegmentTree:
    """A max segment tree that indexes open bins by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as (bin id, remaining capacity), or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        if len(self._bins[remaining]) == 1:
            self._set(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin id assigned to each item. Placing an item takes O(log capacity) time."""
    tree = CapacitySegmentTree(capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = tree.take(size) or (num_bins, capacity)
        bin_ids[item_idx], num_bins = bin_id, max(num_bins, bin_id + 1)
        if remaining > size:
            tree.put(bin_id, remaining - size)
    return bin_ids


@dataclass(frozen=True)
class ShardLayout:
    """Shard matrix layout: `capacity` token ids per row and about `shard_tokens` per shard."""

    capacity: int = 2048
    pad_id: int = 0
    dtype: str = "<u2"
    shard_tokens: int = 1 << 24

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a stored `input_ids` or `position_ids` column into a matrix."""
        rows = pa.chunked_array(column).cast(pa.large_binary()).combine_chunks()
        return flat_bytes(rows)[0].view(self.dtype).reshape(len(rows), self.capacity)


def _build_sequence_columns(
    pieces: pa.RecordBatch, piece_counts: np.ndarray, layout: ShardLayout
) -> dict:
    """Build the output columns, assigning the next `piece_counts[i]` pieces to sequence `i`."""
    lengths = pieces["length"].to_numpy()
    piece_offsets = lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    token_counts = np.diff(token_offsets[piece_offsets])
    token_mask = np.arange(layout.capacity) < token_counts[:, None]
    input_ids = np.full(token_mask.shape, layout.pad_id, layout.dtype)
    input_ids[token_mask] = flat_bytes(pieces["ids"])[0].view("<u4")
    position_ids = np.zeros(token_mask.shape, layout.dtype)
    position_ids[token_mask] = positions_in_runs(lengths)
    segment_ends = token_offsets[1:] - token_offsets[piece_offsets[:-1]].repeat(
        piece_counts
    )
    cu_seqlens = np.insert(segment_ends, piece_offsets[:-1], 0).astype(np.int32)
    row_offsets = layout.capacity * np.arange(len(piece_counts) + 1)
    return {
        "n_tokens": token_counts.astype(np.int32),
        "doc_ids": pa.ListArray.from_arrays(piece_offsets, pieces["doc_id"]),
        "doc_starts": pa.ListArray.from_arrays(piece_offsets, pieces["start"]),
        "cu_seqlens": pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts + 1), cu_seqlens
        ),
        "input_ids": runs_to_binary(input_ids.ravel(), row_offsets),
        "position_ids": runs_to_binary(position_ids.ravel(), row_offsets),
    }


def _pack_shard(
    pieces: pa.RecordBatch, shard_id: int, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    lengths = pieces["length"].to_numpy()
    bin_ids = best_fit_decreasing(lengths, layout.capacity)
    order = np.lexsort((-lengths, bin_ids))
    piece_counts = np.bincount(bin_ids)
    piece_offsets = lengths_to_offsets(piece_counts)
    batch_size = max(1, _BATCH_TOKENS // layout.capacity)
    for start in range(0, len(piece_counts), batch_size):
        row_ids = np.arange(
            start, min(start + batch_size, len(piece_counts)), dtype=np.int32
        )
        batch_pieces = pieces.take(
            order[piece_offsets[start] : piece_offsets[row_ids[-1] + 1]]
        )
        key_columns = {
            "shard": np.full(len(row_ids), shard_id, np.int64),
            "row": row_ids,
        }
        yield pa.record_batch(
            key_columns
            | _build_sequence_columns(batch_pieces, piece_counts[row_ids], layout)
        )


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= shard_tokens:
            shard = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def pack_sequences(
    docs_df: DataFrame, encoder: DocumentEncoder, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Tokenize and pack documents, returning one `SEQUENCES_SCHEMA` row per sequence.

    A sequence consists of segments: whole documents, or pieces of documents that exceed the
    sequence length. Segment `i` spans `cu_seqlens[i]` to `cu_seqlens[i + 1]` and holds the tokens
    of `doc_ids[i]` starting at offset `doc_starts[i]`, so every document can be reconstructed.
    Position ids restart at 0 in each segment. Padding follows the first `n_tokens` tokens and has
    position id 0.

    A null or empty text becomes a segment with only the EOS token. Duplicate rows are preserved,
    and pieces of equal length are packed in input order. Shard assignment depends on the input
    partitioning.
    """
    if (
        max(encoder.id_limit, layout.capacity, layout.pad_id + 1)
        > np.iinfo(layout.dtype).max + 1
    ):
        raise ValueError(f"the ids and positions don't fit {layout.dtype}")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _rebatch_into_shards(
            encoder.pieces(batches, layout.capacity), layout.shard_tokens
        )
        for shard_id, pieces in enumerate(
            shards, TaskContext.get().partitionId() << _PARTITION_BIT
        ):
            yield from _pack_shard(pieces, shard_id, layout)

    return select_with_valid_id(docs_df, sanitized_text()).mapInArrow(
        pack_partition, SEQUENCES_SCHEMA
    )


def write_shards(sequences_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads it."""
    sequences_df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return sequences_df.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)
