"""Executor-side text utilities: size-bounded Arrow batches and vectorized byte and word operations."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the intermediate arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Fixed per-row overhead, so that empty texts also count toward the slice size limit.
_ROW_BYTES = 128
# Must be odd so that multiplication is invertible modulo 2**64 and loses no hash bits.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CHARACTER_START = re.compile(rb"[^\x80-\xBF]")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of text. An oversized row gets its own."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets = np.concatenate([[0], sizes.cumsum()])
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, offsets.searchsorted(offsets[start] + max_bytes, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the `text` column and replace it with the output columns in `schema`."""
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop("text").schema
    types = to_arrow_schema(added_schema).types
    names = passthrough_schema.names + added_schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, slice_bytes):
            columns = map(pa.array, func(batch["text"]), types)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *columns], names
            )

    return df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the value offsets into them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(
    texts: pa.Array, boundary_pattern: re.Pattern = _CHARACTER_START
) -> Iterator[pa.Array]:
    """Split a single oversized text into chunks of about `SLICE_BYTES`; yield other slices as is.

    Per-byte intermediate arrays are many times larger than the text. Building them one chunk at a
    time bounds memory usage regardless of text length.
    """
    data, _ = flat_bytes(texts)
    if len(texts) != 1 or len(data) <= SLICE_BYTES:
        yield texts
        return
    start = 0
    while start < len(data):
        boundary = boundary_pattern.search(data.data, start + SLICE_BYTES)
        stop = boundary.start() if boundary else len(data)
        yield pa.array([data[start:stop].tobytes()]).cast(texts.type)
        start = stop


def count_bytes(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin byte histogram for each text, one per row."""
    counts = np.zeros(256 * len(texts), np.int64)
    for data, offsets in map(flat_bytes, iter_text_chunks(texts)):
        bin_indices = np.arange(0, len(counts), 256).repeat(np.diff(offsets))
        bin_indices += data
        counts += np.bincount(bin_indices, minlength=len(counts))
    return counts.reshape(-1, 256)


def runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a flat array to an Arrow binary array with one value per run in `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - offsets[:-1].repeat(lengths)


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, dtype=np.int64, ufunc=np.add
) -> np.ndarray:
    """Reduce each run of `values` with `ufunc` (sum by default). Empty runs produce 0."""
    non_empty = offsets[:-1] < offsets[1:]
    result = np.zeros(len(non_empty), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning each key's code and one index into `keys` per code."""
    encoded = pc.dictionary_encode(pa.array(keys))
    codes = encoded.indices.to_numpy().astype(np.int64)
    key_indices = np.empty(len(encoded.dictionary), np.int64)
    key_indices[codes] = np.arange(len(codes))
    return codes, key_indices


def chain_hash(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine unsigned integer columns into a 64-bit hash per row. Column order matters."""
    hashes = np.ones(num_rows, np.uint64)
    for column in columns:
        hashes *= _HASH_FACTOR
        hashes += column
    return hashes * _HASH_FACTOR


class Words:
    """The words of a batch of texts, split on ASCII whitespace and stored in order as flat arrays."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flat_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = np.concatenate([[False], in_word])
        next_in_word = np.concatenate([in_word, [False]])
        mid_word = prev_in_word & next_in_word
        mid_word[text_offsets] = False
        starts = np.flatnonzero(next_in_word & ~mid_word)
        ends = np.flatnonzero(prev_in_word & ~mid_word)

        self.bytes = data[in_word]
        self.byte_bounds = lengths_to_offsets(ends - starts)
        self.bounds = starts.searchsorted(text_offsets)
        self.counts = np.diff(self.bounds)
        self.text = np.arange(len(texts)).repeat(self.counts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        return pc.dictionary_encode(runs_to_binary(self.bytes, self.byte_bounds))

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index and the hash of each distinct word."""
        encoded = self.encoded()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return encoded.indices.to_numpy().astype(np.int64), hashes

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word window within a text, plus per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return self.bounds[:-1].repeat(counts) + positions_in_runs(
            counts
        ), lengths_to_offsets(counts)


def iter_word_chunks(texts: pa.Array, window: int) -> Iterator[Words]:
    """Yield a slice's words in overlapping chunks, so each `window`-word n-gram is in exactly one.

    Each chunk after the first starts with the last `window` - 1 words of the previous chunk. A
    chunk has fewer than `window` words only if it is the whole text.
    """
    if len(texts) != 1:
        yield Words(texts)
        return
    overlap, is_short_text = [], True
    for chunk in iter_text_chunks(texts.cast(pa.large_binary()), _WHITE_SPACE):
        joined = b" ".join([*overlap, chunk[0].as_py()])
        overlap = joined.rsplit(maxsplit=window - 1)
        if len(overlap) == window:
            yield Words(pa.array([joined]))
            overlap, is_short_text = overlap[1:], False
    if is_short_text:
        yield Words(pa.array([b" ".join(overlap)]))
