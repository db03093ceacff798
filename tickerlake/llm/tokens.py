"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tickerlake.llm.tables import select_with_valid_id, sanitized_text
from tickerlake.llm.texts import (
    runs_to_binary,
    lengths_to_offsets,
    flat_bytes,
    positions_in_runs,
    iter_text_slices,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that byte-level vocabularies map to themselves; the rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken slows down or overflows the stack on much longer byte runs with no word start.
_LONG_RUN_THRESHOLD = 2048
# No pre-token extends from a word into the following space, so chunks split there can be encoded
# independently.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,4096}.*?(?:(?<=\S)(?= )|\Z)", re.DOTALL)


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to an equivalent tiktoken encoding, or None if unsupported.

    Only plain byte-level BPE with token ids in merge order is supported.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        *(config[name] for name in ("normalizer", "truncation", "padding")),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        any(" " in token["content"] for token in added_tokens),
        pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get("use_regex"),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return None
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)):
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _find_texts_with_long_runs(texts: pa.Array) -> set[int]:
    data, offsets = flat_bytes(texts)
    boundaries = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
    boundaries = np.insert(boundaries, boundaries.searchsorted(offsets), offsets)
    long_run_starts = boundaries[:-1][np.diff(boundaries) > _LONG_RUN_THRESHOLD]
    return set((offsets.searchsorted(long_run_starts, "right") - 1).tolist())


class DocumentEncoder:
    """A `tokenizers` tokenizer, loaded once on the driver and broadcast to the executors.

    Each document is encoded without adding special tokens, then terminated with the EOS token
    `end_id`. Plain byte-level BPE uses tiktoken, which produces identical ids about 4x faster.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int = 2):
        tokenizer = Tokenizer.from_str(
            Path(path or default_tokenizer()).read_text("utf-8")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.id_limit = max(tokenizer.get_vocab_size(), end_id + 1)
        tiktoken_encoding = _to_tiktoken_encoding(json.loads(tokenizer.to_str()))
        self._engines = spark.sparkContext.broadcast((tokenizer, tiktoken_encoding))

    def _ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids. `tokenizers` uses far more memory, so it is only a fallback."""
        tokenizer, tiktoken_encoding = self._engines.value
        long_run_indices = _find_texts_with_long_runs(texts)
        for i, text in enumerate(texts.to_pylist()):
            if tiktoken_encoding and i not in long_run_indices:
                yield tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
            elif (
                tiktoken_encoding
                and len(chunks := _TEXT_CHUNK_PATTERN.findall(text)) > 1
            ):
                yield np.concatenate(list(self._ids(pa.array(chunks))))
            else:
                yield np.array(
                    tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text, both including EOS."""
        eos = np.array([self.end_id], "<u4")
        parts = [part for ids in self._ids(texts) for part in (ids, eos)]
        return np.concatenate(parts, dtype="<u4"), np.array(
            [len(ids) + 1 for ids in parts[::2]]
        )

    def pieces(
        self, batches: Iterable[pa.RecordBatch], capacity: int
    ) -> Iterator[pa.RecordBatch]:
        """Tokenize batches of `doc_id` and `text` into `PIECES_SCHEMA` batches."""
        for batch in iter_text_slices(batches):
            ids, token_counts = self.encode(batch["text"])
            piece_counts = -(-token_counts // capacity)
            piece_indices = positions_in_runs(piece_counts)
            ends = (token_counts - capacity * (piece_counts - 1)).repeat(
                piece_counts
            ) + capacity * piece_indices
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy().repeat(piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": runs_to_binary(ids, lengths_to_offsets(ends - starts)),
                }
            )


def tokenize_into_pieces(
    docs_df: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Return one `PIECES_SCHEMA` row per piece, with `ids` encoded as little-endian uint32.

    Only documents longer than `capacity` tokens are split. Every piece after the first has exactly
    `capacity` tokens, and `start` is the piece's token offset within the document. A null or empty
    text produces only the EOS token. Duplicate rows are preserved.
    """
    texts_df = select_with_valid_id(docs_df, sanitized_text())
    return texts_df.mapInArrow(
        lambda batches: encoder.pieces(batches, capacity), PIECES_SCHEMA
    )
