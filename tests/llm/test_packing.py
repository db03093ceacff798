"""Tests for token chunking, both packers and shards, using round trips and a reference best fit."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    create_documents_df,
    create_df,
    collect_sorted,
    get_physical_plan,
    generate_prose,
)
from tickerlake.llm.jobs import packing_plan
from tickerlake.llm.packing import ResidualPacker, assemble_sequences, best_fit
from tickerlake.llm.token_shards import (
    ShardLayout,
    best_fit_decreasing,
    pack_sequences,
    write_shards,
)
from tickerlake.llm.tokens import (
    DocumentEncoder,
    default_tokenizer,
    tokenize_into_pieces,
)

TEXTS = (
    [generate_prose(n, 7 * n, "de") for n in range(1, 60)]
    + EDGE_CASE_TEXTS
    + [" a" * 1023, " a" * 1024]
)


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark)


def reference_token_ids(texts, path=None):
    tokenizer = Tokenizer.from_file(path or default_tokenizer())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reference_best_fit(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    return sorted(bin_loads)


def get_validated_lengths(packed, capacity):
    """Return sorted sequence lengths, asserting that no sequence has gaps, overlaps or overflow."""
    piece_lengths = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(piece_lengths[sequence_id]) and offset + length <= capacity
        piece_lengths[sequence_id].append(length)
    return sorted(map(sum, piece_lengths.values()))


def test_encoder_matches_reference_tokenizer_across_unicode(encoder):
    code_points = [cp for cp in range(0x32400) if not 0xD800 <= cp < 0xE000]
    batches = [
        code_points[start : start + 100] for start in range(0, len(code_points), 100)
    ]
    texts = [
        "".join(f" the{chr(cp)}'s 1{chr(cp)}2" for cp in batch) for batch in batches
    ]
    texts += ["it's <|endoftext|> we'll  \n\n  x", "y" * 300_000, "\n" * 300_000]
    ids, counts = encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, counts.cumsum()[:-1])
    ] == reference_token_ids(texts)


def test_other_vocabulary_types_fall_back_to_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = DocumentEncoder(spark, path).encode(pa.array([generate_prose(1)]))
    assert [ids.tolist()] == reference_token_ids([generate_prose(1)], path)


@given(st.lists(st.integers(1, 32), max_size=80), st.integers(32, 40))
def test_both_packers_match_reference_best_fit_decreasing(sizes, capacity):
    size_array = np.array(sizes, np.int64)
    for bins in best_fit(size_array, capacity)[0], best_fit_decreasing(
        size_array, capacity
    ):
        assert sorted(np.bincount(bins, size_array)) == reference_best_fit(
            sizes, capacity
        )


def test_plan_splits_only_long_documents_with_remainder_first(spark):
    texts = [*TEXTS, generate_prose(1, 100_000)]
    plan = packing_plan(
        add_edge_cases(
            create_documents_df(spark, texts), "length", "offset", "piece", "ids"
        )
    )
    expected = []
    for doc_id, ids in [
        (0, reference_token_ids(texts[:1])[0]),
        *enumerate(reference_token_ids(texts)),
    ]:
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(pairwise(boundaries)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            expected.append((doc_id, piece, start, end - start, checksum))
    assert collect_sorted(
        plan, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert get_validated_lengths(plan, 1024) == reference_best_fit(
        [row[3] for row in expected], 1024
    )


def test_tree_merge_reclaims_space_wasted_by_small_partitions(spark):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 60), "clash", "clash") for n in range(600)]
    pieces = create_df(
        spark, rows, "doc_id long, length long, fill string, offset string"
    )
    packer = ResidualPacker(1000, partition_rows=10, fan_in=4)
    packed = packer.pack(pieces)
    assert collect_sorted(packed, "doc_id", "length", "fill") == [
        row[:3] for row in rows
    ]
    min_sequences = sum(row[1] for row in rows) / 1000
    assert len(get_validated_lengths(packed, 1000)) <= 1.35 * min_sequences < 30
    assert collect_sorted(packer.pack(pieces.repartition(3))) == collect_sorted(packed)


def test_unmergeable_bins_skip_tree_merge(spark):
    pieces = spark.range(200).selectExpr("id", "6L AS length")
    packed = ResidualPacker(10, partition_rows=20).pack(pieces)
    assert get_validated_lengths(packed, 10) == [6] * 200
    assert "Join" not in get_physical_plan(packed)


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        ResidualPacker(10).pack(
            create_df(spark, [(11,), (0,), (None,), (10,)], "length long")
        )


def test_assembled_sequences_preserve_document_tokens(spark, encoder):
    texts = TEXTS[:8]
    packed = ResidualPacker(400).pack(
        tokenize_into_pieces(create_documents_df(spark, texts), encoder, 400)
    )
    tokens_by_doc = {}
    for row in assemble_sequences(packed).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), list(accumulate(row.lengths)))
        tokens_by_doc |= {
            doc_id: part.tolist() for doc_id, part in zip(row.doc_ids, parts)
        }
    assert tokens_by_doc == dict(enumerate(reference_token_ids(texts)))


def test_shards_round_trip_all_tokens(spark, encoder, tmp_path):
    texts = [*TEXTS, generate_prose(1, 100_000), *TEXTS[:20]]
    layout = ShardLayout(capacity=256, pad_id=7, shard_tokens=50_000)
    sequences = pack_sequences(
        create_documents_df(spark, texts).coalesce(1), encoder, layout
    )
    assert "Exchange" not in get_physical_plan(sequences)
    write_shards(sequences, f"{tmp_path}/shards")

    table = pq.read_table(f"{tmp_path}/shards")
    segments = []
    matrices = (layout.matrix(table[name]) for name in ("input_ids", "position_ids"))
    for row, ids, positions in zip(table.to_pylist(), *matrices):
        n_tokens = row["n_tokens"]
        boundaries = row["cu_seqlens"]
        assert (boundaries[0], boundaries[-1]) == (0, n_tokens)
        assert (ids[n_tokens:] == 7).all() and not positions[n_tokens:].any()
        spans = zip(
            row["doc_ids"], row["doc_starts"], pairwise(boundaries), strict=True
        )
        for doc_id, doc_start, (start, end) in spans:
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, doc_start, ids[start:end].tolist()))
    restored = [[] for _ in texts]
    segment_counts = [0] * len(texts)
    for doc_id, doc_start, ids in sorted(segments):
        assert doc_start == len(restored[doc_id])
        restored[doc_id] += ids
        segment_counts[doc_id] += 1
    assert restored == reference_token_ids(texts)
    assert segment_counts == [-(-len(ids) // 256) for ids in restored]
    assert len(table.group_by(["shard", "row"]).aggregate([])) == len(table)
    assert len(table["shard"].unique()) > 1
    assert sum(map(len, restored)) > 0.99 * 256 * len(table)


def test_pack_sequences_handles_edge_case_rows(spark, encoder):
    docs = add_edge_cases(
        create_documents_df(spark, [None, ""]), "row", "input_ids"
    ).coalesce(1)
    row = pack_sequences(docs, encoder, ShardLayout(capacity=4)).first()
    assert (sorted(row.doc_ids), row.cu_seqlens) == ([0, 0, 1], [0, 1, 2, 3])
    assert np.frombuffer(row.input_ids, "<u2").tolist() == [2, 2, 2, 0]


def test_rejects_token_ids_that_overflow_layout_dtype(spark, encoder):
    with pytest.raises(ValueError, match="don't fit"):
        pack_sequences(
            create_documents_df(spark, ["a"]), encoder, ShardLayout(dtype="u1")
        )


def test_handles_empty_input(spark, encoder, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert packing_plan(empty_df).collect() == []
    assert (
        write_shards(pack_sequences(empty_df, encoder), f"{tmp_path}/shards").collect()
        == []
    )
