"""Group near-duplicate documents by the Hamming distance of their SimHash (Charikar, 2002).

Fingerprints are split into `radius` + 2 blocks of bits, so any two within the radius match on at
least two blocks. Bucketing by each pair of blocks (Manku et al., 2007) therefore puts them in a
common bucket, where they are compared using bit slicing. Oversized buckets are split recursively
on their remaining bits, with no loss of recall.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.bitslice import find_close_pairs
from tickerlake.llm.tables import select_with_valid_id, sanitized_text
from tickerlake.llm.texts import Words, map_texts, positions_in_runs, iter_word_chunks
from tickerlake.operators.components import find_connected_components
from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

SEED = 42


def _compute_bit_votes(words: Words, shingle_words: int) -> np.ndarray:
    """Sum the shingle hash votes per text and bit: +1 if the bit is set, -1 otherwise."""
    joined_words = np.insert(words.bytes, words.byte_bounds[1:], ord(" ")).tobytes()
    word_offsets = words.byte_bounds + np.arange(len(words.byte_bounds))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    start_words = words.bounds[:-1].repeat(shingle_counts) + positions_in_runs(
        shingle_counts
    )
    end_words = np.minimum(
        start_words + shingle_words, words.bounds[1:].repeat(shingle_counts)
    )
    spans = zip(
        word_offsets[start_words].tolist(), (word_offsets[end_words] - 1).tolist()
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined_words[start:end], SEED) for start, end in spans], "<u8"
    )

    # Per-byte histograms take 8 passes, versus 64 for counting each bit separately.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.arange(0, 256 * len(shingle_counts), 256).repeat(shingle_counts)
    set_bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - shingle_counts[:, None]


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    chunks = iter_word_chunks(pc.ascii_lower(texts), shingle_words)
    majority_bits = (
        sum(_compute_bit_votes(words, shingle_words) for words in chunks) > 0
    )
    return [np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()]


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `simhash`.

    The SimHash is the bitwise majority of the shingles' XXH64 hashes. Shingles are ASCII-lowercased
    word n-grams. A text with fewer than `shingle_words` words is a single shingle, and a text with
    no words has fingerprint 0.
    """
    simhash_fn = partial(_compute_simhashes, shingle_words=shingle_words)
    return map_texts(
        select_with_valid_id(docs_df, sanitized_text()), simhash_fn, "simhash long"
    )


def refine_masks(mask: int, radius: int) -> list[int]:
    """Return the wider bit masks used to split a bucket keyed by `mask`.

    Any two fingerprints within `radius` that match under `mask` also match under at least one of
    the returned masks.
    """
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[i :: radius + 2]) for i in range(radius + 2)]
    return sorted({mask | a | b for a, b in combinations(blocks, 2)})


def _to_long_literal(mask: int) -> str:
    return f"{mask - (mask >> 63 << 64)}L"


def _refine_buckets(child_masks: dict[int, list[int]]) -> Column:
    """Build the array of child bucket keys that replace a fingerprint's current bucket."""
    entries = (
        f"{_to_long_literal(m)}, array({', '.join(map(_to_long_literal, c))})"
        for m, c in child_masks.items()
    )
    child_masks_sql = f"map({', '.join(entries)})[bucket.mask]"
    return F.expr(
        f"transform({child_masks_sql}, m -> named_struct('mask', m, 'bits', simhash & m))"
    )


def _iter_bucket_levels(
    nodes_df: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield bucketed rows level by level, splitting buckets above `max_bucket_size` fingerprints."""
    bucketed_df, masks = nodes_df.withColumn(
        "bucket", F.expr("named_struct('mask', 0L, 'bits', 0L)")
    ), {0}
    while True:
        child_masks = {mask: refine_masks(mask, radius) for mask in masks}
        bucketed_df = bucketed_df.select(
            "node", "simhash", F.explode(_refine_buckets(child_masks)).alias("bucket")
        )
        oversized_df = materialize_as_parquet(
            bucketed_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if oversized_df.isEmpty():
            yield bucketed_df
            return
        flagged_df = join_lookup(bucketed_df, oversized_df, "bucket", "left")
        yield flagged_df.filter("count IS NULL")
        bucketed_df = materialize_as_parquet(
            flagged_df.filter("count IS NOT NULL").drop("count").distinct()
        )
        masks = set().union(*child_masks.values())
        if all(64 - mask.bit_count() < radius + 2 for mask in masks):
            # Too few bits remain to split again, which also limits each bucket to a few
            # distinct fingerprints.
            yield bucketed_df
            return


def _build_spanning_edges(nodes: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce `pairs` to a spanning forest with the same components and at most one parent per node."""
    ids, endpoints = np.unique(nodes[pairs], return_inverse=True)
    root = np.arange(len(ids))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = ids[root] != ids
    return pa.record_batch([ids[has_parent], ids[root[has_parent]]], ["node", "parent"])


def _find_edges(nodes_df: DataFrame, radius: int, max_bucket_size: int) -> DataFrame:
    def compare_within_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            split_points = (
                np.flatnonzero(np.diff(sizes.cumsum() // max_bucket_size)) + 1
            )
            for start, stop in zip([0, *split_points], [*split_points, len(sizes)]):
                ids, hashes = batch["members"][start:stop].flatten().flatten()
                pairs = find_close_pairs(
                    hashes.to_numpy().view(np.uint64), sizes[start:stop], radius
                )
                yield _build_spanning_edges(ids.to_numpy(), pairs)

    members = F.collect_list(F.struct("node", "simhash")).alias("members")
    level_dfs = [
        df.groupBy("bucket").agg(members)
        for df in _iter_bucket_levels(nodes_df, radius, max_bucket_size)
    ]
    candidate_buckets_df = (
        reduce(DataFrame.union, level_dfs).filter("size(members) > 1").select("members")
    )
    return candidate_buckets_df.mapInArrow(
        compare_within_buckets, "node long, parent long"
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = 2, max_bucket_size: int = 8192
) -> DataFrame:
    """Assign each (`doc_id`, `simhash`) row a `component_id`, the minimum id in its component.

    Two fingerprints share an edge if their Hamming distance is at most `radius`, and grouping is
    transitive. Identical fingerprints are deduplicated into one node before any comparison.
    """
    fingerprints_df = materialize_as_parquet(
        fingerprints_df.select("doc_id", "simhash")
    )
    nodes_df = fingerprints_df.groupBy("simhash").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("rows")
    )
    nodes_df = materialize_as_parquet(nodes_df)
    components_df = find_connected_components(
        _find_edges(nodes_df, radius, max_bucket_size)
    )
    duplicate_groups_df = (
        join_lookup(nodes_df, components_df, "node", "left")
        .filter("rows > 1 OR root IS NOT NULL")
        .selectExpr("simhash", "coalesce(root, node) AS root")
    )
    return join_lookup(
        fingerprints_df, duplicate_groups_df, "simhash", "left"
    ).selectExpr("doc_id", "simhash", "coalesce(root, doc_id) AS component_id")


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `simhash` and `component_id` per row.

    `component_id` is the minimum id in the cluster. Null, empty and whitespace-only texts form one
    cluster. Duplicate rows are preserved and get the same result.
    """
    return group_fingerprints(compute_fingerprints(docs_df, shingle_words), radius)
