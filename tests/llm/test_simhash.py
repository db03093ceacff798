"""Test SimHash fingerprints, bit-sliced Hamming distances and grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    create_documents_df,
    create_df,
    collect_sorted,
    generate_prose,
)
from tickerlake.llm.bitslice import find_close_pairs
from tickerlake.llm.simhash import (
    compute_fingerprints,
    group_fingerprints,
    find_near_duplicates,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def generate_similar_fingerprints(seed, count):
    """Generate fingerprints by flipping up to four bits of a randomly chosen earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64), 0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints[:count]


def reference_components(fingerprints, radius):
    roots = list(range(len(fingerprints)))
    for (a, first), (b, second) in combinations(enumerate(fingerprints), 2):
        if (first ^ second).bit_count() <= radius and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return list(enumerate(roots))


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1),
        generate_prose(2, lang="ru"),
        generate_prose(3, 100_000),
        "a b c d",
    ]
    actual = [
        (doc_id, value % 2**64)
        for doc_id, value in collect_sorted(
            compute_fingerprints(create_documents_df(spark, texts))
        )
    ]
    assert actual == list(enumerate(map(plain_simhash, texts)))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(1, 150), min_size=1, max_size=6),
    st.integers(0, 8),
    st.integers(),
)
def test_bit_sliced_close_pairs_match_brute_force(bucket_sizes, radius, seed):
    fingerprints = generate_similar_fingerprints(seed, sum(bucket_sizes))
    bucket_ids = np.arange(len(bucket_sizes)).repeat(bucket_sizes)
    expected = [
        [b, a]
        for b in range(len(fingerprints))
        for a in range(b)
        if bucket_ids[a] == bucket_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    actual = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_sizes), radius
    )
    assert sorted(actual.T.tolist()) == expected


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(2, 8192), (2, 2), (3, 40), (0, 8192)]
)
def test_connected_components_match_reference_for_any_bucket_size(
    spark, radius, bucket_rows
):
    fingerprints = generate_similar_fingerprints(radius, 500)
    random.Random(0).shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, list(enumerate(signed_fingerprints)), "doc_id long, simhash long"
    )
    groups_df = group_fingerprints(fingerprints_df, radius, bucket_rows)
    assert collect_sorted(groups_df, "doc_id", "component_id") == reference_components(
        fingerprints, radius
    )


def test_groups_duplicates_near_duplicates_and_blank_texts(spark):
    long_text = generate_prose(1, 20_000)
    texts = [
        generate_prose(0),
        long_text,
        None,
        long_text + " more",
        generate_prose(0).upper(),
        "",
        generate_prose(2),
        " \n",
    ]
    groups_df = find_near_duplicates(
        add_edge_cases(
            create_documents_df(spark, texts), "simhash", "node", "component_id"
        )
    )
    expected = [(0, 0), *enumerate([0, 1, 2, 1, 0, 2, 6, 2])]
    assert collect_sorted(groups_df, "doc_id", "component_id") == expected


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
