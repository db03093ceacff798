"""Tests for token budgets and sampling, against hand-computed values and pure-Python references."""

import random
import struct
from collections import defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    add_edge_cases,
    create_documents_df,
    create_df,
    collect_sorted,
    generate_prose,
)
from tickerlake.llm.mixing import (
    Mixture,
    sample_documents,
    compute_leaf_budgets,
    mix_sources,
)
from tickerlake.llm.tables import DOCUMENTS_SCHEMA

TOKEN_COUNTS_SCHEMA = "domain string, lang string, source string, n_tokens long"
MIXTURE_LEAVES = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 300),
    ("web", "de", "c", 200),
    ("books", "en", "d", 5000),
]


def collect_budgets(spark, leaves, mixture):
    rows = compute_leaf_budgets(
        create_df(spark, leaves, TOKEN_COUNTS_SCHEMA), mixture
    ).collect()
    budget_by_leaf = {tuple(row[:3]): row.budget for row in rows}
    return [budget_by_leaf[leaf[:3]] for leaf in leaves]


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        (Mixture(tokens=400), [10, 90, 100, 200]),
        (Mixture(tokens=960), [10, 270, 200, 480]),
        (Mixture(tokens=2000), [10, 300, 200, 1490]),
        (Mixture(share=9, max_epochs=2, source_weights={"c": 0}), [20, 600, 0, 10_000]),
    ],
    ids=["sibling source", "sibling language", "sibling domain", "too little in all"],
)
def test_redistributes_shortfall_to_nearest_siblings(spark, mixture, expected):
    assert collect_budgets(spark, MIXTURE_LEAVES, mixture) == expected


def reference_budgets(leaves, budget, mixture, depth=0):
    """Allocate the budget by weight, redistributing any excess over a child's capacity."""
    if depth == 3:
        return {leaves[0]: budget}
    children = defaultdict(list)
    for leaf in leaves:
        children[leaf[depth]].append(leaf)
    capacity = {
        name: mixture.max_epochs * sum(x[3] for x in subtree)
        for name, subtree in children.items()
    }
    allocated = dict.fromkeys(children, Fraction(0))
    while (remaining := budget - sum(allocated.values())) and allocated != capacity:
        weights = {
            n: mixture.weights()[depth].get(n, 1)
            for n in allocated
            if allocated[n] < capacity[n]
        }
        for name, weight in weights.items():
            allocated[name] = min(
                capacity[name],
                allocated[name] + remaining * weight / sum(weights.values()),
            )
    child_budgets = (
        reference_budgets(children[name], allocated[name], mixture, depth + 1)
        for name in children
    )
    return {
        leaf: amount for budgets in child_budgets for leaf, amount in budgets.items()
    }


def test_random_tree_budgets_match_reference_within_rounding(spark):
    rng = random.Random(1)
    paths = [
        (d, lang, s)
        for d in "uvw"
        for lang in ("en", "de", None)
        for s in [*"abcd", None]
    ]
    leaves = [(*path, int(10 ** rng.uniform(6, 12))) for path in rng.sample(paths, 35)]
    total = sum(leaf[3] for leaf in leaves)
    mixture = Mixture(
        {}, {"u": 5, "v": 2}, {"en": 3}, {"a": 7, "b": 2}, total, max_epochs=3
    )
    actual = collect_budgets(spark, leaves, mixture)
    expected = reference_budgets(leaves, total, mixture)
    assert sum(actual) == total
    assert actual == pytest.approx(
        [float(expected[leaf]) for leaf in leaves], abs=3, rel=0
    )


def reference_shuffle_key(seed, epoch, doc_id):
    state = 42
    for value in (
        struct.pack("<q", seed),
        struct.pack("<i", epoch),
        struct.pack("<q", doc_id),
    ):
        state = xxhash.xxh64_intdigest(value, state)
    return state


def test_samples_prefix_of_seeded_shuffle_per_leaf(spark):
    rng = random.Random(2)
    rows = [
        (n, None, "en", "hot" if n % 10 else None, rng.randint(1, 99))
        for n in range(900)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    mixture = Mixture(tokens=24_000, max_epochs=4, seed=-5)
    expected = []
    for source in "hot", None:
        position = 0
        for epoch in range(4):
            for doc_id, _, _, doc_source, size in sorted(
                rows, key=lambda row: reference_shuffle_key(-5, epoch, row[0])
            ):
                if doc_source == source and position < 12_000:
                    expected.append(
                        (doc_id, epoch, position, min(size, 12_000 - position))
                    )
                    position += size
    columns = ["doc_id", "epoch", "position", "tokens_taken"]
    mixed = mix_sources(docs.repartition(5), mixture, F.col("n_chars"))
    assert collect_sorted(mixed, *columns) == sorted(expected)
    assert {row[1] for row in expected} == {0, 1, 2}
    sampled_docs = sample_documents(docs, mixture, F.col("n_chars"))
    assert collect_sorted(sampled_docs, "doc_id", "epoch") == sorted(
        row[:2] for row in expected
    )


def test_handles_edge_case_rows(spark):
    docs = create_documents_df(
        spark, ["a b\tc", None, "", " \n", generate_prose(1, 100_000)]
    )
    docs = add_edge_cases(docs, "domain", "budget", "epoch", "leaf", "n_tokens")
    mixed = mix_sources(docs, Mixture(domains={"src0": "web"}))
    expected = [(0, "web", 3), (0, "web", 3), (4, "web", 100_000)]
    assert collect_sorted(mixed, "doc_id", "domain", "tokens_taken") == expected


def test_handles_empty_input_and_zero_budget(spark):
    assert mix_sources(create_documents_df(spark, []), Mixture()).collect() == []
    assert (
        mix_sources(create_documents_df(spark, ["a"]), Mixture(tokens=0)).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        replace(Mixture(), lang_weights={"en": -1})
