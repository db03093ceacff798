"""Sample up to a token budget from a weighted hierarchy of domains, languages and sources.

Only DataFrame expressions are used, so no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import DOCUMENT_COLUMNS, select_with_valid_id, composite_key
from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

LEVELS = ["domain", "lang", "source"]
OTHER_DOMAIN = "other"

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration. Weights are relative among siblings, and 0 excludes a branch.

    `domains` maps sources to domains; unmapped sources belong to `OTHER_DOMAIN`. Any name without
    a weight, including null, defaults to 1. The budget is `tokens` if set, otherwise `share` times
    the corpus token count. No document is sampled more than `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 1

    def __post_init__(self):
        weights = chain.from_iterable(level.values() for level in self.weights())
        values = [*weights, self.tokens or 0, self.share, self.max_epochs]
        if not all(0 <= value < float("inf") for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    def weights(self) -> list[Mapping[str, float]]:
        """Return the weight mappings in `LEVELS` order."""
        return [self.domain_weights, self.lang_weights, self.source_weights]


def word_count() -> Column:
    """Count the words in `text`. Used as the token count unless the caller provides one."""
    return F.regexp_count("text", F.lit(_WORD_PATTERN))


def _map_lookup(key_col: str, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(map_col, F.col(key_col)), F.lit(default))


def _domain(mixture: Mixture) -> Column:
    return _map_lookup("source", mixture.domains, OTHER_DOMAIN).alias("domain")


def _shuffle_key(mixture: Mixture) -> Column:
    """Return a seeded pseudorandom sort key in [0, 1) that orders documents within an `epoch`."""
    bits = F.expr(f"shiftrightunsigned(xxhash64({mixture.seed}L, epoch, doc_id), 11)")
    return (bits / 2.0**53).alias("draw")


def _allocate_budget(children: DataFrame, level_col: str) -> DataFrame:
    """Split each `parent_budget` by `weight` into integer budgets capped at `capacity`.

    Children are exhausted in order of capacity per unit of weight. A child is exhausted if the
    budget covers it and all earlier children in full, and all later ones at its own tokens per
    unit of weight. The remaining children split the rest.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), level_col
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    remaining_weight = F.sum("weight").over(sibling_window) - F.sum("weight").over(
        cumulative_window
    )
    required_budget = F.sum("capacity").over(
        cumulative_window
    ) + remaining_weight * F.col("capacity") / F.col("weight")
    exhausted_capacity = F.sum(F.expr("if(exhausted, capacity, 0)")).over(
        sibling_window
    )
    cumulative_weight = F.sum(F.expr("if(exhausted, 0, weight)")).over(
        cumulative_window
    )
    # Round the running totals rather than individual shares so the budgets sum exactly.
    fraction = F.try_divide("running", F.max("running").over(sibling_window))
    cumulative_budget = F.round(
        (F.col("parent_budget") - exhausted_capacity) * fraction
    ).cast("long")
    share = F.col("total") - F.lag("total", 1, 0).over(ordered_window)
    budget = F.when(F.col("exhausted"), F.col("capacity")).otherwise(
        F.least("capacity", share)
    )
    return (
        children.withColumn("exhausted", required_budget <= F.col("parent_budget"))
        .withColumn("running", cumulative_weight)
        .withColumn("total", cumulative_budget)
        .withColumn("budget", budget)
    )


def compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's `docs`, `tokens` and `budget` from rows of `LEVELS` and `n_tokens`.

    A node's capacity is the total capacity of its leaves. A shortfall is therefore redistributed
    to the node's siblings first, and to its parent's siblings only once those are exhausted too.
    """
    weights = [
        _map_lookup(level_col, w, 1.0)
        for level_col, w in zip(LEVELS, mixture.weights())
    ]
    aggregates = F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")
    leaves = materialize_as_parquet(token_counts.groupBy(*LEVELS).agg(*aggregates))
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    included_leaves = leaves.filter(F.least(*weights) > 0)
    budgets = None
    for depth, (level_col, weight) in enumerate(zip(LEVELS, weights)):
        path = LEVELS[: depth + 1]
        children = (
            included_leaves.groupBy(*path)
            .agg((F.sum("tokens") * mixture.max_epochs).alias("capacity"))
            .withColumns({"parent": composite_key(*path[:-1]), "weight": weight})
        )
        if budgets is None:
            children = children.withColumn(
                "parent_budget", F.lit(total_budget).cast("long")
            )
        else:
            children = join_lookup(
                children, budgets.toDF("parent", "parent_budget"), "parent"
            )
        budgets = _allocate_budget(children, level_col).select(
            composite_key(*path).alias("node"), "budget"
        )
    leaf_budgets = join_lookup(
        leaves.withColumn("node", composite_key(*LEVELS)), budgets, "node", "left"
    )
    return leaf_budgets.drop("node").fillna(0, "budget")


def mix_sources(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `LEVELS` and `n_tokens`.

    Each leaf forms a stream of epochs, each a new seeded permutation of its documents, and its
    budget selects a prefix of that stream. `position` is the document's token offset in the stream.
    `tokens_taken` is less than `n_tokens` only for the document truncated by the budget. If the
    budget exceeds the total capacity, everything available is returned.

    Documents without tokens, such as null or empty texts, are never sampled. Duplicate rows count
    as separate, consecutive documents.
    """
    n_tokens = (
        (word_count() if token_count is None else token_count)
        .cast("long")
        .alias("n_tokens")
    )
    token_counts = materialize_as_parquet(
        select_with_valid_id(docs, _domain(mixture), "lang", "source", n_tokens)
    ).filter("n_tokens > 0")
    leaf_key = composite_key(*LEVELS).alias("leaf")
    leaf_budgets = (
        compute_leaf_budgets(token_counts, mixture)
        .filter("budget > 0")
        .select(leaf_key, "docs", "tokens", "budget")
    )

    # Split each epoch into about sqrt(docs) ranges of the shuffle key. This keeps the window
    # partitions small for any leaf, for the running totals both across and within ranges.
    stream = (
        join_lookup(token_counts.select("*", leaf_key), leaf_budgets, "leaf")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((budget - 1) DIV tokens)))")
        )
        .withColumn("draw", _shuffle_key(mixture))
        .withColumn(
            "span", F.expr("struct(leaf, epoch, floor(draw * sqrt(docs)) AS number)")
        )
    )
    leaf_window = Window.partitionBy("span.leaf").orderBy("span.epoch", "span.number")
    spans = (
        stream.groupBy("span", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("span_start", F.sum("size").over(leaf_window) - F.col("size"))
        .filter("span_start < budget")
    )
    span_window = Window.partitionBy("span").orderBy("draw", "doc_id", "n_tokens")
    cumulative_tokens = F.sum("n_tokens").over(
        span_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens_taken_expr = "least(n_tokens, budget - position) AS tokens_taken"
    return (
        join_lookup(stream, spans.select("span", "span_start"), "span")
        .withColumn(
            "position", F.col("span_start") + cumulative_tokens - F.col("n_tokens")
        )
        .filter("position < budget")
        .selectExpr(
            "doc_id",
            *LEVELS,
            "epoch",
            "position",
            "n_tokens",
            tokens_taken_expr,
            "budget",
        )
    )


def sample_documents(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return the untruncated `DOCUMENT_COLUMNS` of the `mix_sources` sample, once per `epoch`.

    A leaf's prefix is identified by the sort key of its last document. Rows are filtered against
    that cutoff as they are scanned, which avoids shuffling the text to join it to a list of ids.
    Rows with the same leaf and id are sampled together.
    """
    sort_key = F.struct("epoch", _shuffle_key(mixture), "doc_id")
    leaf_key = composite_key(*LEVELS).alias("leaf")
    cutoffs = (
        mix_sources(docs, mixture, token_count)
        .groupBy(leaf_key)
        .agg(F.max(sort_key).alias("last"))
    )
    has_tokens = (
        F.col("text").rlike(_WORD_PATTERN)
        if token_count is None
        else token_count.cast("long") > 0
    )
    valid_docs = select_with_valid_id(
        docs.filter(has_tokens), *DOCUMENT_COLUMNS[1:], _domain(mixture)
    )
    return (
        join_lookup(valid_docs.select("*", leaf_key), cutoffs, "leaf")
        .withColumn("epoch", F.expr("explode(sequence(0, last.epoch))"))
        .filter(sort_key <= F.col("last"))
        .select(*DOCUMENT_COLUMNS, "epoch")
    )
