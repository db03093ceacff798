"""Bin-pack document chunks into sequences: best fit per partition, then a hierarchical merge."""

from collections import defaultdict
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

# Bit offsets within a sequence id, which encodes the tree level, partition and bin index.
_LEVEL_BIT, _PARTITION_BIT = 56, 24


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, using best-fit decreasing bin packing."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    # Bit `n` of `free_space_mask` is set if some bin has exactly `n` free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_index, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << free_space - size
    return bins, offsets


def _pack_level(items: DataFrame, level: int, capacity: int) -> DataFrame:
    """Apply `best_fit` to the items of each `partition` by `size`, breaking ties by `order`."""

    def pack_partition(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        sizes = group["size"].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        base_id = level << _LEVEL_BIT | key[0].as_py() << _PARTITION_BIT
        bin_fills = np.bincount(bins, sizes).astype(np.int64)
        return pa.table(
            [group["item"], base_id + bins, offsets, bin_fills[bins]], schema.names
        )

    placement_schema = StructType.fromDDL("sequence_id long, offset long, fill long")
    schema = StructType([items.schema["item"], *placement_schema])
    return materialize_as_parquet(
        items.groupBy("partition").applyInArrow(pack_partition, schema)
    )


@dataclass(frozen=True)
class ResidualPacker:
    """Packs partitions of about `partition_rows` chunks independently, then merges underfull bins.

    A bin is final if it is `nearly_full` or cannot fit even the emptiest other bin. The remaining
    bins of `fan_in` neighboring partitions are combined and repacked as items, level by level up
    to the root. If a level has too many bins for its nodes, they are spread over more partitions,
    so task size does not grow with the corpus.
    """

    capacity: int
    nearly_full: float = 0.995
    partition_rows: int = 100_000
    fan_in: int = 8

    def pack(self, chunks: DataFrame) -> DataFrame:
        """Assign each chunk a `sequence_id` and `offset`. `length` must be from 1 to `capacity`.

        The result is independent of input order and partitioning. Duplicate rows are each packed.
        All columns are preserved, except that existing `sequence_id` and `offset` are replaced.
        """
        chunks = materialize_as_parquet(chunks.drop("sequence_id", "offset"))
        valid_count_expr = F.count_if(F.col("length").between(1, self.capacity))
        total_count, valid_count = chunks.select(F.count("*"), valid_count_expr).first()
        if valid_count < total_count:
            raise ValueError(
                f"{total_count - valid_count} pieces have no length from 1 to {self.capacity}"
            )
        num_leaves = max(1, ceil(total_count / self.partition_rows))
        items = chunks.select(
            F.struct("*").alias("item"),
            F.col("length").cast("long").alias("size"),
            F.xxhash64("*").alias("order"),
            F.pmod(F.xxhash64("*"), F.lit(num_leaves)).alias("partition"),
        )
        return self._place(items, 0, num_leaves, num_leaves).select(
            "item.*", "sequence_id", "offset"
        )

    def _place(
        self, items: DataFrame, level: int, num_nodes: int, num_partitions: int
    ) -> DataFrame:
        """Recursively pack this level and those above it, returning each item's final placement."""
        packed = _pack_level(items, level, self.capacity)
        if num_nodes == 1:
            return packed
        max_free_space = self.capacity - packed.agg(F.min("fill")).first()[0]
        is_underfull = (
            f"fill < {self.nearly_full * self.capacity} AND fill <= {max_free_space}"
        )
        underfull_bins = packed.filter("offset = 0").filter(is_underfull)
        if not (num_underfull := underfull_bins.count()):
            return packed
        num_nodes = ceil(num_nodes / max(self.fan_in, 2))
        num_parent_partitions = max(
            num_nodes, ceil(num_underfull / self.partition_rows)
        )
        child_partition = (
            f"shiftright(sequence_id % {1 << _LEVEL_BIT}, {_PARTITION_BIT})"
        )
        parent_items = underfull_bins.selectExpr(
            "sequence_id AS item",
            "fill AS size",
            "sequence_id AS order",
            f"{child_partition} * {num_parent_partitions} DIV {num_partitions} AS partition",
        )
        merge_mapping = self._place(
            parent_items, level + 1, num_nodes, num_parent_partitions
        ).selectExpr(
            "item AS sequence_id", "sequence_id AS merged_id", "offset AS shift"
        )
        return join_lookup(packed, merge_mapping, "sequence_id", "left").selectExpr(
            "item",
            "coalesce(merged_id, sequence_id) AS sequence_id",
            "offset + coalesce(shift, 0) AS offset",
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into each sequence's `doc_ids`, `lengths` and concatenated `ids`."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    concat_ids_expr = (
        "aggregate(parts.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        concat_ids_expr,
    )
