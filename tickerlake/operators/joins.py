"""Joins with explicit strategy hints, for cases where Spark's own choice is unreliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tickerlake.session import materialize

# A few megabytes for a lookup table with two or three short columns.
MAX_BROADCAST_ROWS = 200_000
# A row limit alone is not enough, since keys come from the data and can be arbitrarily long.
MAX_BROADCAST_BYTES = 32 << 20

_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: its fixed-width slot plus any variable-length data."""
    zero = F.lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType(elementType=element_type):
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
        case _:
            return F.lit(_SLOT_BYTES)
    return _SLOT_BYTES + F.coalesce(payload_bytes, zero)


def can_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is within the broadcast row and byte limits, using one full scan."""
    row_count, size_bytes = df.select(
        F.count("*"), F.sum(_estimate_value_bytes(F.struct("*"), df.schema))
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow lookup table with one row per key, tolerating skewed join keys.

    A small lookup is broadcast. A large one is shuffled, and adaptive query execution (AQE) splits
    skewed partitions. AQE can't do that for a join that directly follows an aggregation on the
    same key, which is another reason to materialize the lookup first.
    """
    lookup = materialize(lookup)
    return df.join(
        lookup.hint("broadcast" if can_broadcast(lookup) else "merge"), key, how
    )


def join_large(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data, on evenly distributed keys.

    Prices compress so well that Spark, estimating from file size, would otherwise broadcast
    millions of rows.
    """
    return left.join(right.hint("merge"), keys, how)
