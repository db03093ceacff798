"""Test that only small lookup tables are broadcast and both join strategies handle skewed keys."""

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import joins
from tickerlake.session import setting


@pytest.mark.parametrize("max_rows", [10**6, 10], ids=["broadcast", "shuffled"])
def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, max_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "hash(id) AS x"
    )
    key_counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("size"))
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        joined_df = joins.join_lookup(skewed_df, key_counts_df, "key", "left")
        result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result["size"].value_counts().to_dict() == {60_001: 60_001, 1: 29_999}
    assert result["task"].value_counts().max() < 30_000


@pytest.mark.parametrize(
    "value", ["x", "binary(x)", "array(struct(x), NULL)", "map(1, x)"]
)
def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    for num_chars, expected_strategy in (10, "BroadcastHashJoin"), (
        1500,
        "SortMergeJoin",
    ):
        texts_df = spark.range(3).selectExpr(
            "id", f"if(id = 0, NULL, repeat('é', {num_chars})) AS x"
        )
        joined_df = joins.join_lookup(
            spark.range(10), texts_df.selectExpr("id", f"{value} AS v"), "id"
        )
        assert (
            expected_strategy
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(row.id for row in joined_df.collect()) == [0, 1, 2]
