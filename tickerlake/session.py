"""SparkSession defaults and helpers for checkpoints and scratch files on shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_PARTITION_MULTIPLIER = 16

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and streams execute the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. No job depends on its config, time zone or ANSI mode."""
    builder = SparkSession.builder.appName("tickerlake").config(
        map=_DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def estimate_shuffle_partitions(df: DataFrame, rows_per_task: int) -> int:
    """Estimate a shuffle partition count for about `rows_per_task` rows each. Triggers a count.

    Adaptive query execution coalesces shuffle partitions but doesn't split them for an aggregation,
    so partition size would otherwise grow with the table. Above the bypass merge threshold,
    however, every map task buffers and sorts its entire output, so partitions may exceed the target
    size by a bounded factor to keep the count within that threshold.
    """
    conf = df.sparkSession.conf
    target_partitions = ceil(df.count() / rows_per_task)
    default_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bypass_threshold = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(
        default_partitions,
        min(target_partitions, bypass_threshold),
        ceil(target_partitions / _MAX_PARTITION_MULTIPLIER),
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch directory path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/tickerlake-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but using Parquet: higher upfront cost, much faster repeated scans."""
    path = make_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
