"""Tests that saved random forests are compact and are read and shuffled in bounded batches."""

import io
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.rows import day, create_df, values
from tickerlake.schemas import WAREHOUSE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


def test_models_are_stored_in_small_row_groups(spark, tmp_path):
    rng = np.random.default_rng(1)
    # Use random bytes as synthetic placeholders for serialized forests.
    rows = [(f"T{i:03d}", day(0), 1, rng.bytes(100_000)) for i in range(150)]
    table = Warehouse(spark, str(tmp_path)).table("direction_models")
    saved_df = table.replace(
        create_df(spark, rows, WAREHOUSE_SCHEMAS["direction_models"]).repartition(1)
    )
    [metadata] = [
        pq.read_metadata(path) for path in Path(table.path).rglob("*.parquet")
    ]
    row_groups = [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    assert max(group.total_byte_size for group in row_groups) < 6 << 20
    assert values(saved_df) == rows
