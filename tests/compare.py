"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query, exposing each input table found in `data_dir` as a view."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error does not affect row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
):
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    got, want = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in got.schema] == [
        (f.name, f.type) for f in want.schema
    ]
    assert len(got) == len(want), f"{len(got)} rows instead of {len(want)}"
    got, want = _sort_table(got), _sort_table(want)
    for field in got.schema:
        left, right = got[field.name], want[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert left.equals(right), f"values differ in {field.name}"
