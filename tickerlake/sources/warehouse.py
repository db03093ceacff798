"""Versioned Parquet tables with atomic writes.

Every write goes to a new directory and is then committed by saving a manifest of the table's
current directories. Readers use the latest manifest. As a result, a failed job leaves the table
unchanged, a table can be overwritten by a query over itself, and a DataFrame is a snapshot of the
table at read time. Superseded directories are never deleted here. If two writes run concurrently,
the second to commit raises `FileExistsError` and leaves the first one's commit intact.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tickerlake.reporting import log
from tickerlake.schemas import BAR_KEY, PRICES_AND_VOLUME, WAREHOUSE_SCHEMAS
from tickerlake.session import make_scratch_path
from tickerlake.sources.files import FileSystemClient
from tickerlake.sources.table import create_empty_df

# A scan batch holds thousands of rows regardless of row size, but never more than one row group.
# Tables with binary columns, such as serialized models, use small row groups to limit memory use.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}

_YEAR_SORT_COLUMNS = ["bar_year", *BAR_KEY]


def get_distinct_years(df: DataFrame) -> set[int]:
    """Return the distinct calendar years of `bar_date`."""
    return {row[0] for row in df.selectExpr("year(bar_date)").distinct().collect()}


def repartition_by_year_range(df: DataFrame) -> DataFrame:
    """Add `bar_year` and range-partition the rows to match a year-partitioned table.

    A transformation that preserves the column and the partitioning shares this shuffle with the
    write. Partitions are roughly equal in row count and may split a ticker at any date. Pass a
    DataFrame straight from the scan, since Spark reads it again to sample the range bounds.
    Column order may change; the write restores the schema's order.
    """
    # Shuffle compression exploits byte sequences repeated across rows. Dates repeat across tickers,
    # so place the date after the prices and volume, next to the low-cardinality columns.
    leading_cols = [
        name for name in ("ticker", *PRICES_AND_VOLUME) if name in df.columns
    ]
    df = df.select(*leading_cols, *df.drop(*leading_cols).columns)
    # Bounds are estimates. Two partitions per input split keep even large ones below a split's size.
    num_partitions = 2 * max(df.rdd.getNumPartitions(), 1)
    return df.withColumn("bar_year", F.year("bar_date")).repartitionByRange(
        num_partitions, *_YEAR_SORT_COLUMNS
    )


def _parse_partition_year(path: str) -> int | None:
    match = re.search(r"/bar_year=(-?\d+)$", path)
    return int(match[1]) if match else None


def _prune_partitions(paths: list[str], years: Collection[int]) -> list[str]:
    """Return the partition paths for the given years, plus any unpartitioned paths."""
    return [path for path in paths if _parse_partition_year(path) in (None, *years)]


class ParquetTable:
    """A versioned table with a declared schema. Set `by_year` to partition a bar table by year.

    Input to a partitioned table may already include `bar_year`; see `repartition_by_year_range`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by_year: bool = False
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.by_year = by_year
        self._files = FileSystemClient(spark, path)

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._list_path(version))

        # Manifests are numbered consecutively, so exponential search finds the latest in few probes.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self.version() > 0

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current version."""
        return self._folders_at(self.version())

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally filtered to `years`. A missing table reads as empty."""
        if years is None:
            return self._read(self.folders())
        return self._read(_prune_partitions(self.folders(), years)).filter(
            F.year("bar_date").isin(*years)
        )

    def added_since(self, previous_paths: list[str]) -> DataFrame:
        """Return the rows appended since `folders()` returned `previous_paths`."""
        return self._read(
            [path for path in self.folders() if path not in previous_paths]
        )

    def adopt(self, source_paths: list[str], version: int | None = None) -> None:
        """Register existing Parquet data in the table without copying or modifying it.

        If `version` is given, the commit fails unless the table is still at that version.
        """
        version = self.version() if version is None else version
        self._commit(
            version,
            [*self._folders_at(version), *map(self._files.absolute, source_paths)],
        )

    def append(self, df: DataFrame, numbered_as: str | None = None) -> DataFrame:
        """Append the rows, creating the table if needed, and return them as stored.

        If given, the `numbered_as` column is set to this write's unique version number.
        """
        version = self.version()
        output_df = (
            df.withColumn(numbered_as, F.lit(version + 1)) if numbered_as else df
        )
        written_paths = self._write(output_df)
        self.adopt(written_paths, version)
        return self._read(written_paths)

    def append_run(self, df: DataFrame) -> DataFrame:
        """Append the rows with a new `run_id`, and return them as stored without the added column."""
        stored_df = self.append(df, numbered_as="run_id")
        log.info("stored run %d in %s", self.version(), self.path)
        return stored_df.select(
            *(name for name in df.columns if name in stored_df.columns)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with the rows, and return them as stored.

        If `df` is derived from this table, pass the table's `version` from before the read.
        """
        version = self.version() if version is None else version
        written_paths = self._write(df)
        self._commit(version, written_paths)
        return self._read(written_paths)

    def publish(self, view_name: str) -> None:
        """Create or replace a catalog view of the table, for tools that don't use this library.

        The view is plain SQL over Parquet paths and is pinned to the current version.
        """

        def build_select(path: str) -> str:
            existing_cols = self.spark.read.parquet(path).columns if path else []
            select_exprs = (
                f"cast({f.name if f.name in existing_cols else 'NULL'} AS {f.dataType.simpleString()})"
                f" AS {f.name}"
                for f in self.schema
            )
            source_clause = (
                f"FROM parquet.`{path.replace('`', '``')}`" if path else "LIMIT 0"
            )
            return f"SELECT {', '.join(select_exprs)} {source_clause}"

        query = " UNION ALL ".join(map(build_select, self.folders() or [""]))
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _folders_at(self, version: int) -> list[str]:
        return (
            self._files.read_text(self._list_path(version)).splitlines()
            if version
            else []
        )

    def _list_path(self, manifest_name: int | str) -> str:
        return f"{self.path}/_versions/{manifest_name}"

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> list[str]:
        output_dir = self._files.absolute(f"{self.path}/{uuid.uuid4().hex}")
        has_binary_cols = any(
            isinstance(field.dataType, BinaryType) for field in self.schema
        )
        options = _SMALL_ROW_GROUP_OPTIONS if has_binary_cols else {}
        if not self.by_year:
            df.to(self.schema).write.options(**options).parquet(output_dir)
            return [output_dir]
        if "bar_year" in df.columns:
            output_df = df.to(StructType([*self.schema]).add("bar_year", "integer"))
        else:
            output_df = df.to(self.schema).withColumn("bar_year", F.year("bar_date"))
        # Sorting puts a small year in one file and splits a large one by ticker range. This improves
        # compression and lets a scan for a single ticker, such as the index, skip most files.
        output_df.orderBy(*_YEAR_SORT_COLUMNS).write.options(**options).partitionBy(
            "bar_year"
        ).parquet(output_dir)
        written_paths = (
            f"{output_dir}/{name}" for name in self._files.names(output_dir)
        )
        return [
            path for path in written_paths if _parse_partition_year(path) is not None
        ]

    def _commit(self, version: int, paths: list[str]) -> None:
        """Commit the manifest for `version + 1`, failing if a concurrent write already has."""
        temp_path = self._list_path(f"draft-{uuid.uuid4().hex}")
        self._files.write_text(temp_path, "\n".join(paths))
        self._files.move(temp_path, self._list_path(version + 1))


class Warehouse:
    """The root directory for job tables. Defaults to a new scratch path in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or make_scratch_path(spark)

    def folder(self, name: str) -> str:
        """Return the path of a directory in the warehouse."""
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a new, unique path under `name`."""
        return self.folder(f"{name}/{uuid.uuid4().hex}")

    def table(self, name: str, by_year: bool = False) -> ParquetTable:
        """Return a table declared in `WAREHOUSE_SCHEMAS`, whether or not it exists yet."""
        return ParquetTable(
            self.spark, self.folder(name), WAREHOUSE_SCHEMAS[name], by_year
        )

    def input_paths(self, name: str) -> list[str]:
        """Return the paths of table `name` if a job has stored it, otherwise the raw input path.

        When `data_dir` and `out_dir` are the same directory, each job therefore sees earlier loads.
        """
        table_paths = self.table(name).folders() if name in WAREHOUSE_SCHEMAS else []
        return table_paths or [self.folder(f"{name}.parquet")]

    def copy_of(self, data_dir: str, name: str, by_year: bool = False) -> ParquetTable:
        """Return the warehouse's writable copy of an input table, creating it if needed.

        The copy is a shallow clone that references the input's files, so no data is copied.
        """
        table = self.table(name, by_year)
        if not table.exists():
            table.adopt(Warehouse(self.spark, data_dir).input_paths(name))
        return table
