"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping, Sequence
from math import ceil
from urllib.parse import urlparse

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake.session import is_local
from tickerlake.sources.table import create_empty_df

JDBC_URL_KEY = "spark.tickerlake.jdbc.url"

# SQLSTATE codes for "table not found" in Derby, MySQL, PostgreSQL, SQL Server and Db2.
_TABLE_NOT_FOUND_SQL_STATES = ("42X05", "42S02", "42P01", "S0002", "42704")
_TEXT_TYPE = "VARCHAR(4000)"

# Concurrent bulk writes to embedded Derby are faster with table locks than with row-level locks.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
}


def get_jdbc_url(spark: SparkSession, database_dir: str) -> str:
    """Return the configured JDBC URL, falling back to an embedded database in `database_dir`.

    The fallback uses the Derby engine bundled with Spark. It opens no port and is visible only to
    this process, so cluster deployments must configure an external database.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    if url:
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    path = urlparse(database_dir).path
    spark.sparkContext._jvm.java.io.File(path).mkdirs()
    for name, value in (
        _DERBY_PROPERTIES | {"derby.stream.error.file": f"{path}/log"}
    ).items():
        spark.sparkContext.setSystemProperty(name, value)
    return f"jdbc:derby:{path}/prices;create=true"


class DatabaseTable:
    """A JDBC table with an explicit schema, read and written over parallel connections.

    Each task writes in a single transaction, so a task that fails mid-write rolls back and can be
    retried. A task lost just after its commit writes duplicate rows on retry, which doesn't affect
    readers of bars. Tasks commit independently, so readers can see a partially completed write.

    `text_keys` lists non-null string columns. They are declared as VARCHAR, which is much faster
    than the CLOB type that Spark maps strings to in some databases.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        text_keys: Sequence[str] = (),
        connections: int = 8,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.text_keys = text_keys
        self.connections = connections
        self.options = {"batchsize": "5000", "fetchsize": "5000", **(options or {})}

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            self._query(self.name)
        except Py4JJavaError as error:
            gateway, cause = self.spark.sparkContext._gateway, error.java_exception
            while cause is not None and not is_instance_of(
                gateway, cause, "java.sql.SQLException"
            ):
                cause = cause.getCause()
            if cause is None or cause.getSQLState() not in _TABLE_NOT_FOUND_SQL_STATES:
                raise
            return False
        return True

    def read(self) -> DataFrame:
        """Read the table, with one year range per connection if it has a `bar_date` column."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        predicates = self._year_ranges() if "bar_date" in self.schema.names else None
        cast_exprs = [
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return self._query(self.name, predicates).selectExpr(*cast_exprs)

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it doesn't exist."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not read from this table."""
        self._write(df, "overwrite")

    def _query(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.options(**self.options)
        return reader.jdbc(self.url, source, predicates=predicates)

    def _year_ranges(self) -> list[str]:
        """Build JDBC partition predicates that split on year boundaries and cover every row."""
        date_col = self._quoted("bar_date")
        bounds_query = f"(SELECT MIN({date_col}) AS first_date, MAX({date_col}) AS last_date FROM {self.name}) b"
        min_date, max_date = self._query(bounds_query).first()
        if min_date is None:
            return ["1 = 1"]
        stride = ceil((max_date.year - min_date.year + 1) / self.connections)
        boundaries = [
            f"'{year:04d}-01-01'"
            for year in range(min_date.year + stride, max_date.year + 1, stride)
        ]
        lower_bounds = [
            "1 = 1",
            *(f"{date_col} >= {boundary}" for boundary in boundaries),
        ]
        upper_bounds = [
            *(
                f"({date_col} < {boundary} OR {date_col} IS NULL)"
                for boundary in boundaries
            ),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]

    def _quoted(self, column: str) -> str:
        dialects = getattr(
            self.spark.sparkContext._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        )
        return dialects.get(self.url).quoteIdentifier(column)

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.to(self.schema).write.options(
            **self.options, numPartitions=self.connections
        )
        if self.text_keys:
            column_types = ", ".join(f"{name} {_TEXT_TYPE}" for name in self.text_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, self.name, mode)
