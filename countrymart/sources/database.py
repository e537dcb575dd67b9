"""JDBC access to relational databases, with parallel reads and writes on the executors."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from countrymart.sources.scratch import runs_locally, scratch_path

_JDBC_CONFIG_PREFIX = "spark.countrymart.jdbc"
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database's JDBC URL and credentials. The driver JAR must be on Spark's classpath.

    ``connections`` limits the number of concurrent tasks per table. ``options`` holds additional
    options for Spark's JDBC data source.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> Database:
        """Create a ``Database`` from ``spark.countrymart.jdbc.url``, ``.user`` and ``.password``.

        ``.connections`` sets the number of tasks per table. ``url`` overrides the configured URL. If neither
        is set, a local session falls back to an :meth:`embedded` database.
        """
        jdbc_url, user, password = (
            spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        )
        jdbc_url = url or jdbc_url
        connections = int(
            spark.conf.get(f"{_JDBC_CONFIG_PREFIX}.connections", str(cls.connections))
        )
        return (
            cls(spark, jdbc_url, user, password, connections)
            if jdbc_url
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for local use without a server."""
        if not runs_locally(spark):
            raise RuntimeError(
                f"Set {_JDBC_CONFIG_PREFIX}.url to a database that all executors can reach."
            )
        database_dir = urlparse(scratch_path(spark, "database")).path
        properties = spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.method", "java.io.Writer.nullWriter")
        database = cls(spark, f"jdbc:derby:{database_dir};create=true")
        # Connect once up front so that concurrent tasks do not race to create the database.
        database.query("SELECT 1 AS ready FROM SYSIBM.SYSDUMMY1")
        return database

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read a full table, optionally range-partitioned on the integer column ``split_on``."""
        reader = self.spark.read.format("jdbc").options(
            **self._options(), dbtable=table
        )
        if split_on is not None:
            quoted_col = self.quote(split_on)
            lower_bound, upper_bound = self.query(
                f"SELECT MIN({quoted_col}) AS low_id, MAX({quoted_col}) AS high_id FROM {table}"
            ).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                )
        return reader.load()

    def query(self, sql: str) -> DataFrame:
        """Push down a query written in the database's SQL dialect and return the result."""
        return (
            self.spark.read.format("jdbc").options(**self._options(), query=sql).load()
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with the schema and rows of ``df``.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        The row count is therefore validated after the write, which is retried on a mismatch.
        """
        # The JDBC writer executes its own plan, so an Observation on the write would not count any rows.
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            df.write.save(
                format="jdbc", mode="overwrite", dbtable=table, **self._options()
            )
            (actual_count,) = self.query(
                f"SELECT COUNT(*) AS row_count FROM {table}"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} has {actual_count} rows instead of {expected_count}"
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        df.write.save(format="jdbc", mode="append", dbtable=table, **self._options())

    def has(self, table: str) -> bool:
        """Return whether the table exists in the connection's current schema."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            )
            return result_set.next()

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements sequentially."""
        with closing(self._connect()) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def quote(self, column: str) -> str:
        """Quote a column name the same way Spark's JDBC dialect does when creating a table."""
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def text_type(self, max_length: int) -> str:
        """Return the SQL type for ``max_length`` code points of text. Derby needs CLOB for Spark's null strings."""
        return (
            "CLOB" if self.url.startswith("jdbc:derby:") else f"VARCHAR({max_length})"
        )

    def _connect(self):
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        return driver_manager.getConnection(self.url, self.user, self.password)

    def _options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "numPartitions": str(self.connections),
            "batchsize": "5000",
            "fetchsize": "5000",
            "preferTimestampNTZ": "true",
            # Disable predicate pushdown for Derby: it stores Spark's strings as CLOBs, which it cannot compare.
            "pushDownPredicate": str(not self.url.startswith("jdbc:derby:")),
            **self.options,
        }
        return {name: value for name, value in options.items() if value is not None}
