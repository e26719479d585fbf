"""Relational databases over JDBC: MySQL, SQL Server, and the embedded Derby that ships with Spark."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.execution import is_local, stage
from quaystar.model.spec import Table
from quaystar.operators.validation import conform_to_schema

# Limits for parallel reads: minimum rows per partition and maximum concurrent connections.
ROWS_PER_PARTITION = 10_000
MAX_CONNECTIONS = 32
_HISTOGRAM_BUCKETS = 1024


@dataclass(frozen=True)
class Dialect:
    """Database-specific driver class, column types and SQL syntax.

    ``same_text`` is a template for an exact match between a column and a literal. By default, these
    databases ignore trailing spaces, and most collations also ignore case or accents.
    """

    jdbc_class: str
    text: str
    limited_text: str
    timestamp: str
    same_text: str
    identity: str
    count: str = "COUNT(*)"


DIALECTS = {
    "mysql": Dialect(
        "com.mysql.cj.jdbc.Driver",
        text="LONGTEXT",
        limited_text="VARCHAR({code_points})",
        timestamp="DATETIME(6)",
        same_text="CAST({column} AS BINARY) = CAST('{text}' AS BINARY)",
        identity="AUTO_INCREMENT",
    ),
    "sqlserver": Dialect(
        "com.microsoft.sqlserver.jdbc.SQLServerDriver",
        text="NVARCHAR(MAX)",
        limited_text="NVARCHAR({utf16_units})",
        timestamp="DATETIME2(6)",
        same_text="({column} + N'.') COLLATE Latin1_General_BIN2 = N'{text}.'",
        identity="IDENTITY(1,1)",
        count="COUNT_BIG(*)",
    ),
    # Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column.
    "derby": Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        text="CLOB",
        limited_text="CLOB({utf16_units})",
        timestamp="TIMESTAMP",
        same_text="(LOCATE('{text}', {column}) = 1 AND LENGTH({column}) = LENGTH('{text}'))",
        identity="GENERATED ALWAYS AS IDENTITY",
    ),
}

# URL template and default port per prefix. Templates are filled from ``<PREFIX>_HOST``, ``_PORT`` and ``_DB``.
_SERVERS = {
    "MYSQL": (
        "jdbc:mysql://{host}:{port}/{name}?useCursorFetch=true&rewriteBatchedStatements=true",
        3306,
    ),
    "MSSQL": ("jdbc:sqlserver://{host}:{port};databaseName={name}", 1433),
}

# Disable Derby's log file, let concurrent writers wait for locks indefinitely, and keep indexes in the page cache.
_SANDBOX_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageCacheSize": "50000",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database, identified by its URL and credentials. There is no default user or password."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_env(
        cls, prefix: str, env: Mapping[str, str] = os.environ
    ) -> Database | None:
        """Build connection settings from environment variables, or return None if no database is configured.

        Uses ``<prefix>_URL``, or ``_HOST``, ``_PORT`` and ``_DB``, with credentials from ``_USER`` and ``_PWD``.
        """
        url = env.get(f"{prefix}_URL")
        if not url and prefix in _SERVERS and env.get(f"{prefix}_DB"):
            template, port = _SERVERS[prefix]
            url = template.format(
                host=env.get(f"{prefix}_HOST", "localhost"),
                port=env.get(f"{prefix}_PORT", port),
                name=env[f"{prefix}_DB"],
            )
        return (
            cls(url, env.get(f"{prefix}_USER"), env.get(f"{prefix}_PWD"))
            if url
            else None
        )

    @property
    def dialect(self) -> Dialect:
        subprotocol = self.url.split(":")[1]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"unsupported database {subprotocol!r}; choose one of {sorted(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    def same_text(self, column: str, text: str) -> str:
        """Return a SQL predicate that is true when ``column`` exactly matches ``text``."""
        return self.dialect.same_text.format(
            column=column, text=text.replace("'", "''")
        )

    def read_query(
        self, spark: SparkSession, sql: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Run a query in the database and read the result, with one partition per entry in ``predicates``."""
        return self._read(spark, f"({sql}) fetched", predicates)

    def read_table(
        self,
        spark: SparkSession,
        table: Table,
        *conditions: str,
        rows_per_piece: int = ROWS_PER_PARTITION,
    ) -> DataFrame:
        """Read the rows matching all SQL ``conditions`` in parallel and cast them to the table's schema.

        The read is partitioned by key range. Without a key, the first two columns are used and must be numeric.
        """
        if table.key:
            predicates = self.pieces(spark, table.name, table.key, rows_per_piece)
        else:
            predicates = self._pieces_without_key(spark, table, rows_per_piece)
        filters = [
            " AND ".join(f"({clause})" for clause in (predicate, *conditions))
            for predicate in predicates
        ]
        return conform_to_schema(self._read(spark, table.name, filters), table)

    def count(self, spark: SparkSession, table: str) -> int:
        (row_count,) = self._integers(
            spark, f"SELECT {self.dialect.count} FROM {table}"
        )
        return row_count

    def pieces(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        rows_per_piece: int = ROWS_PER_PARTITION,
    ) -> list[str]:
        """Return predicates on a numeric column that split a table into partitions of similar size.

        Each row matches exactly one predicate. Equal-width ranges would be heavily skewed by a few outlier ids,
        so the bounds come from a small histogram computed in the database.
        """
        stats_sql = f"MIN({key}) AS lowest, MAX({key}) AS highest, {self.dialect.count} AS total"
        min_key, max_key, row_count = self._integers(
            spark, f"SELECT {stats_sql} FROM {table}"
        )
        num_partitions = connection_count(spark, row_count, rows_per_piece)
        if num_partitions < 2 or min_key == max_key:
            return ["1 = 1"]
        bucket_width = (max_key - min_key) // _HISTOGRAM_BUCKETS + 1
        bucket_sql = f"SELECT {key}, FLOOR({key} / {bucket_width}E0) AS bar FROM {table} WHERE {key} IS NOT NULL"
        histogram = self.read_query(
            spark, f"SELECT {stats_sql} FROM ({bucket_sql}) barred GROUP BY bar"
        ).collect()
        bounds = _partition_bounds(
            sorted(tuple(map(int, bucket)) for bucket in histogram), num_partitions
        )
        inner_ranges = [
            f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]

    def append(self, df: DataFrame, table: str, batch_size: int = 5000) -> None:
        """Insert rows in batches. Each Spark partition is one transaction."""
        options = {
            **self._options(),
            "batchsize": str(batch_size),
            "numPartitions": str(MAX_CONNECTIONS),
        }
        _convert_time_zone(df, _jvm_zone(df.sparkSession), "UTC").write.jdbc(
            self.url, table, "append", options
        )

    def create_table(
        self,
        spark: SparkSession,
        table: Table,
        constraints: bool = True,
        identity: bool = False,
    ) -> None:
        """Create a table if it does not exist, by default with primary key, NOT NULL and foreign key constraints.

        With ``identity``, the key is an auto-generated identity column.
        """
        if not self.has_table(spark, table.name):
            self.execute(
                spark,
                self.ddl(
                    table if constraints else replace(table, key=None, links=()),
                    identity,
                ),
            )

    def generates_keys(self, spark: SparkSession, table: Table) -> bool:
        """Return whether the key of an existing table is an identity column."""
        with closing(self.connect(spark)) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT {table.key} FROM {table.name} WHERE 1 = 0"
            )
            return result.getMetaData().isAutoIncrement(1)

    def ddl(self, table: Table, identity: bool = False) -> str:
        modifiers = {fk.column: " NOT NULL" for fk in table.links if fk.required}
        modifiers[table.key] = (
            f" NOT NULL {self.dialect.identity}" if identity else " NOT NULL"
        )
        clauses = [
            f"{column} {self._column_type(table, column)}{modifiers.get(column, '')}"
            for column in table.columns
        ]
        if table.key:
            clauses.append(f"PRIMARY KEY ({table.key})")
        for fk in table.links:
            clauses.append(
                f"FOREIGN KEY ({fk.column}) REFERENCES {fk.parent.name} ({fk.parent.key})"
            )
        return f"CREATE TABLE {table.name} ({', '.join(clauses)})"

    def has_table(self, spark: SparkSession, name: str) -> bool:
        with closing(self.connect(spark)) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def execute(self, spark: SparkSession, statement: str) -> int:
        """Execute a DDL or DML statement and return the number of affected rows."""
        with closing(self.connect(spark)) as connection:
            return connection.createStatement().executeLargeUpdate(statement)

    def _read(
        self, spark: SparkSession, relation: str, predicates: list[str] | None
    ) -> DataFrame:
        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._options()
        )
        return _convert_time_zone(
            df.toDF(*[column.lower() for column in df.columns]), "UTC", _jvm_zone(spark)
        )

    def _pieces_without_key(
        self, spark: SparkSession, table: Table, rows_per_piece: int
    ) -> list[str]:
        """Return range predicates on the first column, using the second to split values too large for one partition."""
        first_col, second_col, *_ = table.columns
        row_count = self.count(spark, table.name)
        target_rows = row_count // connection_count(spark, row_count, rows_per_piece)
        if target_rows == row_count:
            return ["1 = 1"]
        skew_sql = f"SELECT {first_col} FROM {table.name} GROUP BY {first_col} HAVING {self.dialect.count} > {target_rows}"
        hot_keys = [value for (value,) in self.read_query(spark, skew_sql).collect()]
        hot_filters = [
            (
                f"{first_col} IS NULL"
                if v is None
                else f"{first_col} IS NOT NULL AND {first_col} = {v}"
            )
            for v in hot_keys
        ]
        remainder_filter = " AND ".join(
            ["1 = 1", *[f"NOT ({condition})" for condition in hot_filters]]
        )
        return [
            f"({clause}) AND ({predicate})"
            for clause, column in {
                remainder_filter: first_col,
                **dict.fromkeys(hot_filters, second_col),
            }.items()
            for predicate in self.pieces(
                spark,
                f"(SELECT * FROM {table.name} WHERE {clause}) chosen",
                column,
                target_rows,
            )
        ]

    def _integers(self, spark: SparkSession, sql: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with null as 0."""
        with closing(self.connect(spark)) as connection:
            result = connection.createStatement().executeQuery(sql)
            result.next()
            return [
                result.getLong(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _column_type(self, table: Table, column: str) -> str:
        if max_length := table.max_length(column):
            return self.dialect.limited_text.format(
                code_points=max_length, utf16_units=2 * max_length
            )
        type_overrides = {
            "string": self.dialect.text,
            "timestamp_ntz": self.dialect.timestamp,
        }
        return type_overrides.get(table.columns[column], table.columns[column].upper())

    def _login(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def _options(self) -> dict[str, str]:
        # Disable predicate pushdown, since the database would compare strings by its collation instead of exactly.
        read_options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
        }
        return {"driver": self.dialect.jdbc_class, **read_options, **self._login()}

    def connect(self, spark: SparkSession, attributes: str = "") -> JavaObject:
        """Open a JDBC connection on the Spark driver, for statements that do not transfer table data."""
        java = spark._jvm.java
        credentials = java.util.Properties()
        for name, value in self._login().items():
            credentials.setProperty(name, value)
        # The context class loader also finds JDBC drivers added with --jars.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.dialect.jdbc_class)
        )
        return driver_class.newInstance().connect(self.url + attributes, credentials)


class StagedTables:
    """A reader that stages each database table in shared storage once, giving a job repeatable reads."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self.spark, self.database = spark, database
        self._fetched: dict[tuple, DataFrame] = {}
        self._lock = threading.Lock()

    def __call__(self, table: Table, *conditions: str) -> DataFrame:
        """Return the rows matching all SQL ``conditions``, which are evaluated in the database."""
        with self._lock:
            if (table, conditions) not in self._fetched:
                df = self.database.read_table(self.spark, table, *conditions)
                self._fetched[table, conditions] = stage(df, table.name).rows
            return self._fetched[table, conditions]


def connection_count(
    spark: SparkSession, row_count: int, rows_per_piece: int = ROWS_PER_PARTITION
) -> int:
    """Return the number of parallel connections to use for transferring ``row_count`` rows."""
    return max(
        1,
        min(
            MAX_CONNECTIONS,
            spark.sparkContext.defaultParallelism,
            row_count // rows_per_piece,
        ),
    )


def _jvm_zone(spark: SparkSession) -> str:
    return spark._jvm.java.util.TimeZone.getDefault().getID()


def _convert_time_zone(df: DataFrame, source_zone: str, target_zone: str) -> DataFrame:
    """Shift ``timestamp_ntz`` columns to preserve wall-clock times: JDBC assumes the JVM's zone, Spark assumes UTC."""
    ntz_cols = [name for name, sql_type in df.dtypes if sql_type == "timestamp_ntz"]
    return df.withColumns(
        {
            name: F.convert_timezone(F.lit(source_zone), F.lit(target_zone), name)
            for name in ntz_cols
        }
    )


def _partition_bounds(
    histogram: list[tuple[int, int, int]], num_partitions: int
) -> list[int]:
    """Estimate bounds for equal-sized partitions from a histogram of (min, max, row count) buckets."""
    total_rows = sum(row_count for _, _, row_count in histogram)
    target_ranks = [
        total_rows * index // num_partitions for index in range(1, num_partitions)
    ]
    bounds, rows_before = set(), 0
    for min_key, max_key, row_count in histogram:
        offsets = [
            rank - rows_before
            for rank in target_ranks
            if rows_before <= rank < rows_before + row_count
        ]
        bounds.update(
            min_key + (max_key - min_key) * offset // row_count for offset in offsets
        )
        rows_before += row_count
    return sorted(bounds)


@contextmanager
def sandbox(
    spark: SparkSession, env: Mapping[str, str] = os.environ
) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for testing database jobs, and drop it on exit.

    It runs inside the driver JVM and opens no port, so only a local session can use it.
    ``SANDBOX_USER`` and ``SANDBOX_PWD`` are used as credentials if set.
    """
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an in-process database; name a real one with MYSQL_* or MSSQL_*"
        )
    for name, value in _SANDBOX_PROPERTIES.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    database = Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex}",
        env.get("SANDBOX_USER"),
        env.get("SANDBOX_PWD"),
    )
    database.connect(spark, ";create=true").close()
    try:
        yield database
    finally:
        try:
            database.connect(spark, ";drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != "08006":
                raise
