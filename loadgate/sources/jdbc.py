"""Relational tables over JDBC: partitioned reads, pushed-down queries and appends.

One generic path serves any JDBC database; the caller supplies the URL and the
connection properties (driver, user, password). Reads are split on a numeric
column so each partition is its own query; appends write each Spark partition
in its own transaction with batched inserts.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadgate.contract import TableContract
from loadgate.operators.audit import AUDIT_SCHEMA


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """(min, max) of a column, computed inside the database (one row comes back)."""
    q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = jdbc_query_scan(spark, url, q, properties).first()
    return row[0], row[1]


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict,
                    partition_column: str | None = None, num_partitions: int = 8,
                    lower: int | None = None, upper: int | None = None,
                    fetch_size: int = 10000) -> DataFrame:
    """Read a whole table, split into ``num_partitions`` range queries on a numeric column.

    Bounds default to the column's minimum and maximum; rows outside them and
    rows with a NULL in the column are still read (by the first and last
    partitions). Without a partition column the table is read by one query.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lo, hi = jdbc_bounds(spark, url, table, partition_column, properties)
        lower = int(lo) if lower is None and lo is not None else (lower or 0)
        upper = int(hi) if upper is None and hi is not None else (upper or 0)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=max(upper, lower + 1),
        numPartitions=num_partitions, properties=props,
    )


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """Run ``query`` inside the database and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000,
                num_partitions: int | None = None) -> None:
    """Append rows to an existing table. A repeated append stores the rows again.

    ``num_partitions`` caps concurrent connections (by coalescing, not shuffling).
    """
    props = dict(properties, batchsize=str(batch_size))
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)


class JdbcTargets:
    """Target tables in a relational database, with the interface of ``ParquetTargets``.

    Appends use ``jdbc_append`` (one transaction per Spark partition); reads
    return the stored rows, split on ``partition_columns[table]`` when given, so
    parents' keys are read back in parallel. Column pruning pushes the selected
    columns into the database query.
    """

    LOG = "MIGRATION_LOG"

    def __init__(self, spark: SparkSession, url: str, properties: dict,
                 partition_columns: dict[str, str] | None = None, num_partitions: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.partition_columns = {k.upper(): v for k, v in (partition_columns or {}).items()}
        self.num_partitions = num_partitions
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def exists(self, table: str) -> bool:
        try:
            jdbc_query_scan(self.spark, self.url, f"SELECT * FROM {table.upper()} WHERE 1 = 0", self.properties).schema
            return True
        except Exception as err:
            text = str(err).lower()
            if "does not exist" in text or "not found" in text or "42x05" in text or "no such table" in text:
                return False
            raise

    def append(self, df: DataFrame, table: str, run_no: int | None = None) -> None:
        """Append rows; appends to one table from this process run one at a time, so two
        loads of a group never both create a missing table (the migration log)."""
        with self._guard:
            lock = self._locks.setdefault(table.upper(), threading.Lock())
        with lock:
            jdbc_append(df, self.url, table.upper(), self.properties)

    def has_run(self, table: str, run_no: int) -> bool:
        """Always false: stored rows do not name their run. Before resuming a load that stopped
        between a table's rows and its log entry, delete that table's rows of the run."""
        return False

    def read(self, table: str, schema=None) -> DataFrame | None:
        if self.exists(table):
            col = self.partition_columns.get(table.upper())
            return jdbc_table_scan(self.spark, self.url, table.upper(), self.properties, col, self.num_partitions)
        if schema is not None:
            return self.spark.createDataFrame([], schema)
        return None


class MigrationDatabase(JdbcTargets):
    """A database that holds typed target tables, the migration log and the run registry.

    Every append stores its rows once, however often a stopped load is repeated.
    Spark first fills a staging table, over many connections. One transaction in the
    database then copies it to the target and notes the run, so either both are
    there or neither.
    """

    REGISTRY = "RUN_REGISTRY"
    APPENDS = "APPENDED_RUNS"

    def __init__(self, spark: SparkSession, url: str, properties: dict,
                 partition_columns: dict[str, str] | None = None, num_partitions: int = 8):
        super().__init__(spark, url, properties, partition_columns, num_partitions)
        self._columns: dict[str, list[tuple[str, str]]] = {}

    def create(self, contracts: list[TableContract]) -> None:
        """Create the target tables with the types of their contracts, and the log, the registry and the list of appends.

        Tables that exist are left as they are.
        """
        tables = {c.table.upper(): [(col.name, _sql_type(col.spark_type, col.length)) for col in c.columns] for c in contracts}
        tables[self.LOG] = [(f.name, _sql_type(f.dataType, 200)) for f in AUDIT_SCHEMA]
        tables[self.REGISTRY] = [("run_id", "VARCHAR(200)"), ("run_no", "BIGINT"), ("started_at", "TIMESTAMP")]
        tables[self.APPENDS] = [("table_name", "VARCHAR(128)"), ("run_no", "BIGINT")]
        for table, columns in tables.items():
            self._columns[table] = columns
            if not self.exists(table):
                key = " NOT NULL PRIMARY KEY" if table == self.REGISTRY else ""
                declared = ", ".join(f"{_quoted(name)} {kind}{key if name == 'run_id' else ''}" for name, kind in columns)
                with self.transaction() as execute:
                    execute(f"CREATE TABLE {table} ({declared})")

    def register_run(self, run_id: str) -> int:
        """The number of run ``run_id``; a new run gets the highest number plus one.

        Registry rows are read and written in one serialisable transaction, so two
        schedulers never draw the same number.
        """
        with self.transaction(alone=True) as execute:
            known = execute(f'SELECT MIN("run_no") FROM {self.REGISTRY} WHERE "run_id" = ?', run_id)
            if known is None:
                known = execute(f'SELECT COALESCE(MAX("run_no"), 0) + 1 FROM {self.REGISTRY}')
                execute(f"INSERT INTO {self.REGISTRY} VALUES (?, ?, CURRENT_TIMESTAMP)", run_id, known)
            return known

    def append(self, df: DataFrame, table: str, run_no: int | None = None) -> None:
        """Append rows to a table that ``create`` made; with ``run_no``, that run's rows are stored only once."""
        table = table.upper()
        staging = f"{table}_STAGING"
        with self._guard:
            lock = self._locks.setdefault(table, threading.Lock())
        with lock:
            df.write.jdbc(self.url, staging, mode="overwrite", properties=dict(self.properties, batchsize="10000"))
            names = ", ".join(_quoted(name) for name, _ in self._columns[table])
            values = ", ".join(f"CAST({_quoted(name)} AS {kind})" for name, kind in self._columns[table])
            with self.transaction() as execute:
                if run_no is None or not self._noted(execute, table, run_no):
                    execute(f"INSERT INTO {table} ({names}) SELECT {values} FROM {staging}")
                    if run_no is not None:
                        execute(f"INSERT INTO {self.APPENDS} VALUES (?, ?)", table, run_no)
                execute(f"DROP TABLE {staging}")

    def has_run(self, table: str, run_no: int) -> bool:
        """Did run ``run_no`` append its rows to ``table``?"""
        with self.transaction() as execute:
            return self._noted(execute, table.upper(), run_no)

    def _noted(self, execute, table: str, run_no: int) -> bool:
        return execute(f'SELECT COUNT(*) FROM {self.APPENDS} WHERE "table_name" = ? AND "run_no" = ?', table, run_no) > 0

    @contextmanager
    def transaction(self, alone: bool = False) -> Iterator:
        """A function that runs SQL with parameters and returns a query's first value, all in one transaction.

        ``alone`` keeps other transactions from changing what this one has read.
        """
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        options = jvm.java.util.Properties()
        for name, value in self.properties.items():
            options.setProperty(name, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(self.url, options)
        try:
            connection.setAutoCommit(False)
            if alone:
                connection.setTransactionIsolation(jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE)
            yield lambda sql, *values: _execute(connection, sql, values)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _execute(connection: JavaObject, sql: str, values: tuple) -> object:
    statement = connection.prepareStatement(sql)
    try:
        for place, value in enumerate(values, 1):
            statement.setObject(place, value)
        if not statement.execute():
            return None
        rows = statement.getResultSet()
        return rows.getObject(1) if rows.next() else None
    finally:
        statement.close()


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_type(kind: T.DataType, length: int | None = None) -> str:
    """The standard SQL type of a column; text without a declared width gets 4,000 characters."""
    if isinstance(kind, T.DecimalType):
        return f"DECIMAL({kind.precision}, {kind.scale})"
    names = {T.DateType: "DATE", T.TimestampType: "TIMESTAMP", T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.DoubleType: "DOUBLE PRECISION"}
    return names.get(type(kind)) or f"VARCHAR({length or 4000})"
