"""The target's data dictionary: column limits, widths, defaults, CHECK rules and specs.

The dictionary is read as DataFrames shaped like Oracle's ``ALL_TAB_COLUMNS`` and
``ALL_CONSTRAINTS`` views (from JDBC, Parquet or anything else), so the same code
serves a live database and tests. Every reader filters by owner, because a
backup schema may hold a table of the same name.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.contract import (
    DATE,
    DEFAULT_NUMBER_DIGITS,
    NUMBER,
    OTHER,
    TEXT,
    Check,
    ColumnSpec,
    LoadSpec,
    TableContract,
)
from loadgate.functions.text import sql_literal_column, sql_literal_text

# Dictionary type names and the kind of value each holds.
TEXT_TYPES = ("VARCHAR2", "NVARCHAR2", "VARCHAR", "CHAR", "NCHAR")
NUMBER_TYPES = ("NUMBER", "INTEGER", "FLOAT")
DATE_TYPES = ("DATE", "TIMESTAMP")
SIZED_TYPES = ("VARCHAR2", "NUMBER")


def _kind(data_type: str) -> str:
    t = (data_type or "").upper()
    if t in TEXT_TYPES:
        return TEXT
    if t in NUMBER_TYPES:
        return NUMBER
    if t.startswith(DATE_TYPES):
        return DATE
    return OTHER


def _owned(dict_df: DataFrame, owner: str) -> DataFrame:
    return dict_df.filter(F.col("owner") == F.lit(owner))


def column_limits(dict_columns: DataFrame, owner: str) -> DataFrame:
    """Size limit of each text and number column: width for text, precision (or 22) for numbers."""
    d = _owned(dict_columns, owner).filter(F.col("data_type").isin(*SIZED_TYPES))
    limit = F.when(F.col("data_type") == "VARCHAR2", F.col("data_length")).otherwise(
        F.coalesce(F.col("data_precision").cast("bigint"), F.lit(DEFAULT_NUMBER_DIGITS).cast("bigint"))
    )
    return d.select(
        "table_name", "column_name", "data_type", limit.cast("bigint").alias("max_length")
    ).dropDuplicates(["table_name", "column_name"])


def text_widths(dict_columns: DataFrame, owner: str) -> DataFrame:
    """Declared width, in characters, of each text column."""
    d = _owned(dict_columns, owner).filter(F.col("data_type") == "VARCHAR2")
    return d.select(
        "table_name", "column_name", F.col("data_length").cast("bigint").alias("data_length")
    ).dropDuplicates(["table_name", "column_name"])


def column_defaults(dict_columns: DataFrame, owner: str) -> DataFrame:
    """Default value text of each text and number column that declares one."""
    d = _owned(dict_columns, owner).filter(
        F.col("data_type").isin(*SIZED_TYPES) & F.col("data_default").isNotNull()
    )
    return d.select(
        "table_name", "column_name", "data_type",
        sql_literal_column(F.col("data_default")).alias("default_value"),
    ).dropDuplicates(["table_name", "column_name"])


def check_rules(dict_constraints: DataFrame, owner: str) -> DataFrame:
    """Enabled CHECK rules, with their condition text unchanged."""
    d = _owned(dict_constraints, owner).filter(
        (F.col("constraint_type") == "C") & (F.col("status") == "ENABLED")
    )
    return d.select("table_name", "constraint_name", "search_condition").dropDuplicates(
        ["table_name", "constraint_name"]
    )


class Catalog:
    """The dictionary of one target owner.

    The owner's column and CHECK rows are collected to the driver once, on first
    use: they are configuration (a few rows per target column), never source
    data, and every contract is then built without further Spark jobs.
    """

    def __init__(self, dict_columns: DataFrame, dict_constraints: DataFrame, owner: str):
        self.dict_columns = dict_columns
        self.dict_constraints = dict_constraints
        self.owner = owner
        self._columns: dict[str, list] | None = None
        self._checks: dict[str, list] | None = None
        self._lock = threading.Lock()

    @staticmethod
    def from_jdbc(spark, url: str, properties: dict, owner: str,
                  columns_view: str = "ALL_TAB_COLUMNS", constraints_view: str = "ALL_CONSTRAINTS") -> "Catalog":
        """The dictionary read from a database's catalog views, the owner filter running in the database."""
        from loadgate.sources.jdbc import jdbc_query_scan

        quoted = owner.replace("'", "''")
        cols = jdbc_query_scan(spark, url, (
            'SELECT OWNER AS "owner", TABLE_NAME AS "table_name", COLUMN_NAME AS "column_name", '
            'COLUMN_ID AS "column_id", DATA_TYPE AS "data_type", DATA_LENGTH AS "data_length", '
            'DATA_PRECISION AS "data_precision", DATA_SCALE AS "data_scale", NULLABLE AS "nullable", '
            f'DATA_DEFAULT AS "data_default" FROM {columns_view} WHERE OWNER = \'{quoted}\''
        ), properties)
        rules = jdbc_query_scan(spark, url, (
            'SELECT OWNER AS "owner", TABLE_NAME AS "table_name", CONSTRAINT_NAME AS "constraint_name", '
            'CONSTRAINT_TYPE AS "constraint_type", SEARCH_CONDITION AS "search_condition", STATUS AS "status" '
            f'FROM {constraints_view} WHERE OWNER = \'{quoted}\''
        ), properties)
        return Catalog(cols, rules, owner)

    def _load(self) -> None:
        with self._lock:
            if self._columns is not None:
                return
            cols: dict[str, list] = {}
            for r in _owned(self.dict_columns, self.owner).dropDuplicates(["table_name", "column_name"]).collect():
                cols.setdefault(r["table_name"].upper(), []).append(r)
            checks: dict[str, list] = {}
            for r in check_rules(self.dict_constraints, self.owner).collect():
                checks.setdefault(r["table_name"].upper(), []).append(r)
            self._columns, self._checks = cols, checks

    def columns(self, table: str) -> tuple[ColumnSpec, ...]:
        self._load()
        rows = sorted(self._columns.get(table.upper(), []), key=lambda r: r["column_id"])
        return tuple(
            ColumnSpec(
                name=r["column_name"],
                kind=_kind(r["data_type"]),
                position=int(r["column_id"]),
                length=None if r["data_length"] is None else int(r["data_length"]),
                precision=None if r["data_precision"] is None else int(r["data_precision"]),
                scale=None if r["data_scale"] is None else int(r["data_scale"]),
                default_sql=r["data_default"] if _kind(r["data_type"]) in (TEXT, NUMBER) else None,
                nullable=(r["nullable"] or "Y").upper() != "N",
            )
            for r in rows
        )

    def checks(self, table: str) -> tuple[Check, ...]:
        self._load()
        rows = self._checks.get(table.upper(), [])
        return tuple(sorted((Check(r["constraint_name"], r["search_condition"]) for r in rows),
                            key=lambda c: c.name))

    def contract(self, spec: LoadSpec) -> TableContract:
        """The contract of a spec's target: dictionary columns and CHECKs minus waived ones,
        the spec's key and foreign keys."""
        cols = self.columns(spec.target_table)
        if not cols:
            raise ValueError(f"{self.owner}.{spec.target_table} is not in the dictionary")
        names = {c.name.upper(): c.name for c in cols}
        waived = {w.upper() for w in spec.waived_checks}
        checks = tuple(c for c in self.checks(spec.target_table) if c.name.upper() not in waived)
        pk = tuple(names.get(k.upper(), k) for k in spec.primary_key)
        return TableContract(
            table=spec.target_table,
            columns=cols,
            primary_key=pk,
            checks=checks,
            foreign_keys=spec.foreign_keys,
        )


def read_specs(load_specs: DataFrame, enabled_only: bool = True) -> list[LoadSpec]:
    """Job specs in load order (load_group, then source name)."""
    df = load_specs.filter(F.col("enabled")) if enabled_only else load_specs
    rows = df.orderBy("load_group", "source_table").collect()
    return [
        LoadSpec.parse(r["source_table"], r["target_table"], r["load_group"], r["enabled"], r["spec_json"])
        for r in rows
    ]


def default_value_text(col: ColumnSpec) -> str | None:
    return sql_literal_text(col.default_sql)
