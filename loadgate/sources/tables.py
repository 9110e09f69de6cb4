"""Named tables stored as Parquet: source exports, dictionary tables and load targets."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parquet_tables(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """A lookup that reads table ``name`` from ``<folder>/<name>.parquet``."""
    base = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}.parquet")

    return read


def is_written(spark: SparkSession, path: str) -> bool:
    """Does ``path`` (a folder or pattern) hold Parquet rows that a write has committed?"""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return False
        raise


class ParquetTargets:
    """Target tables as Parquet folders under one root; each append adds a folder.

    Every append writes a new, uniquely named folder inside the table's folder,
    so concurrent loads (tables of one load group, several jobs logging to one
    migration log) never share a commit directory, and an append that fails
    leaves no visible rows. A plain append never compares keys with rows already
    stored: loading the same rows twice stores them twice, as an append to a
    database table does.

    Rows are taken back without touching stored files: ``replace`` notes which
    appends no longer count and where their remaining rows lie, in one write.
    """

    LOG = "MIGRATION_LOG"
    APPEND = "_append"
    REPLACED = "REPLACED_APPENDS"
    REPLACED_SCHEMA = "table_name string, append string, kept_in string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table.upper()}"

    def files(self, table: str) -> str:
        return f"{self.path(table)}/*"

    def exists(self, table: str) -> bool:
        return is_written(self.spark, self.files(table))

    def append(self, df: DataFrame, table: str, run_no: int | None = None) -> None:
        """Append rows; with ``run_no`` a restart of that run can tell that they are there."""
        name = "append" if run_no is None else f"run-{run_no}"
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/{name}-{uuid.uuid4().hex}")

    def has_run(self, table: str, run_no: int) -> bool:
        """Did run ``run_no`` append its rows to ``table``?"""
        return is_written(self.spark, f"{self.path(table)}/run-{run_no}-*")

    def read_run(self, table: str, run_no: int) -> DataFrame | None:
        """The rows that run ``run_no`` appended to ``table``, or None."""
        return self._rows(table, f"run-{run_no}-*")

    def read_others(self, table: str, run_no: int) -> DataFrame | None:
        """The rows that other runs than ``run_no`` stored, or None if the table holds no rows at all."""
        rows = self.read(table)
        return None if rows is None else rows.where(~F.col("_metadata.file_path").contains(f"/run-{run_no}-"))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored rows, an empty DataFrame of ``schema`` when nothing is stored, else None."""
        rows = self._rows(table, "*")
        if rows is None and schema is not None:
            return self.spark.createDataFrame([], schema)
        return rows

    def read_appends(self, table: str) -> DataFrame | None:
        """The stored rows with the name of the append that each belongs to in column ``APPEND``, or None."""
        rows = self._rows(table, "*")
        return None if rows is None else rows.select("*", _append_name().alias(self.APPEND))

    @staticmethod
    def run_of(append: str) -> int | None:
        """The run that made an append; None for one made without a run number."""
        kind, number, *_ = append.split("-")
        return int(number) if kind == "run" else None

    def write_aside(self, rows: DataFrame, table: str, run_no: int | None) -> str:
        """Write what is left of an append. The rows are not part of the table until ``replace`` names the folder."""
        name = "append" if run_no is None else f"run-{run_no}"
        folder = f"{self.root}/{self.REPLACED}-ROWS/{table.upper()}/{name}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(folder)
        return folder

    def replace(self, changes: Sequence[tuple[str, str, str | None]]) -> None:
        """Replace appends, given as (table, append, folder of the remaining rows or None), all at once."""
        rows = [(table.upper(), append, kept) for table, append, kept in changes]
        self.append(self.spark.createDataFrame(rows, self.REPLACED_SCHEMA).coalesce(1), self.REPLACED)

    def _rows(self, table: str, appends: str) -> DataFrame | None:
        """The rows of the appends whose name fits the pattern, without those that were taken back."""
        files = f"{self.path(table)}/{appends}"
        if not is_written(self.spark, files):
            return None
        if not self.exists(self.REPLACED):
            return self.spark.read.parquet(files)
        noted = self.spark.read.parquet(self.files(self.REPLACED)).where(F.col("table_name") == table.upper()).collect()
        replaced = {row["append"] for row in noted}
        names = {row["kept_in"].rsplit("/", 1)[1]: row["kept_in"] for row in noted if row["kept_in"]}
        kept = [folder for name, folder in names.items() if name not in replaced and fnmatch(name, appends)]
        rows = self.spark.read.parquet(files, *kept)
        return rows.where(~_append_name().isin(*replaced)) if replaced else rows


def _append_name() -> Column:
    """The folder of an append, from the path of the file that a row lies in."""
    return F.element_at(F.split("_metadata.file_path", "/"), -2)
