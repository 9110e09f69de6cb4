"""Taking back a faulty run: its rows leave the targets, and so do the later rows that depend on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.contract import ForeignKey, TableContract
from loadgate.operators.keys import attach_fk_marker, key_set
from loadgate.plans.schema import Schema
from loadgate.session import stored
from loadgate.sources.tables import ParquetTargets

COUNTS = "run_no bigint, table_name string, n_removed bigint"


def withdraw_run(schema: Schema, targets: ParquetTargets, run_no: int) -> DataFrame:
    """Remove what run ``run_no`` stored, and every row of other runs that thereby loses a parent.

    Tables are visited parents first, so one pass finds rows that depend on the run
    over several tables. A parent value is lost when no row left in the parent's target
    holds it. Only lost values are compared with the children, and only appends that
    lose rows are written anew; all targets change at once, when everything is written.
    A withdrawal that stops earlier changes nothing and can be repeated.

    Returns ``(run_no, table_name, n_loaded, n_removed)`` for every run and table in the
    migration log: the rows loaded then and the rows removed now. The log keeps the
    run, so a corrected delivery needs a new run number.
    """
    marked: dict[str, DataFrame] = {}  # tables that lose rows
    changes: list[tuple[str, str, str | None]] = []
    removed: list[tuple[int | None, str, int]] = []
    for spec in (spec for group in schema.groups() for spec in group):
        contract = schema.contract(spec.target_table)
        rows = targets.read_appends(contract.table)
        if rows is None:
            continue
        rows = _mark(rows, contract, run_no, marked)
        lost = rows.where("_leaves").groupBy(ParquetTargets.APPEND).count().collect()  # one row per append
        for append, n in lost:
            run = targets.run_of(append)
            removed.append((run, contract.table, n))
            left = None
            if run != run_no:
                left = rows.where((F.col(ParquetTargets.APPEND) == append) & ~F.col("_leaves")).select(*contract.names)
            changes.append((contract.table, append, None if left is None else targets.write_aside(left, contract.table, run)))
        if lost:
            marked[contract.table.upper()] = rows
    if changes:
        targets.replace(changes)
    return _report(schema, targets, removed)


def _mark(rows: DataFrame, contract: TableContract, run_no: int, marked: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_leaves``: stored by the run, or left without a parent."""
    leaves = F.col(ParquetTargets.APPEND).startswith(f"run-{run_no}-")
    for i, key in enumerate(contract.foreign_keys):
        if key.parent.upper() in marked:
            columns = [contract.column(c).name for c in key.columns]
            rows = attach_fk_marker(rows, _lost_values(marked[key.parent.upper()], key), columns, f"_lost{i}", True)
            leaves = leaves | F.col(f"_lost{i}").isNotNull()
    return rows.select(*contract.names, ParquetTargets.APPEND, leaves.alias("_leaves"))


def _lost_values(parent: DataFrame, key: ForeignKey) -> DataFrame:
    """Values of the parent's columns that only rows which leave hold."""
    columns = _named(parent, key.parent_columns)
    going = stored(key_set(parent.where("_leaves"), columns), "leaving-keys")
    staying = parent.where("not _leaves").select(*columns).join(going, columns, "left_semi").distinct()
    return stored(going.join(staying, columns, "left_anti"), "lost-keys")


def _named(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    names = {name.upper(): name for name in rows.columns}
    return [names[c.upper()] for c in columns]


def _report(schema: Schema, targets: ParquetTargets, removed: list[tuple[int | None, str, int]]) -> DataFrame:
    counts = schema.spark.createDataFrame(removed, COUNTS).groupBy("run_no", "table_name").agg(F.sum("n_removed").alias("n_removed"))
    log = targets.read(targets.LOG).where("stage = 'loaded'").groupBy("run_no", "table_name").agg(F.sum("n_rows").alias("n_loaded"))
    return log.join(counts, ["run_no", "table_name"], "full").select(
        "run_no", "table_name", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_loaded", "n_removed")))
