"""Load jobs: validate, append accepted rows, log audit counts; one table or a whole schema.

A table load computes its validation plan once (written to the shared folder and
removed once the load is logged), appends the accepted rows in one write and the audit
rows in another. The audit rows come from one aggregate over the outcomes:
one count per outcome, never a count per rule over the source.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.contract import ForeignKey, TableContract
from loadgate.operators.audit import AUDIT_SCHEMA, audit_rows, rejection_funnel
from loadgate.operators.keys import key_set
from loadgate.plans.schema import Schema
from loadgate.plans.validate import retest_foreign_keys
from loadgate.session import discard, stored, work_folder
from loadgate.sources.jdbc import MigrationDatabase
from loadgate.sources.tables import ParquetTargets


REFUSED = "_REFUSED"  # ends the name of the table that holds the rows a load refused


@dataclass
class LoadResult:
    """What one table load produced: its audit rows and, if they are kept, its tagged rows."""

    table: str
    audit: DataFrame
    tagged: DataFrame | None


def load_table(schema: Schema, table: str, targets: ParquetTargets, run_no: int,
               parent_keys: Callable[[ForeignKey], DataFrame] | None = None,
               carry: Sequence[str] = (), distinct_keys: bool | None = None, resume: bool = False,
               keep_rows: bool = False, keep_refused: bool = False, new_keys_only: bool = False) -> LoadResult:
    """Validate one table, append its accepted rows to the target and log the audit rows.

    On a failed append the audit rows end in 'failed' (the rows sent; some may
    have landed, as JDBC commits per partition) and the error is raised. With
    ``resume``, rows that the same run has already appended are only logged.

    The tagged rows are staged once and removed when the load is logged, unless
    ``keep_rows`` asks for them. ``keep_refused`` stores refused rows beside the
    target, where ``reload_refused`` finds them. ``new_keys_only`` refuses rows whose
    key an earlier run stored.
    """
    contract = schema.contract(table)
    stored_keys = _keys_of_other_runs(schema, table, targets, run_no) if new_keys_only else None
    tagged = schema.validated(table, carry=carry, parent_keys=parent_keys, distinct_keys=distinct_keys,
                              stored_keys=stored_keys, settle=True)
    return _store(schema, contract, tagged, targets, run_no, resume, keep_rows, keep_refused, new_keys_only)


def reload_refused(schema: Schema, table: str, targets: ParquetTargets, run_no: int, refused_by: int) -> LoadResult:
    """Test the rows that run ``refused_by`` refused for a missing parent again, and load those that now pass.

    Parents are the rows now in the targets. Neither the export nor loaded rows are
    read. Rows still without a parent are stored as refused by ``run_no``, for the
    next attempt.
    """
    contract = schema.contract(table)
    refused = targets.read_run(contract.table + REFUSED, refused_by)
    if refused is None:
        refused = schema.spark.createDataFrame([], contract.schema).withColumn("outcome", F.lit(None).cast("string"))
    tagged = retest_foreign_keys(refused.where(F.col("outcome").startswith("fk:")), contract,
                                 target_keys(schema, targets), schema.nulls, distinct_keys=True)
    return _store(schema, contract, tagged, targets, run_no, resume=True, keep_refused=True)


def outcomes_after_reload(targets: ParquetTargets, table: str, first: int, second: int) -> DataFrame:
    """``(outcome, n_before, n_after)``: rows per outcome after run ``first`` and after ``second`` reloaded its refused rows."""
    def counted(run_no: int, sign: int, only: str = "") -> list[DataFrame]:
        n = (F.count(F.lit(1)) * sign).alias("n")
        loaded, refused = (targets.read_run(name, run_no) for name in (table, table + REFUSED))
        parts = [] if loaded is None or only else [loaded.groupBy(F.lit("accepted").alias("outcome")).agg(n)]
        return parts + ([] if refused is None else [refused.where(F.col("outcome").startswith(only)).groupBy("outcome").agg(n)])

    before = [part.select("outcome", "n", F.lit(True).alias("first")) for part in counted(first, 1)]
    moved = [part.select("outcome", "n", F.lit(False).alias("first")) for part in counted(first, -1, "fk:") + counted(second, 1)]
    n_before = F.coalesce(F.sum(F.when(F.col("first"), F.col("n"))), F.lit(0))
    changes = reduce(lambda a, b: a.unionByName(b), before + moved)
    return changes.groupBy("outcome").agg(n_before.cast("bigint").alias("n_before"), F.sum("n").cast("bigint").alias("n_after"))


def _keys_of_other_runs(schema: Schema, table: str, targets: ParquetTargets, run_no: int) -> DataFrame:
    """Keys in the target that other runs stored, once each.

    Only the key columns are read. In the join with a small delivery Spark filters
    a large target by a Bloom filter of the delivery's keys before it shuffles.
    """
    contract = schema.contract(table)
    rows = targets.read_others(contract.table, run_no) if contract.primary_key else None
    if rows is None:
        return schema.empty_keys(contract.table, contract.primary_key)
    return key_set(rows, list(contract.primary_key))


def _store(schema: Schema, contract: TableContract, tagged: DataFrame, targets: ParquetTargets, run_no: int, resume: bool,
           keep_rows: bool = False, keep_refused: bool = False, stored_keys: bool = False) -> LoadResult:
    """Append the accepted rows, store the refused ones if asked to, and log the counts."""
    staged = work_folder(schema.spark, f"tagged-{contract.table.lower()}")
    tagged = stage_by_acceptance(tagged, staged)
    counts = {r["outcome"]: int(r["n_rows"]) for r in rejection_funnel(tagged).collect()}
    accepted = tagged.filter(F.col("_accepted")).select(*contract.names)
    refused = contract.table + REFUSED
    try:
        if not (resume and targets.has_run(contract.table, run_no)):
            targets.append(accepted, contract.table, run_no)
        if keep_refused and not (resume and targets.has_run(refused, run_no)):
            targets.append(tagged.filter(~F.col("_accepted")).select(*contract.names, "outcome"), refused, run_no)
    except Exception:
        failed = audit_rows(schema.spark, contract, counts, run_no, "failed", dt.datetime.now(), stored_keys)
        targets.append(failed, ParquetTargets.LOG)
        raise
    audit = audit_rows(schema.spark, contract, counts, run_no, "loaded", dt.datetime.now(), stored_keys)
    targets.append(audit, ParquetTargets.LOG)
    if keep_rows:
        return LoadResult(contract.table, audit, tagged.drop("_accepted"))
    discard(schema.spark, staged)
    return LoadResult(contract.table, audit, None)


def stage_by_acceptance(tagged: DataFrame, folder: str) -> DataFrame:
    """Write tagged rows once, accepted and refused ones apart, and read them back with ``_accepted``.

    The written table cuts the validation lineage like a checkpoint, but stays
    columnar: the funnel reads the outcomes alone and the append only accepted rows.
    """
    tagged.withColumn("_accepted", F.col("outcome") == "accepted").write.partitionBy("_accepted").parquet(folder)
    return tagged.sparkSession.read.schema(f"{_ddl(tagged)}, _accepted boolean").parquet(folder)


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def target_keys(schema: Schema, targets: ParquetTargets) -> Callable[[ForeignKey], DataFrame]:
    """Parent keys read back from the targets: the rows really loaded so far."""
    cache: dict = {}
    lock = threading.Lock()

    def keys(fk: ForeignKey) -> DataFrame:
        k = (fk.parent.upper(), tuple(c.upper() for c in fk.parent_columns))
        with lock:
            return _cached(k, fk)

    def _cached(k, fk: ForeignKey) -> DataFrame:
        if k not in cache:
            rows = targets.read(fk.parent)
            if rows is None:
                cache[k] = schema.empty_keys(fk.parent, fk.parent_columns)
            else:
                names = {c.upper(): c for c in rows.columns}
                cols = [names[c.upper()] for c in fk.parent_columns]
                cache[k] = stored(key_set(rows, cols), "parent-keys")
        return cache[k]

    return keys


@dataclass
class SchemaLoad:
    """The audit rows of every table loaded and each table's tagged rows."""

    audit: DataFrame
    results: dict[str, LoadResult]


def _union(frames: list[DataFrame], schema: Schema) -> DataFrame:
    if not frames:
        return schema.spark.createDataFrame([], AUDIT_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_related_tables(schema: Schema, targets: ParquetTargets, run_no: int,
                        last_group: int | None = None, skip: Sequence[str] = (),
                        carry: dict[str, Sequence[str]] | None = None,
                        parallel: int = 4, resume: bool = False, keep_rows: bool = False,
                        new_keys_only: bool = False) -> SchemaLoad:
    """Load every enabled spec, parents before children, by ascending load group.

    Foreign keys are checked against the parent rows really loaded (read back
    from the targets), so a rejected parent row takes its descendants along.
    Tables of one group run as concurrent Spark jobs. ``last_group`` stops after
    that group; tables in ``skip`` are not loaded again; ``resume``, ``keep_rows`` and
    ``new_keys_only`` are those of ``load_table``. With ``new_keys_only`` a further
    delivery can be loaded into targets that hold earlier ones.
    """
    skipped = {s.upper() for s in skip}
    results: dict[str, LoadResult] = {}
    parents = target_keys(schema, targets)
    for group in schema.groups():
        if last_group is not None and group[0].load_group > last_group:
            break
        todo = [s for s in group if s.target_table.upper() not in skipped]
        if not todo:
            continue

        def run(spec):
            return load_table(schema, spec.target_table, targets, run_no, parents,
                              (carry or {}).get(spec.target_table, ()), distinct_keys=True, resume=resume,
                              keep_rows=keep_rows, new_keys_only=new_keys_only)

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(todo)))) as pool:
            for res in pool.map(run, todo):
                results[res.table] = res
    audit = _union([r.audit for r in results.values()], schema)
    return SchemaLoad(audit, results)


def logged_tables(targets: ParquetTargets, run_no: int) -> list[str]:
    """Tables that already have a final audit row ('loaded' or 'failed') for the run."""
    log = targets.read(ParquetTargets.LOG)
    if log is None:
        return []
    rows = (
        log.filter((F.col("run_no") == F.lit(run_no)) & F.col("stage").isin("loaded", "failed"))
        .select("table_name").distinct().collect()
    )
    return [r["table_name"] for r in rows]


def resume_related_tables(schema: Schema, targets: ParquetTargets, run_no: int) -> DataFrame:
    """Finish a schema load that stopped part-way, loading only tables not yet logged.

    A table whose rows were appended but not logged is logged, not appended again.
    Parents come from the rows already in the targets. Returns the whole
    migration log of the run after the restart.
    """
    done = logged_tables(targets, run_no)
    load_related_tables(schema, targets, run_no, skip=done, resume=True)
    log = targets.read(ParquetTargets.LOG, AUDIT_SCHEMA)
    return log.filter(F.col("run_no") == F.lit(run_no))


def migrate(schema: Schema, database: MigrationDatabase, run_id: str) -> DataFrame:
    """Run a migration inside a database: register the run, load every enabled table and log its counts there.

    A migration that stopped is finished by calling this again with the same
    ``run_id``: tables that are logged are skipped, and rows that are stored are not
    stored again. Returns the run's log, read back from the database, with its id.
    """
    database.create([schema.contract(s.target_table) for s in schema.specs])
    run_no = database.register_run(run_id)
    load_related_tables(schema, database, run_no, skip=logged_tables(database, run_no), resume=True)
    log = database.read(database.LOG).where(F.col("run_no") == run_no)
    return log.select(F.lit(run_id).alias("run_id"), "run_no", "table_name", "stage", "rule", "parent_table", "n_rows")
