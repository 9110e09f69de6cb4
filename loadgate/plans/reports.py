"""Reports over sources and schema loads: orphans, cascades, reconciliation, counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.contract import TableContract
from loadgate.functions.text import is_blank
from loadgate.operators.conform import carried_name
from loadgate.operators.keys import key_set
from loadgate.plans.load import SchemaLoad
from loadgate.plans.schema import Schema
from loadgate.sources.tables import ParquetTargets


def top_orphan_keys(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None,
                    top: int = 20) -> DataFrame:
    """The ``top`` missing parent values that orphan the most child rows (ties by value)."""
    keys = key_set(parent, [parent_column or column], ["_pk"])
    orphans = child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    counts = orphans.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    ranked = counts.orderBy(F.col("n_rows").desc(), F.col(column).asc()).limit(top)
    w = Window.orderBy(F.col("n_rows").desc(), F.col(column).asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), column, "n_rows")


def rows_and_members(df: DataFrame, group: str, member: str) -> DataFrame:
    """Per group value (NULL its own group): rows and distinct non-NULL members.

    The distinct count is planned as an aggregate on (group, member) first, so a
    very large group is spread over many tasks before it is counted.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct(member).cast("bigint").alias("n_members"),
    )


def rejection_cascade(schema: Schema, run: SchemaLoad) -> DataFrame:
    """Per loaded table, foreign-key rejections split into real orphans and cascades.

    A rejection cascades when the failing child value exists in the parent's
    source rows (so the parent row was itself rejected); it is an orphan when the
    value is NULL or never exported, as for a parent that no enabled spec loads.
    """
    parts = []
    spark = schema.spark
    for table, res in run.results.items():
        contract = schema.contract(table)
        fks = list(contract.foreign_keys)
        if not fks:
            parts.append(spark.createDataFrame([(table, 0, 0)],
                                               "table_name string, n_orphan bigint, n_cascaded bigint"))
            continue
        rejected = res.tagged.filter(F.col("outcome").startswith("fk:"))
        flags = []
        for i, fk in enumerate(fks):
            if not schema.loads(fk.parent):  # no export that could hold the value
                continue
            parent_src = schema.source(fk.parent)
            names = {c.upper(): c for c in parent_src.columns}
            pcols = [names[c.upper()] for c in fk.parent_columns]
            keys = key_set(parent_src, pcols, [f"_s{i}_{j}" for j in range(len(pcols))]) \
                .withColumn(f"_s{i}", F.lit(True))
            cond = reduce(lambda a, b: a & b, [
                F.col(contract.column(c).name) == F.col(f"_s{i}_{j}") for j, c in enumerate(fk.columns)
            ])
            rejected = rejected.join(keys, cond, "left").drop(*[f"_s{i}_{j}" for j in range(len(pcols))])
            flags.append((f"fk:{fk.name}", f"_s{i}"))
        present = F.lit(False)
        for label, flag in reversed(flags):
            present = F.when(F.col("outcome") == label, F.coalesce(F.col(flag), F.lit(False))).otherwise(present)
        parts.append(rejected.agg(
            F.lit(table).alias("table_name"),
            F.count_if(~present).cast("bigint").alias("n_orphan"),
            F.count_if(present).cast("bigint").alias("n_cascaded"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def reconcile_audit(targets: ParquetTargets, run_no: int, tables: list[str]) -> DataFrame:
    """Per table: input, rejected, loaded and stored rows, and whether they balance."""
    log = targets.read(ParquetTargets.LOG).filter(F.col("run_no") == F.lit(run_no))
    rejected_stages = ["type", "length", "null_key", "duplicate_key", "check", "fk"]
    per_table = log.groupBy("table_name").agg(
        F.sum(F.when(F.col("stage") == "input", F.col("n_rows"))).cast("bigint").alias("n_input"),
        F.coalesce(F.sum(F.when(F.col("stage").isin(*rejected_stages), F.col("n_rows"))), F.lit(0))
        .cast("bigint").alias("n_rejected"),
        F.coalesce(F.sum(F.when(F.col("stage") == "loaded", F.col("n_rows"))), F.lit(0))
        .cast("bigint").alias("n_loaded"),
    )
    stored = reduce(lambda a, b: a.unionByName(b), [
        targets.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("n_target"))
        for t in tables
    ])
    joined = per_table.join(stored, "table_name", "left").withColumn(
        "n_target", F.coalesce(F.col("n_target"), F.lit(0)).cast("bigint")
    )
    return joined.withColumn(
        "balanced",
        (F.col("n_input") == F.col("n_rejected") + F.col("n_loaded")) & (F.col("n_loaded") == F.col("n_target")),
    ).select("table_name", "n_input", "n_rejected", "n_loaded", "n_target", "balanced")


def accepted_by_group(tagged: DataFrame, group: str) -> DataFrame:
    """Per source value of ``group`` (NULL its own group): source, accepted and rejected rows."""
    acc = F.col("outcome") == "accepted"
    return tagged.groupBy(F.col(group)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_source"),
        F.count_if(acc).cast("bigint").alias("n_accepted"),
        F.count_if(~acc).cast("bigint").alias("n_rejected"),
    )


def silent_changes(tagged: DataFrame, contract: TableContract) -> DataFrame:
    """Per target column of the accepted rows: values filled in and values lost on the way.

    ``tagged`` carries the source columns as exported. A value is filled when the
    export held none (NULL, blank, or no such column) and the target got one; it is
    lost when the export held one and the target got NULL. All columns are counted
    in one pass, and each has a row even when no row was accepted.
    """
    carried = {c.upper(): c for c in tagged.columns}

    def missing(name: str) -> Column:
        value = F.col(name).cast("string")
        return value.isNull() | is_blank(value)

    counts = [F.count(F.lit(1)).alias("n_loaded")]
    for i, column in enumerate(contract.names):
        source = carried.get(carried_name(column).upper())
        absent = missing(source) if source else F.lit(True)
        counts += [F.count_if(absent & ~missing(column)).alias(f"filled_{i}"),
                   F.count_if(~absent & F.col(column).isNull()).alias(f"lost_{i}")]
    rows = [F.struct(F.lit(column).alias("column_name"), F.col("n_loaded"), F.col(f"filled_{i}").alias("n_filled"),
                     F.col(f"lost_{i}").alias("n_lost")) for i, column in enumerate(contract.names)]
    totals = tagged.where("outcome = 'accepted'").agg(*counts)
    return totals.select(F.lit(contract.table).alias("table_name"), F.inline(F.array(*rows)))
