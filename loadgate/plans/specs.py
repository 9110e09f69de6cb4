"""Checks and ordering of the job specs, computed in Spark over the specs table.

The specs table holds one JSON document per source. Its keys, key columns and
foreign keys are read with Spark's JSON functions and compared with the
dictionary by joins, so the same code checks a handful of specs or thousands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.contract import SPEC_KEYS
from loadgate.session import materialize

FK_SCHEMA = "array<struct<parent_table:string,child_columns:array<string>,parent_columns:array<string>>>"


def _parsed(load_specs: DataFrame) -> DataFrame:
    pk_text = F.get_json_object("spec_json", "$.primary_key")
    pk = F.when(pk_text.startswith("["), F.from_json(pk_text, "array<string>")).when(
        pk_text.isNotNull(), F.array(pk_text)
    )
    return load_specs.select(
        "source_table", "target_table", "load_group", "enabled",
        F.json_object_keys("spec_json").alias("keys"),
        F.coalesce(pk, F.array().cast("array<string>")).alias("pk"),
        F.coalesce(F.from_json(F.get_json_object("spec_json", "$.waived_checks"), "array<string>"),
                   F.array().cast("array<string>")).alias("waived"),
        F.coalesce(F.from_json(F.get_json_object("spec_json", "$.foreign_keys"), FK_SCHEMA),
                   F.array().cast(FK_SCHEMA)).alias("fks"),
    )


def spec_lint(load_specs: DataFrame, dict_columns: DataFrame, dict_constraints: DataFrame,
              owner: str) -> DataFrame:
    """One row per (source_table, problem) found in the specs; clean specs give none.

    Problems: ``unknown_key:K``, ``fk_length_mismatch:PARENT``,
    ``parent_not_earlier:PARENT``, ``unknown_column:TABLE.COL`` and ``unknown_check:NAME``.
    """
    specs = _parsed(load_specs)
    allowed = F.array(*[F.lit(k) for k in SPEC_KEYS])

    unknown_keys = specs.select(
        "source_table", F.explode(F.array_except("keys", allowed)).alias("k")
    ).select("source_table", F.concat(F.lit("unknown_key:"), "k").alias("problem"))

    fks = specs.select("source_table", "target_table", "load_group",
                       F.posexplode("fks").alias("pos", "fk"))
    mismatch = fks.filter(F.size("fk.child_columns") != F.size("fk.parent_columns")).select(
        "source_table", F.concat(F.lit("fk_length_mismatch:"), F.col("fk.parent_table")).alias("problem")
    )

    loaders = specs.filter(F.col("enabled")).select(
        F.upper("target_table").alias("p_table"), F.col("load_group").alias("p_group")
    )
    earlier = fks.join(
        loaders,
        (F.upper(F.col("fk.parent_table")) == F.col("p_table")) & (F.col("p_group") < F.col("load_group")),
        "left_semi",
    )
    not_earlier = fks.join(earlier.select("source_table", "pos"), ["source_table", "pos"], "left_anti").select(
        "source_table", F.concat(F.lit("parent_not_earlier:"), F.col("fk.parent_table")).alias("problem")
    )

    used = (
        specs.select("source_table", F.col("target_table").alias("tbl"), F.explode("pk").alias("col"))
        .unionByName(fks.select("source_table", F.col("target_table").alias("tbl"),
                                F.explode("fk.child_columns").alias("col")))
        .unionByName(fks.select("source_table", F.col("fk.parent_table").alias("tbl"),
                                F.explode("fk.parent_columns").alias("col")))
    )
    known = dict_columns.filter(F.col("owner") == owner).select(
        F.upper("table_name").alias("u_tbl"), F.upper("column_name").alias("u_col")
    ).distinct()
    unknown_cols = used.join(
        known, (F.upper("tbl") == F.col("u_tbl")) & (F.upper("col") == F.col("u_col")), "left_anti"
    ).select("source_table", F.concat(F.lit("unknown_column:"), "tbl", F.lit("."), "col").alias("problem"))

    waived = specs.select("source_table", "target_table", F.explode("waived").alias("name"))
    constraints = dict_constraints.filter(F.col("owner") == owner).select(
        F.upper("table_name").alias("u_tbl"), F.upper("constraint_name").alias("u_name")
    ).distinct()
    unknown_checks = waived.join(
        constraints,
        (F.upper("target_table") == F.col("u_tbl")) & (F.upper("name") == F.col("u_name")), "left_anti",
    ).select("source_table", F.concat(F.lit("unknown_check:"), "name").alias("problem"))

    return (
        unknown_keys.unionByName(mismatch).unionByName(not_earlier)
        .unionByName(unknown_cols).unionByName(unknown_checks).distinct()
    )


def load_order(load_specs: DataFrame) -> DataFrame:
    """Level of each enabled target: 0 without loaded parents, else one more than its
    deepest parent; NULL on a cycle (or below one).

    Longest paths by repeated relaxation over the edge list: after as many rounds
    as there are tables, a level still growing can only come from a cycle.
    """
    specs = _parsed(load_specs).filter(F.col("enabled"))
    nodes = specs.select(F.col("target_table").alias("t")).distinct()
    nodes = materialize(nodes)
    n = nodes.count()
    edges = (
        specs.select(F.col("target_table").alias("child"), F.explode("fks.parent_table").alias("parent"))
        .join(nodes, F.upper(F.col("parent")) == F.upper(F.col("t")), "left_semi")
        .distinct()
    )
    edges = materialize(edges)
    level = nodes.select("t", F.lit(0).alias("level"))
    for i in range(n + 1):
        step = (
            edges.join(level, F.upper(F.col("parent")) == F.upper(F.col("t")))
            .groupBy("child").agg((F.max("level") + 1).alias("up"))
        )
        level = (
            level.join(step, F.col("t") == F.col("child"), "left")
            .select("t", F.greatest(F.lit(0), F.coalesce("up", F.lit(0))).alias("level"))
        )
        if i % 8 == 7:
            level = materialize(level)
    return level.select(
        F.col("t").alias("target_table"),
        F.when(F.col("level") < F.lit(n), F.col("level")).cast("int").alias("level"),
    )
