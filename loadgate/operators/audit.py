"""Bookkeeping: outcome funnels, audit rows and the run registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.contract import TableContract
from loadgate.session import materialize

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("parent_table", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("run_no", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
])

REGISTRY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_no", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
])

ACCEPTED = "accepted"


def rejection_funnel(tagged: DataFrame) -> DataFrame:
    """Rows per outcome: how many would load and why the rest are refused."""
    return tagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def audit_stages(contract: TableContract, stored_keys: bool = False) -> list[tuple[str, str, str | None, str | None]]:
    """(stage, rule, parent_table, outcome label) for every stage a load logs, in order.

    ``stored_keys`` adds the stage of loads that refuse keys stored before.
    """
    stages: list[tuple[str, str, str | None, str | None]] = [
        ("input", "input", None, None),
        ("type", "type", None, "type"),
        ("length", "length", None, "length"),
    ]
    if contract.primary_key:
        stages += [("null_key", "null_key", None, "null_key"),
                   ("duplicate_key", "duplicate_key", None, "duplicate_key")]
        if stored_keys:
            stages.append(("existing_key", "existing_key", None, "existing_key"))
    stages += [("check", c.name, None, f"check:{c.name}") for c in contract.ordered_checks()]
    stages += [("fk", fk.name, fk.parent, f"fk:{fk.name}") for fk in contract.foreign_keys]
    return stages


def audit_rows(spark: SparkSession, contract: TableContract, counts: dict[str, int], run_no: int,
               final_stage: str = "loaded", logged_at: dt.datetime | None = None, stored_keys: bool = False) -> DataFrame:
    """The audit rows of one table load, zero counts included.

    ``counts`` maps outcome labels to row counts (a collected funnel: one entry
    per rule, never per source row). 'input' is their sum; the final stage
    ('loaded' or 'failed') counts the accepted rows.
    """
    when = logged_at or dt.datetime.now()
    total = int(sum(counts.values()))
    rows = []
    for stage, rule, parent, label in audit_stages(contract, stored_keys):
        n = total if label is None else int(counts.get(label, 0))
        rows.append((contract.table, stage, rule, parent, n, int(run_no), when))
    rows.append((contract.table, final_stage, final_stage, None, int(counts.get(ACCEPTED, 0)),
                 int(run_no), when))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def audit_from_outcomes(tagged: DataFrame, contract: TableContract, run_no: int) -> DataFrame:
    """Audit rows computed in Spark from tagged rows: the stage list left-joined to the funnel.

    Only the counts are checkpointed, not the rows; logged_at is the time the audit rows are computed.
    """
    spark = tagged.sparkSession
    stages = audit_stages(contract)
    stage_df = spark.createDataFrame(
        [(s, r, p, label or "_input") for s, r, p, label in stages]
        + [("loaded", "loaded", None, ACCEPTED)],
        "stage string, rule string, parent_table string, label string",
    )
    funnel = materialize(rejection_funnel(tagged))
    with_total = funnel.unionByName(
        funnel.agg(F.lit("_input").alias("outcome"), F.sum("n_rows").alias("n_rows"))
    )
    joined = stage_df.join(with_total, stage_df["label"] == with_total["outcome"], "left")
    return joined.select(
        F.lit(contract.table).alias("table_name"),
        "stage", "rule", "parent_table",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(int(run_no)).cast("bigint").alias("run_no"),
        F.current_timestamp().alias("logged_at"),
    )


def latest_run(registry: DataFrame) -> DataFrame:
    """The highest run number in the registry; NULL when it is empty."""
    return registry.agg(F.max("run_no").cast("bigint").alias("latest_run"))


def register_run(spark: SparkSession, registry_path: str, run_id: str) -> DataFrame:
    """Run number of ``run_id``; a new id gets the highest number plus one and is appended.

    The registry is a Parquet folder. Only two scalars reach the driver (the
    known number, or the current maximum). Highest-plus-one is safe for a single
    writer; concurrent schedulers should draw numbers from a database sequence.
    """
    try:
        registry = spark.read.schema(REGISTRY_SCHEMA).parquet(registry_path)
        known = registry.filter(F.col("run_id") == F.lit(run_id)).agg(F.min("run_no")).first()[0]
        latest = registry.agg(F.max("run_no")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        known, latest = None, None
    if known is not None:
        return spark.createDataFrame([(run_id, int(known))], "run_id string, run_no bigint")
    run_no = 1 if latest is None else int(latest) + 1
    row = spark.createDataFrame([(run_id, run_no, dt.datetime.now())], REGISTRY_SCHEMA)
    row.write.mode("append").parquet(registry_path)
    return spark.createDataFrame([(run_id, run_no)], "run_id string, run_no bigint")
