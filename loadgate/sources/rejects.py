"""Reject messages: one JSON document per rejected row, for review outside the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def reject_messages(tagged: DataFrame, table: str, run_no: int, columns: Sequence[str]) -> DataFrame:
    """(table_name, run_no, outcome, row_json) for every row whose outcome is not 'accepted'.

    ``row_json`` holds the converted target columns; dates print as yyyy-MM-dd,
    numbers as numbers, and NULL fields are left out.
    """
    row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"dateFormat": "yyyy-MM-dd"})
    return tagged.filter(F.col("outcome") != "accepted").select(
        F.lit(table).alias("table_name"),
        F.lit(int(run_no)).cast("bigint").alias("run_no"),
        F.col("outcome"),
        row.alias("row_json"),
    )


def write_reject_messages(messages: DataFrame, folder: str) -> None:
    """Append the messages as gzipped JSON lines, partitioned by table and outcome."""
    messages.write.mode("append").partitionBy("table_name", "outcome").json(folder, compression="gzip")


def read_reject_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of a reject folder: table_name, run_no, outcome and row_json."""
    messages = spark.read.schema("row_json string, run_no bigint, table_name string, outcome string").json(folder)
    return messages.select("table_name", "run_no", "outcome", "row_json")


def reject_samples(tagged: DataFrame, columns: Sequence[str], per_outcome: int = 20) -> DataFrame:
    """Up to ``per_outcome`` example rows for each rejected outcome.

    Rows are ranked inside their outcome by a hash of the row, so the pick is
    repeatable. The ``row_number() <= k`` filter lets Spark insert a per-task
    group limit before the shuffle: each task sends at most ``per_outcome`` rows
    per outcome, however large the outcome.
    """
    rejected = tagged.filter(F.col("outcome") != "accepted")
    order = F.xxhash64(*[F.col(f"`{c}`") for c in rejected.columns])
    w = Window.partitionBy("outcome").orderBy(order)
    picked = rejected.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= per_outcome)
    return picked.select("outcome", *[F.col(f"`{c}`") for c in columns])
