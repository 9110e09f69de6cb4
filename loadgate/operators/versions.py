"""Versions of re-exported rows: the latest version per key, keyed merges, late arrivals.

The latest version is ``max`` of a struct whose leading fields are the
ordering keys and whose remaining fields are the row itself. It is a plain hash
aggregate, partially combined per task, so a key exported many times (or a hot
key) costs one row per task before the shuffle; no window sorts a whole group.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.functions.dates import legacy_timestamp


def version_order(df: DataFrame, changed_at: str, exported_at: str, batch: str) -> list[Column]:
    """Ordering fields: last change (unreadable oldest), export time, batch, then the row."""
    return [
        legacy_timestamp(F.col(changed_at)).alias("_o_changed"),
        F.col(exported_at).alias("_o_exported"),
        F.col(batch).alias("_o_batch"),
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_o_row"),
    ]


def latest_versions(df: DataFrame, key: Sequence[str], changed_at: str, exported_at: str,
                    batch: str, count_as: str | None = None) -> DataFrame:
    """One row per non-NULL key: its latest version's columns unchanged.

    Versions are ordered by last change (NULL or unreadable first), then export
    time, then batch, then the whole row compared column by column with NULLs
    first. A late row, exported after a newer version, never wins. With
    ``count_as`` the number of rows per key is added under that name.
    """
    key = list(key)
    keyed = df
    for k in key:
        keyed = keyed.filter(F.col(k).isNotNull())
    best = F.max(F.struct(*version_order(df, changed_at, exported_at, batch))).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).cast("bigint").alias(count_as)] if count_as else [])
    reduced = keyed.groupBy(*key).agg(*aggs)
    cols = [F.col("_best._o_row")[c].alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return reduced.select(*cols)


def merge_batch(current: DataFrame | None, batch_rows: DataFrame, key: Sequence[str], changed_at: str,
                exported_at: str, batch: str) -> DataFrame:
    """The keyed table after merging one batch: a row replaces the stored one only when later.

    Merging is ``latest_versions`` over the stored rows plus the batch, so
    merging the same batch again changes nothing.
    """
    rows = batch_rows if current is None else current.unionByName(batch_rows)
    return latest_versions(rows, key, changed_at, exported_at, batch)


def upsert_batches(spark: SparkSession, source: DataFrame, folder: str, key: Sequence[str],
                   changed_at: str, exported_at: str, batch: str, max_deltas: int = 16) -> DataFrame:
    """Merge export batches in ascending order into the keyed table kept under ``folder``, and return the table.

    A batch is written as a delta: its own latest version of each key, so merging
    costs the size of the batch, not of the table. Reading takes the latest version over the
    table and its deltas; beyond ``max_deltas`` they are merged into a new table. Later
    calls go on from what is stored, and merging a batch again changes nothing. Nothing
    is deleted; parts before the table that the last delta was written on are no longer read.
    The batch numbers (a handful of weekly extracts) are the only values collected.
    """
    base = folder.rstrip("/")

    def latest(rows: DataFrame) -> DataFrame:
        return latest_versions(rows, key, changed_at, exported_at, batch)

    def merged(parts: list[str]) -> DataFrame:
        rows = spark.read.schema(source.schema).parquet(*[f"{base}/{part}" for part in parts])
        return rows if len(parts) == 1 else latest(rows)

    written = _written_parts(spark, base)
    last = _number(written[-1]) if written else 0
    table, parts = _parts_to_read(written)
    for number in [r[0] for r in source.select(batch).distinct().orderBy(batch).collect()]:
        last += 1
        parts.append(f"v{last:06d}-on-{table:06d}-{uuid.uuid4().hex[:8]}")
        latest(source.filter(F.col(batch).eqNullSafe(F.lit(number)))).write.parquet(f"{base}/{parts[-1]}")
        if len(parts) > max_deltas:
            table = last = last + 1
            whole = f"v{last:06d}-table-{uuid.uuid4().hex[:8]}"
            merged(parts).write.parquet(f"{base}/{whole}")
            parts = [whole]
    return merged(parts) if parts else source.limit(0)


def _written_parts(spark: SparkSession, base: str) -> list[str]:
    """Names of the tables and deltas under ``base`` that hold files, oldest first."""
    try:
        files = spark.read.format("binaryFile").load(f"{base}/v*/part-*").select("path")
    except AnalysisException:
        return []
    names = files.select(F.regexp_extract("path", r"/(v\d{6}-[^/]+)/part-[^/]*$", 1).alias("name"))
    return [r["name"] for r in names.distinct().orderBy("name").collect()]


def _number(part: str) -> int:
    return int(part[1:7])


def _parts_to_read(written: list[str]) -> tuple[int, list[str]]:
    """The number of the table in use (0: none yet), and the names of that table and all deltas after it.

    Each delta names the table it was written on. A table without such a delta may
    have been left half written by a stopped job; it is skipped, as all its rows are
    still in the parts before it.
    """
    deltas = [name for name in written if "-on-" in name]
    table = int(deltas[-1].split("-")[2]) if deltas else 0
    return table, [name for name in written if _number(name) == table] + [name for name in deltas if _number(name) > table]


def delivery_diff(old: DataFrame, new: DataFrame, key: str, order: Sequence[Column] = (),
                  ignored: Sequence[str] = ()) -> DataFrame:
    """``(key_value, change, changed_columns)`` for every key whose row differs between two deliveries.

    Both deliveries have the same columns. If one repeats a key, the row with the
    greatest ``order`` counts, then the one with the greatest columns, NULL being the
    least. ``change`` is 'added', 'removed' or 'changed'; NULLs equal each other,
    columns in ``ignored`` are not compared, and NULL keys are left out. Both are
    aggregated together, so every row is shuffled at most once and a key that
    repeats a million times is reduced before that.
    """
    columns = [c for c in old.columns if c not in (key, *ignored)]
    version = F.struct(F.struct(F.lit(0), *order).alias("order"), F.struct(*columns).alias("row"))
    kind = old.select(version.alias("version")).schema["version"].dataType
    nothing = F.lit(None).cast(kind)
    rows = old.select(key, version.alias("old"), nothing.alias("new")).union(
        new.select(key, nothing.alias("old"), version.alias("new")))
    both = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    differing = F.filter(F.array(*[
        F.when(~F.col("old.row")[c].eqNullSafe(F.col("new.row")[c]), F.lit(c)) for c in columns]), lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = both.select("key_value", change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"))
    return found.where("change is not null")


def late_rows(df: DataFrame, changed_at: str, exported_at: str, batch: str, lag_days: int = 7) -> DataFrame:
    """Per batch: rows, unreadable last-change times, rows changed more than ``lag_days``
    before export, and rows changed after export."""
    changed = legacy_timestamp(F.col(changed_at))
    cutoff = F.col(exported_at) - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lag_days))
    return df.groupBy(F.col(batch).alias(batch)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(changed.isNull()).cast("bigint").alias("n_unreadable"),
        F.count_if(changed.isNotNull() & (changed < cutoff)).cast("bigint").alias("n_late"),
        F.count_if(changed.isNotNull() & (changed > F.col(exported_at))).cast("bigint").alias("n_future"),
    )
