"""Key operators: repeated keys, foreign-key existence and orphan tests.

Everything is a hash aggregate or an equi-join, so Spark partitions the work by
key. Skewed keys (one key carrying a large share of rows, or many NULL keys)
are handled by partial aggregation before the shuffle and by AQE's skew-join
splitting. Spark itself decides by size whether to broadcast a key set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all_not_null(cols: Sequence[str]) -> Column:
    acc = F.lit(True)
    for c in cols:
        acc = acc & F.col(c).isNotNull()
    return acc


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Non-NULL key values on two or more rows, with their row counts (map-side combined)."""
    key = list(key)
    return (
        df.filter(_all_not_null(key))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def drop_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key is non-NULL and on exactly one row; every copy of a repeated key goes."""
    key = list(key)
    repeated = duplicate_keys(df, key).select(*key)
    return df.filter(_all_not_null(key)).join(repeated, on=key, how="left_anti")


def key_set(parent: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-NULL values of the parent's key columns, optionally renamed."""
    columns = list(columns)
    names = list(names or columns)
    return (
        parent.select(*[F.col(c).alias(n) for c, n in zip(columns, names)])
        .filter(_all_not_null(names))
        .distinct()
    )


def _match_condition(child: DataFrame, columns: Sequence[str], parent_names: Sequence[str]) -> Column:
    cond = None
    for c, p in zip(columns, parent_names):
        term = child[c] == F.col(p)
        cond = term if cond is None else cond & term
    return cond


def fk_match(child: DataFrame, parent: DataFrame, columns: Sequence[str],
             parent_columns: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key exists in the parent; each child row once (a semi join)."""
    parent_columns = list(parent_columns or columns)
    names = [f"_pk{i}" for i in range(len(columns))]
    keys = key_set(parent, parent_columns, names)
    return child.join(keys, _match_condition(child, columns, names), "left_semi")


def fk_orphans(child: DataFrame, parent: DataFrame, columns: Sequence[str],
               parent_columns: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose key is NULL or absent from the parent; exact complement of fk_match.

    A plain anti join, not ``NOT IN``: NULLs in the parent change nothing.
    """
    parent_columns = list(parent_columns or columns)
    names = [f"_pk{i}" for i in range(len(columns))]
    keys = key_set(parent, parent_columns, names)
    return child.join(keys, _match_condition(child, columns, names), "left_anti")


def attach_fk_marker(child: DataFrame, keys: DataFrame, columns: Sequence[str], marker: str,
                     distinct: bool = False) -> DataFrame:
    """Add ``marker`` = TRUE where the child key exists in ``keys`` (parent values).

    The key set is made distinct first (unless the caller says it already is), so
    the left join never multiplies child rows. Spark
    chooses the join from the size of the key set.
    """
    names = [f"{marker}_k{i}" for i in range(len(columns))]
    # Repeated parent values must not multiply child rows; the aggregate shares the
    # join's partitioning on the key, so it adds no shuffle of its own.
    renamed = keys.toDF(*names)
    if not distinct:
        renamed = renamed.dropDuplicates()
    renamed = renamed.withColumn(marker, F.lit(True))
    joined = child.join(renamed, _match_condition(child, columns, names), "left")
    return joined.drop(*names)


def fk_chain(child: DataFrame, fks: Sequence[tuple[str, Sequence[str], DataFrame]],
             nulls: str = "reject") -> DataFrame:
    """Charge each child row to the first foreign key it fails, in the given order.

    ``fks`` holds (rule name, child columns, distinct parent key set). Returns one
    row per rule plus 'passed', with zero counts, summing to the child row count.
    """
    tagged = child
    for i, (_, cols, keys) in enumerate(fks):
        tagged = attach_fk_marker(tagged, keys, cols, f"_fk{i}")
    rule = None
    for i, (name, cols, _) in enumerate(fks):
        failed = F.col(f"_fk{i}").isNull()
        if nulls == "accept":
            failed = failed & _all_not_null(cols)
        rule = F.when(failed, F.lit(name)) if rule is None else rule.when(failed, F.lit(name))
    rule = F.lit("passed") if rule is None else rule.otherwise(F.lit("passed"))
    counts = tagged.groupBy(rule.alias("rule")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = child.sparkSession
    names = spark.createDataFrame([(n,) for n, _, _ in fks] + [("passed",)], "rule string")
    return names.join(counts, "rule", "left").select(
        "rule", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )
