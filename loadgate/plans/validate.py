"""Validate a source against its table contract: one lazy plan that tags every row.

Each row gets the first outcome that applies, in this order:

``type``          number text that is not a number
``length``        text longer than its width, or a number with too many integer digits
``null_key``      a NULL in a primary-key column
``duplicate_key`` a key on two or more rows, counted among rows that passed type and length
``existing_key``  a key that an earlier load stored (only when stored keys are given)
``check:NAME``    the first failed CHECK, in name order
``fk:PARENT.COL`` the first failed foreign key, in spec order
``accepted``      everything else

The plan is one projection over the scan, an aggregate of repeated keys joined
back (both shuffle on the key; a hot key is pre-aggregated map-side and its
join partition is split by AQE), and one left join per foreign key to the
parent's distinct accepted keys; Spark picks the join by the size of the key set.
No Python runs per row.

Large tables are better validated with ``settle``. The keys at fault (repeated, stored
before, without a parent) are then found first, from the key columns alone. They are few
beside the rows, so they are sent to the tasks and whole rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.contract import ForeignKey, TableContract
from loadgate.operators.conform import (
    carried_name,
    conform_missing_columns,
    convert_to_target,
    fill_defaults,
)
from loadgate.operators.keys import attach_fk_marker, key_set
from loadgate.operators.rules import attach_checks
from loadgate.session import stored

ParentKeys = Callable[[ForeignKey], DataFrame]

ROW_LEVEL = ("type", "length", "null_key")
KEYS_SENT = 5_000_000  # keys at fault that every executor can hold, in about 550 MB; with more, Spark chooses the join
LARGE_PARENT = 100_000  # keys of a parent from which on the missing ones are found first


def _all_not_null(cols: Sequence[str]) -> Column:
    acc = F.lit(True)
    for c in cols:
        acc = acc & F.col(c).isNotNull()
    return acc


def prepare(source: DataFrame, contract: TableContract, unit: str = "chars",
            carry: Sequence[str] = ()) -> DataFrame:
    """Conform, fill defaults and convert to target types, with the row-level outcome.

    Adds ``_row_outcome``: 'type', 'length' or 'null_key' when one applies, else NULL.
    """
    shaped = conform_missing_columns(source, contract, extra="drop", carry=carry)
    filled = fill_defaults(shaped, contract)
    converted = convert_to_target(filled, contract, unit)
    pk = list(contract.primary_key)
    row = F.when(F.col("_type_fail"), F.lit("type")).when(F.col("_length_fail"), F.lit("length"))
    if pk:
        row = row.when(~_all_not_null(pk), F.lit("null_key"))
    return converted.withColumn("_row_outcome", row).drop("_type_fail", "_length_fail")


def _settled(keys: DataFrame, purpose: str) -> DataFrame:
    """Keys at fault, computed now; a hint sends them to every task if they are few enough."""
    found = stored(keys, purpose)
    return F.broadcast(found) if found.count() <= KEYS_SENT else found


def mark_duplicate_keys(prepared: DataFrame, key: Sequence[str], settle: bool = False) -> DataFrame:
    """Add ``_dup`` = TRUE on rows whose key repeats among rows with no row-level failure."""
    key = list(key)
    if not key:
        return prepared.withColumn("_dup", F.lit(None).cast("boolean"))
    repeated = (
        prepared.filter(F.col("_row_outcome").isNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*key, F.lit(True).alias("_dup"))
    )
    if settle:
        repeated = _settled(repeated, "repeated-keys")
    return prepared.join(repeated, on=key, how="left")


def validate(source: DataFrame, contract: TableContract, parent_keys: ParentKeys | None = None, *,
             nulls: str = "reject", unknown: str = "reject", unit: str = "chars",
             carry: Sequence[str] = (),
             foreign_keys: bool = True, duplicates: bool = True, distinct_keys: bool = False,
             stored_keys: DataFrame | None = None, settle: bool = False) -> DataFrame:
    """Tag every source row with its outcome under ``contract``.

    ``parent_keys(fk)`` returns the distinct accepted values of the parent's
    columns for a foreign key. ``nulls="accept"`` lets a NULL foreign key pass;
    ``unknown="accept"`` lets an UNKNOWN CHECK pass; ``unit="bytes"`` measures
    text in UTF-8 bytes. Columns named in ``carry`` travel raw as ``src_<name>``.
    The result holds the target columns, converted, the carried columns and ``outcome``.
    With ``duplicates=False`` keys are not compared across rows (for callers that
    keep key counts themselves, such as a stream). ``distinct_keys=True`` says the
    parent key sets hold each value once, which saves their de-duplication.
    ``stored_keys`` holds each key that earlier loads stored once; their rows become 'existing_key'.
    ``settle`` finds the keys at fault at once, so that large tables are not shuffled; else the plan is lazy.
    """
    prepared = prepare(source, contract, unit, carry)
    if duplicates:
        tagged = mark_duplicate_keys(prepared, contract.primary_key, settle)
    else:
        tagged = prepared.withColumn("_dup", F.lit(None).cast("boolean"))
    if stored_keys is not None and contract.primary_key:
        if settle:
            key = list(contract.primary_key)
            stored_keys = _settled(key_set(prepared, key).join(stored_keys, key, "left_semi"), "existing-keys")
        tagged = tagged.join(stored_keys.withColumn("_stored", F.lit(True)), on=list(contract.primary_key), how="left")
    else:
        tagged = tagged.withColumn("_stored", F.lit(False))
    tagged, compiled = attach_checks(tagged, contract.ordered_checks(), unknown)
    tagged, orphaned = _attach_foreign_keys(
        tagged, contract, parent_keys, nulls, distinct_keys, prepared if settle else None) if foreign_keys else (tagged, [])

    outcome = F.when(F.col("_row_outcome").isNotNull(), F.col("_row_outcome"))
    outcome = outcome.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key"))
    outcome = outcome.when(F.coalesce(F.col("_stored"), F.lit(False)), F.lit("existing_key"))
    for c in compiled:
        outcome = outcome.when(~F.col(c.column), F.lit(f"check:{c.name}"))
    for label, failed in orphaned:
        outcome = outcome.when(failed, F.lit(label))
    outcome = outcome.otherwise(F.lit("accepted"))

    keep = contract.names + [carried_name(c) for c in carry]
    return tagged.select(*keep, outcome.alias("outcome"))


def _attach_foreign_keys(rows: DataFrame, contract: TableContract, parent_keys: ParentKeys | None, nulls: str,
                         distinct_keys: bool, settle_from: DataFrame | None = None) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """``rows`` with a marker per foreign key, and each key's outcome with the condition under which it applies.

    With ``settle_from``, which holds the same foreign keys, the values that a large parent lacks are found first.
    """
    orphaned = []
    for i, fk in enumerate(contract.foreign_keys):
        if parent_keys is None:
            raise ValueError(f"{contract.table}: no parent keys given for {fk.name}")
        cols = [contract.column(c).name for c in fk.columns]
        keys = parent_keys(fk)
        if settle_from is not None and keys.count() > LARGE_PARENT:
            missing = _settled(key_set(settle_from, cols).join(keys.toDF(*cols), cols, "left_anti"), "missing-keys")
            rows = attach_fk_marker(rows, missing, cols, f"_missing{i}", True)
            rows = rows.withColumn(f"_fk{i}", F.when(F.col(f"_missing{i}").isNull() & _all_not_null(cols), True)).drop(f"_missing{i}")
        else:
            rows = attach_fk_marker(rows, keys, cols, f"_fk{i}", distinct_keys)
        failed = F.col(f"_fk{i}").isNull()
        if nulls == "accept":
            failed = failed & _all_not_null(cols)
        orphaned.append((f"fk:{fk.name}", failed))
    return rows, orphaned


def retest_foreign_keys(refused: DataFrame, contract: TableContract, parent_keys: ParentKeys, nulls: str = "reject",
                        distinct_keys: bool = False) -> DataFrame:
    """Rows that failed a foreign key, with the outcome they have under the parents' keys of now.

    Foreign keys are tested last, so these rows have passed every other rule.
    """
    tagged, orphaned = _attach_foreign_keys(refused.select(*contract.names), contract, parent_keys, nulls, distinct_keys)
    outcome = F.lit(None).cast("string")
    for label, failed in reversed(orphaned):
        outcome = F.when(failed, F.lit(label)).otherwise(outcome)
    return tagged.select(*contract.names, F.coalesce(outcome, F.lit("accepted")).alias("outcome"))


def row_level_outcome(source: DataFrame, contract: TableContract, unknown: str = "reject",
                      unit: str = "chars", carry: Sequence[str] = ()) -> DataFrame:
    """Outcomes that need no other row: type, length, null_key, the CHECKs, else 'passed'.

    Keys are not compared across rows and foreign keys are not checked, so the
    plan is a single narrow projection that streams batch by batch.
    """
    prepared = prepare(source, contract, unit, carry)
    tagged, compiled = attach_checks(prepared, contract.ordered_checks(), unknown)
    outcome = F.when(F.col("_row_outcome").isNotNull(), F.col("_row_outcome"))
    for c in compiled:
        outcome = outcome.when(~F.col(c.column), F.lit(f"check:{c.name}"))
    outcome = outcome.otherwise(F.lit("passed"))
    keep = contract.names + [carried_name(c) for c in carry]
    return tagged.select(*keep, outcome.alias("outcome"))
