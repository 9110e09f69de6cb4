"""Table contracts and job specs.

A contract says what a target table accepts: its columns (type, size, default),
its primary key, its CHECK rules and its foreign keys. A job spec says how one
source export is loaded into one target. Both are small configuration objects
held on the driver; all row work happens in Spark.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

TEXT = "text"
NUMBER = "number"
DATE = "date"
OTHER = "other"

# Spec keys a job spec may carry; anything else is reported by spec checks.
SPEC_KEYS = ("target_table", "delimiter", "primary_key", "waived_checks", "foreign_keys")

# Integer digits allowed for a NUMBER column declared without a precision.
DEFAULT_NUMBER_DIGITS = 22


@dataclass(frozen=True)
class ColumnSpec:
    """One target column as the dictionary declares it."""

    name: str
    kind: str
    position: int = 0
    length: int | None = None
    precision: int | None = None
    scale: int | None = None
    default_sql: str | None = None
    nullable: bool = True

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == TEXT:
            return T.StringType()
        if self.kind == NUMBER:
            scale = self.scale or 0
            if self.precision is None:
                return T.DecimalType(DEFAULT_NUMBER_DIGITS + scale, scale)
            return T.DecimalType(self.precision, scale)
        if self.kind == DATE:
            return T.DateType()
        return T.StringType()

    @property
    def max_length(self) -> int | None:
        """Characters for text, digits for numbers, None for unsized columns."""
        if self.kind == TEXT:
            return self.length
        if self.kind == NUMBER:
            return self.precision if self.precision is not None else DEFAULT_NUMBER_DIGITS
        return None

    @property
    def integer_digits(self) -> int | None:
        if self.kind != NUMBER:
            return None
        if self.precision is None:
            return DEFAULT_NUMBER_DIGITS
        return self.precision - (self.scale or 0)


@dataclass(frozen=True)
class Check:
    """A named CHECK rule whose condition is SQL text over target columns."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """Child columns that must exist among a parent's accepted rows, optionally under a name of its own."""

    parent: str
    columns: tuple[str, ...]
    parent_columns: tuple[str, ...]
    label: str = ""

    def __post_init__(self):
        if len(self.columns) != len(self.parent_columns) or not self.columns:
            raise ValueError(
                f"foreign key to {self.parent}: child columns {list(self.columns)} and "
                f"parent columns {list(self.parent_columns)} must be non-empty and of equal length"
            )

    @property
    def name(self) -> str:
        return self.label or f"{self.parent}.{','.join(self.columns)}"


@dataclass(frozen=True)
class TableContract:
    """Everything the validation of one target table needs."""

    table: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name.upper() == name.upper():
                return c
        raise KeyError(f"{self.table} has no column {name}")

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def ordered_checks(self) -> list[Check]:
        return sorted(self.checks, key=lambda c: c.name)


@dataclass(frozen=True)
class LoadSpec:
    """One row of the job specs: how a source export is loaded into a target."""

    source_table: str
    target_table: str
    load_group: int = 0
    enabled: bool = True
    delimiter: str = ","
    primary_key: tuple[str, ...] = ()
    waived_checks: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    unknown_keys: tuple[str, ...] = field(default=())

    @staticmethod
    def parse(source_table: str, target_table: str, load_group: int, enabled: bool,
              spec_json: str) -> "LoadSpec":
        """Read a spec's JSON text. Unknown keys are kept aside, not applied."""
        raw = json.loads(spec_json)
        pk = raw.get("primary_key") or ()
        if isinstance(pk, str):
            pk = (pk,)
        fks = tuple(
            ForeignKey(fk["parent_table"], tuple(fk["child_columns"]), tuple(fk["parent_columns"]))
            for fk in raw.get("foreign_keys") or ()
        )
        return LoadSpec(
            source_table=source_table,
            target_table=raw.get("target_table") or target_table,
            load_group=int(load_group),
            enabled=bool(enabled),
            delimiter=raw.get("delimiter") or ",",
            primary_key=tuple(pk),
            waived_checks=tuple(raw.get("waived_checks") or ()),
            foreign_keys=fks,
            unknown_keys=tuple(k for k in raw if k not in SPEC_KEYS),
        )
