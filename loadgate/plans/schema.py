"""A schema to migrate: source exports, the target dictionary and the job specs.

:class:`Schema` resolves a target table to its spec and contract and validates
it with foreign-key parents taken from the rows the parent's own validation
accepts. Parent key sets are checkpointed once per run, so a table used as a
parent by several children (or twice by one) is validated once.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.contract import ForeignKey, LoadSpec, TableContract
from loadgate.operators.keys import key_set
from loadgate.plans.validate import validate
from loadgate.session import stored
from loadgate.sources.catalog import Catalog, read_specs
from loadgate.sources.tables import parquet_tables

TARGET_OWNER = "HEALTHREG"


@dataclass
class Schema:
    """Sources, dictionary and specs of one migration.

    ``tables(name)`` returns a source export (or a dictionary table) by name.
    ``existing(table)`` optionally returns rows already in a target, used for
    parents that no enabled spec loads.
    """

    spark: SparkSession
    tables: Callable[[str], DataFrame]
    catalog: Catalog
    specs: list[LoadSpec]
    existing: Callable[[str], DataFrame | None] | None = None
    nulls: str = "reject"
    unknown: str = "reject"
    unit: str = "chars"
    _contracts: dict = field(default_factory=dict, repr=False)
    _keys: dict = field(default_factory=dict, repr=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, repr=False)

    @staticmethod
    def from_folder(spark: SparkSession, folder: str, owner: str = TARGET_OWNER, **options) -> "Schema":
        """A schema whose exports, dictionary and specs are Parquet files ``<folder>/<name>.parquet``."""
        tables = parquet_tables(spark, folder)
        catalog = Catalog(tables("dict_columns"), tables("dict_constraints"), owner)
        return Schema(spark, tables, catalog, read_specs(tables("load_specs")), **options)

    def reading(self, tables: Callable[[str], DataFrame]) -> "Schema":
        """The same dictionary, specs and options over other exports."""
        return replace(self, tables=tables, _contracts={}, _keys={}, _lock=threading.RLock())

    # ----------------------------------------------------------------- lookups
    def spec(self, name: str) -> LoadSpec:
        """The enabled spec whose source or target is ``name`` (ignoring case)."""
        for s in self.specs:
            if name.upper() in (s.source_table.upper(), s.target_table.upper()):
                return s
        raise KeyError(f"no enabled spec loads {name}")

    def loads(self, table: str) -> bool:
        return any(s.target_table.upper() == table.upper() for s in self.specs)

    def contract(self, table: str) -> TableContract:
        spec = self.spec(table)
        with self._lock:
            if spec.target_table not in self._contracts:
                self._refuse_cycles(spec)
                self._contracts[spec.target_table] = self.catalog.contract(spec)
            return self._contracts[spec.target_table]

    def _refuse_cycles(self, spec: LoadSpec) -> None:
        """Raise when a foreign key leads back to its own table: no load order puts its parents first."""
        for key in spec.foreign_keys:
            ahead, seen = [key.parent.upper()], set()
            while ahead:
                parent = ahead.pop()
                if parent == spec.target_table.upper():
                    raise ValueError(f"{spec.target_table}: foreign key {key.name} leads back to the table itself")
                if parent not in seen and self.loads(parent):
                    seen.add(parent)
                    ahead += [fk.parent.upper() for fk in self.spec(parent).foreign_keys]

    def source(self, table: str) -> DataFrame:
        return self.tables(self.spec(table).source_table)

    def groups(self) -> list[list[LoadSpec]]:
        """Enabled specs by ascending load group; tables of one group are independent."""
        out: dict[int, list[LoadSpec]] = {}
        for s in self.specs:
            out.setdefault(s.load_group, []).append(s)
        return [out[g] for g in sorted(out)]

    # ----------------------------------------------------------------- validation
    def validated(self, table: str, carry: Sequence[str] = (),
                  parent_keys: Callable[[ForeignKey], DataFrame] | None = None,
                  distinct_keys: bool | None = None, stored_keys: DataFrame | None = None,
                  settle: bool = False) -> DataFrame:
        """Every source row of ``table`` tagged with its outcome (lazy, but see ``settle`` of ``validate``).

        The schema's own key sets are distinct; caller-supplied ``parent_keys``
        are de-duplicated unless ``distinct_keys`` says otherwise.
        """
        if distinct_keys is None:
            distinct_keys = parent_keys is None
        if parent_keys is None:
            self.prefetch(table)
        return validate(
            self.source(table), self.contract(table), parent_keys or self.accepted_keys,
            nulls=self.nulls, unknown=self.unknown, unit=self.unit, carry=carry,
            distinct_keys=distinct_keys, stored_keys=stored_keys, settle=settle,
        )

    def empty_keys(self, table: str, columns: Sequence[str]) -> DataFrame:
        cols = self.catalog.columns(table)
        if not cols:
            raise KeyError(f"parent {table} is neither loaded nor in the dictionary")
        by_name = {c.name.upper(): c for c in cols}
        schema = ", ".join(f"`{c}` {by_name[c.upper()].spark_type.simpleString()}" for c in columns)
        return self.spark.createDataFrame([], schema)

    def _key(self, fk: ForeignKey) -> tuple:
        return fk.parent.upper(), tuple(c.upper() for c in fk.parent_columns)

    def prefetch(self, table: str, parallel: int = 4) -> None:
        """Compute the accepted key sets ``table`` depends on, deepest parents first.

        Key sets at the same depth do not depend on each other and are computed
        as concurrent Spark jobs.
        """
        depth: dict[tuple, tuple[ForeignKey, int]] = {}

        def visit(tbl: str, d: int, path: frozenset) -> None:
            if not self.loads(tbl) or tbl.upper() in path:
                return
            for fk in self.spec(tbl).foreign_keys:
                k = self._key(fk)
                if k not in depth or depth[k][1] < d:
                    depth[k] = (fk, d)
                visit(fk.parent, d + 1, path | {tbl.upper()})

        visit(table, 0, frozenset())
        with self._lock:
            missing = {k: v for k, v in depth.items() if k not in self._keys}
        for level in sorted({d for _, d in missing.values()}, reverse=True):
            fks = [fk for fk, d in missing.values() if d == level]
            if len(fks) == 1:
                self.accepted_keys(fks[0])
                continue
            with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(fks)))) as pool:
                list(pool.map(self.accepted_keys, fks))

    def accepted_keys(self, fk: ForeignKey) -> DataFrame:
        """Distinct values of the parent columns among the rows the parent's validation accepts.

        Written once per (parent, columns) to the work folder, which cuts the
        lineage of the parent's own validation.
        """
        key = self._key(fk)
        with self._lock:
            if key in self._keys:
                return self._keys[key]
        if self.loads(fk.parent):
            contract = self.contract(fk.parent)
            cols = [contract.column(c).name for c in fk.parent_columns]
            accepted = self.validated(fk.parent).filter(F.col("outcome") == "accepted")
            keys = stored(key_set(accepted, cols), "parent-keys")
        else:
            rows = self.existing(fk.parent) if self.existing else None
            if rows is None:
                keys = self.empty_keys(fk.parent, fk.parent_columns)
            else:
                keys = stored(key_set(rows, list(fk.parent_columns)), "parent-keys")
        with self._lock:
            self._keys.setdefault(key, keys)
            return self._keys[key]
