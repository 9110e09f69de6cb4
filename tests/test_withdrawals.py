"""Runs taken back from filled targets."""

from collections import Counter

import pytest

from loadgate.plans import load as loads
from loadgate.plans.schema import Schema
from loadgate.plans.withdraw import withdraw_run
from loadgate.session import work_folder
from loadgate.sources.tables import ParquetTargets

DELIVERIES = {10: "export_batch <= 3", 11: "export_batch between 4 and 6", 12: "export_batch > 6"}


def part(schema: Schema, condition: str) -> Schema:
    def read(name):
        rows = schema.tables(name)
        return rows.where(condition) if "export_batch" in rows.columns else rows

    return schema.reading(read)


def contents(schema: Schema, targets: ParquetTargets) -> dict[str, list]:
    """Per table the rows with the number of the run that stored them."""
    return {s.target_table: [(targets.run_of(r[targets.APPEND]), {k.upper(): v for k, v in r.asDict().items()})
                             for r in targets.read_appends(s.target_table).collect()] for s in schema.specs}


def plain(rows: list) -> Counter:
    return Counter(repr([run, *((k, v) for k, v in sorted(row.items()) if k != "_APPEND")]) for run, row in rows)


def without_run(schema: Schema, stored: dict[str, list], run_no: int) -> dict[str, list]:
    """Brute force: drop the run's rows, then rows without a parent until none is left."""
    left = {table: [(run, row) for run, row in rows if run != run_no] for table, rows in stored.items()}
    while True:
        before = {table: len(rows) for table, rows in left.items()}
        for table in left:
            for key in schema.contract(table).foreign_keys:
                parents = {tuple(row[c.upper()] for c in key.parent_columns) for _, row in left.get(key.parent, [])}
                left[table] = [(run, row) for run, row in left[table] if tuple(row[c.upper()] for c in key.columns) in parents]
        if before == {table: len(rows) for table, rows in left.items()}:
            return left


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_withdrawn_runs_equal_brute_force(spark, data_dir, name):
    schema, targets = Schema.from_folder(spark, str(data_dir / name)), ParquetTargets(spark, work_folder(spark, "t-withdrawn"))
    after = {}
    for run_no, condition in DELIVERIES.items():
        loads.load_related_tables(part(schema, condition), targets, run_no, new_keys_only=True)
        after[run_no] = contents(schema, targets)
    stored = after[12]
    for run_no in (11, 12):  # the second withdrawal meets appends that the first one replaced
        expected = without_run(schema, stored, run_no)
        report = {(r["run_no"], r["table_name"]): (r["n_loaded"], r["n_removed"]) for r in withdraw_run(schema, targets, run_no).collect()}
        left = contents(schema, targets)
        assert {t: plain(rows) for t, rows in left.items()} == {t: plain(rows) for t, rows in expected.items()}
        for (run, table), (_, n_removed) in report.items():
            assert n_removed == sum(r == run for r, _ in stored[table]) - sum(r == run for r, _ in left[table])
        if run_no == 11:
            assert all(loaded == removed for (run, _), (loaded, removed) in report.items() if run == 11)
            assert sum(removed for (run, _), (_, removed) in report.items() if run == 12) > 0
        stored = left
    assert {t: plain(rows) for t, rows in stored.items()} == {t: plain(rows) for t, rows in after[10].items()}
