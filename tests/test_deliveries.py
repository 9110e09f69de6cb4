"""Later deliveries, refused rows loaded again, migrations inside a database, and what loads leave behind."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadgate.plans import jobs
from loadgate.plans import load as loads
from loadgate.plans.schema import Schema
from loadgate.session import checkpoint_dir, discard, work_folder
from loadgate.sources.jdbc import MigrationDatabase
from loadgate.sources.tables import ParquetTargets

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def counts(audit):
    return {(r["table_name"], r["stage"], r["rule"]): r["n_rows"] for r in audit.collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return str(data_dir / request.param)


def delivery(schema: Schema, condition: str) -> Schema:
    def read(name):
        rows = schema.tables(name)
        return rows.where(condition) if "export_batch" in rows.columns else rows

    return schema.reading(read)


def test_next_delivery_stores_no_key_twice(spark, folder):
    schema = Schema.from_folder(spark, folder)
    targets = ParquetTargets(spark, work_folder(spark, "t-deliveries"))
    first, again = delivery(schema, "export_batch <= 4"), delivery(schema, "export_batch <= 5")
    loads.load_related_tables(first, targets, 10, new_keys_only=True)
    loads.load_related_tables(again, targets, 11, new_keys_only=True)  # holds all rows of the first one again
    log = targets.read(targets.LOG)
    before, after = (counts(log.where(F.col("run_no") == run)) for run in (10, 11))
    assert before.keys() == after.keys()
    for spec in schema.specs:
        table, keyed = spec.target_table, bool(spec.primary_key)
        assert ((table, "existing_key", "existing_key") in after) == keyed
        for run, source in ((before, first), (after, again)):
            assert sum(n if stage != "input" else -n for (t, stage, _), n in run.items() if t == table) == 0
            assert run[table, "input", "input"] == source.source(table).count()
        if keyed:
            assert before[table, "existing_key", "existing_key"] == 0
            stored = targets.read(table)
            assert stored.count() == stored.select(*schema.contract(table).primary_key).distinct().count()
            assert stored.count() == before[table, "loaded", "loaded"] + after[table, "loaded", "loaded"]
    assert after["PEOPLE", "existing_key", "existing_key"] > 0


def test_a_repeated_run_does_not_meet_its_own_keys(spark, folder):
    schema, targets = Schema.from_folder(spark, folder), ParquetTargets(spark, work_folder(spark, "t-own-keys"))
    first = loads.load_table(schema, "PLANS", targets, 10, new_keys_only=True)
    again = loads.load_table(schema, "PLANS", targets, 10, new_keys_only=True, resume=True)
    assert counts(first.audit) == counts(again.audit)


def test_refused_members_load_when_their_parents_arrive(spark, folder):
    schema, targets = Schema.from_folder(spark, folder), ParquetTargets(spark, work_folder(spark, "t-late"))
    people = schema.validated("PEOPLE").where("outcome = 'accepted'").drop("outcome")
    for parent in ("COOPERATIVES", "CONTRACTS"):
        targets.append(schema.validated(parent).where("outcome = 'accepted'").drop("outcome"), parent, 10)
    targets.append(people.where("CD_PESSOA % 3 = 0"), "PEOPLE", 10)
    loads.load_table(schema, "MEMBERS", targets, 10, loads.target_keys(schema, targets), keep_refused=True)
    refused_by = 10
    for run, arrived in ((11, "CD_PESSOA % 3 = 1"), (12, "CD_PESSOA % 3 = 2")):
        targets.append(people.where(arrived), "PEOPLE", run)
        audit = counts(loads.reload_refused(schema, "MEMBERS", targets, run, refused_by).audit)
        assert audit["MEMBERS", "length", "length"] == 0
        refused_by = run
    expected = {r["outcome"]: r["n_rows"] for r in jobs.rejection_funnel(spark, folder).collect()}
    assert targets.read("MEMBERS").count() == expected["accepted"]
    orphans = targets.read_run("MEMBERS" + loads.REFUSED, 12).groupBy("outcome").count().collect()
    assert {r["outcome"]: r["count"] for r in orphans} == {o: n for o, n in expected.items() if o.startswith("fk:")}
    report = loads.outcomes_after_reload(targets, "MEMBERS", 10, 11).collect()
    assert sum(r["n_before"] for r in report) == sum(r["n_after"] for r in report) == sum(expected.values())


class Stopped(Exception):
    pass


class StopsBeforeLog(MigrationDatabase):
    """Fails when a table is logged, after its rows were stored."""

    def append(self, df, table, run_no=None):
        if table == self.LOG:
            raise Stopped
        super().append(df, table, run_no)


def test_stopped_migration_doubles_no_rows(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    schema, url = Schema.from_folder(spark, folder), f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    with pytest.raises(Stopped):
        loads.migrate(schema, StopsBeforeLog(spark, url, DERBY), "a")
    database = MigrationDatabase(spark, url, DERBY)
    log = loads.migrate(Schema.from_folder(spark, folder), database, "a")
    assert counts(log) == counts(jobs.load_related_tables(spark, folder))
    assert {(r["run_id"], r["run_no"]) for r in log.collect()} == {("a", 1)}
    for (table, stage, _), n in counts(log).items():
        if stage == "loaded":
            assert database.read(table).count() == n
    assert [database.register_run(i) for i in ("A", "a", "A")] == [2, 1, 2]
    members = Schema.from_folder(spark, folder).validated("MEMBERS").where("outcome = 'accepted'").drop("outcome")
    assert sorted(map(repr, database.read("MEMBERS").collect())) == sorted(map(repr, members.collect()))


def test_loads_leave_no_staged_copy(spark, data_dir):
    base = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(base))
    jobs.load_related_tables(spark, str(data_dir / "sf0.001"))
    assert not [name for name in set(os.listdir(base)) - before if name.startswith("tagged-")]


def test_only_own_work_folders_are_discarded(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path / "rows"))
    folder = work_folder(spark, "t-discard")
    spark.range(3).write.parquet(folder)
    discard(spark, folder)
    assert not Path(folder.removeprefix("file:")).exists()
