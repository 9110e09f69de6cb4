"""Loads and streams stopped between writing rows and recording them; loads from text files and with byte limits."""

from dataclasses import replace

import pytest

from loadgate.plans import jobs
from loadgate.plans.load import load_related_tables, resume_related_tables
from loadgate.plans.schema import Schema
from loadgate.session import work_folder
from loadgate.sources import rejects
from loadgate.sources.tables import ParquetTargets


class Stopped(Exception):
    pass


class StopsBeforeLog(ParquetTargets):
    """Fails when the first table is logged, after its rows were appended."""

    def append(self, df, table, run_no=None):
        if table == self.LOG:
            raise Stopped
        super().append(df, table, run_no)


def counts(audit):
    return {(r["table_name"], r["stage"], r["rule"]): r["n_rows"] for r in audit.collect()}


def test_resumed_load_appends_rows_once(spark, data_dir):
    folder, root = str(data_dir / "sf0.001"), work_folder(spark, "t-stopped")
    with pytest.raises(Stopped):
        load_related_tables(Schema.from_folder(spark, folder), StopsBeforeLog(spark, root), 10, last_group=1)
    targets = ParquetTargets(spark, root)
    log = counts(resume_related_tables(Schema.from_folder(spark, folder), targets, 10))
    loaded = {table: n for (table, stage, _), n in log.items() if stage == "loaded"}
    assert {table: targets.read(table).count() for table in loaded} == loaded


def test_byte_limits_refuse_no_fewer_rows(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    by_bytes, by_chars = (counts(job(spark, folder)) for job in (jobs.load_related_tables_bytes, jobs.load_related_tables))
    assert by_bytes.keys() == by_chars.keys()
    for key, n in by_bytes.items():
        if key[1] == "input":
            assert n == by_chars[key]
        if key[1] == "length":
            assert n >= by_chars[key]


def test_reject_folder_matches_audit_counts(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    messages = jobs.reject_export_folder(spark, folder).groupBy("table_name", "outcome").count()
    found = {(r["table_name"], r["outcome"]): r["count"] for r in messages.collect()}
    audit = counts(jobs.load_related_tables(spark, folder))
    refused = {table: -n for (table, stage, _), n in audit.items() if stage == "loaded"}
    for (table, stage, _), n in audit.items():
        refused[table] += n if stage == "input" else 0
    assert {table: sum(n for (t, _), n in found.items() if t == table) for table in refused} == refused
    only = jobs.reject_export(spark, folder).groupBy("outcome").count().collect()
    assert {r["outcome"]: r["count"] for r in only} == {o: n for (t, o), n in found.items() if t == "MEMBERS"}
    log = {r["rule"]: r["n_rows"] for r in jobs.audit_log(spark, folder).collect()}
    assert log["input"] == spark.read.parquet(f"{folder}/src_members.parquet").count()


def test_reject_messages_are_compressed(spark, tmp_path):
    """A message made up for the test; refused rows repeat their column names and take much space as plain text."""
    messages = spark.createDataFrame([("T", "fk:P.ID", 10, '{"ID":1}')], "table_name string, outcome string, run_no bigint, row_json string")
    rejects.write_reject_messages(messages, str(tmp_path / "rejects"))
    assert [p.name.endswith(".json.gz") for p in (tmp_path / "rejects").rglob("part-*")] == [True]
    assert rejects.read_reject_messages(spark, str(tmp_path / "rejects")).select(messages.columns).collect() == messages.collect()
