"""Table and schema loads: audit rows, appends, failures, restarts and reconciliation."""

import pytest
from pyspark.sql import functions as F

from loadgate.plans import jobs
from loadgate.plans import load as loads
from loadgate.plans.reports import reconcile_audit
from loadgate.plans.schema import Schema
from loadgate.session import work_folder
from loadgate.sources.tables import ParquetTargets

COLUMNS = ["table_name", "stage", "rule", "parent_table", "n_rows", "run_no", "logged_at"]


def _counts(audit):
    return {(r["table_name"], r["stage"], r["rule"]): r["n_rows"] for r in audit.collect()}


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_member_load_audit_rows(spark, folder):
    schema = Schema.from_folder(spark, folder)
    targets = ParquetTargets(spark, work_folder(spark, "t-load"))
    res = loads.load_table(schema, "MEMBERS", targets, 10)
    audit = res.audit
    assert audit.columns == COLUMNS
    counts = _counts(audit)
    stages = [k[1] for k in counts]
    assert stages.count("check") == 4 and stages.count("fk") == 4
    assert counts[("MEMBERS", "fk", "COOPERATIVES.CD_COOP_ATEND")] >= 0
    total = counts[("MEMBERS", "input", "input")]
    assert total == schema.source("MEMBERS").count()
    assert sum(v for k, v in counts.items() if k[1] != "input") == total
    assert targets.read("MEMBERS").count() == counts[("MEMBERS", "loaded", "loaded")]
    assert _counts(targets.read(ParquetTargets.LOG)) == counts
    fk_rows = audit.filter(F.col("stage") == "fk").select("parent_table").distinct().collect()
    assert {r[0] for r in fk_rows} == {"COOPERATIVES", "CONTRACTS", "PEOPLE"}
    assert audit.filter((F.col("stage") != "fk") & F.col("parent_table").isNotNull()).count() == 0


def test_cooperatives_without_key_and_people_waiver(spark, folder):
    coop = _counts(jobs.load_cooperatives(spark, folder))
    assert not any(k[1] in ("null_key", "duplicate_key") for k in coop)
    people = _counts(jobs.load_people(spark, folder))
    assert ("PEOPLE", "check", "C_PES_TP_CNPJ") not in people
    assert ("PEOPLE", "null_key", "null_key") in people


def test_failed_append_logs_failed_and_raises(spark, folder):
    schema = Schema.from_folder(spark, folder)

    class Broken(ParquetTargets):
        def append(self, df, table, run_no=None):
            if table != self.LOG:
                raise OSError("target unavailable")  # made up for the test
            super().append(df, table, run_no)

    targets = Broken(spark, work_folder(spark, "t-broken"))
    with pytest.raises(OSError):
        loads.load_table(schema, "PLANS", targets, 10)
    log = _counts(targets.read(ParquetTargets.LOG))
    assert ("PLANS", "failed", "failed") in log and ("PLANS", "loaded", "loaded") not in log


def test_schema_load_resume_and_reconcile(spark, folder):
    schema = Schema.from_folder(spark, folder)
    full_targets = ParquetTargets(spark, work_folder(spark, "t-full"))
    full = loads.load_related_tables(schema, full_targets, 10)
    full_counts = _counts(full.audit)
    assert len({k[0] for k in full_counts}) == 8

    partial = ParquetTargets(spark, work_folder(spark, "t-partial"))
    loads.load_related_tables(Schema.from_folder(spark, folder), partial, 10, last_group=2)
    before = {k[0] for k in _counts(partial.read(ParquetTargets.LOG))}
    assert before == {"MUNICIPALITIES", "PLANS", "PEOPLE", "COOPERATIVES", "ADDRESSES"}
    resumed = loads.resume_related_tables(Schema.from_folder(spark, folder), partial, 10)
    assert _counts(resumed) == full_counts
    assert resumed.count() == len(full_counts)
    again = loads.resume_related_tables(Schema.from_folder(spark, folder), partial, 10)
    assert again.count() == len(full_counts)

    rec = reconcile_audit(full_targets, 10, list(full.results)).collect()
    assert len(rec) == 8 and all(r["balanced"] for r in rec)


def test_parent_rejection_cascades(spark, folder):
    """A child whose parent row was rejected is rejected too, and counted as a cascade."""
    schema = Schema.from_folder(spark, folder)
    members = schema.validated("MEMBERS", carry=["cd_contrato_venda"])
    contracts = schema.validated("CONTRACTS")
    rejected_contracts = contracts.filter(F.col("outcome") != "accepted").select("CD_CONTRATO_VENDA").distinct()
    accepted_contracts = contracts.filter(F.col("outcome") == "accepted").select("CD_CONTRATO_VENDA").distinct()
    only_rejected = rejected_contracts.join(accepted_contracts, "CD_CONTRATO_VENDA", "left_anti")
    hit = members.join(only_rejected, "CD_CONTRATO_VENDA", "left_semi")
    bad = hit.filter(F.col("outcome") == "accepted").count()
    assert bad == 0
