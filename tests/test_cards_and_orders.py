"""Keys of two columns, contracts written by hand, changes made on the way, and foreign keys in a circle."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loadgate.contract import ForeignKey
from loadgate.plans import jobs, reports
from loadgate.plans.schema import Schema
from loadgate.plans.validate import validate


def test_a_card_needs_its_own_member(spark):
    # made-up cards for the test
    rows = [(1, "A", "02", "accepted"), (1, "B", "1", "fk"), (2, "A", "3", "fk"), (None, "A", "4", "fk"),
            (1, "A", "5", "duplicate_key"), (1, "A", "05", "duplicate_key"), (1, None, "1", "null_key"),
            (1, "A", "x", "type"), (1, "A", "100", "length")]
    cards = spark.createDataFrame(rows, "cd_beneficiario long, cd_carteira string, nr_via string, expected string")
    cards = cards.withColumn("dt_emissao", F.lit("1/2/2020")).withColumn("dt_validade", F.lit("x"))
    members = spark.createDataFrame([(1, "A"), (2, "B")], "CD_BENEFICIARIO long, CD_CARTEIRA string")
    tagged = validate(cards, jobs.MEMBER_CARDS, lambda _: members, carry=["expected"])
    assert all(r["outcome"].startswith(r["src_expected"]) for r in tagged.collect())


def test_card_audit_adds_up(spark, data_dir):
    audit = {r["stage"]: r["n_rows"] for r in jobs.load_member_cards(spark, str(data_dir / "sf0.001")).collect()}
    assert audit.pop("input") == sum(audit.values()) and audit["fk"] > 0 and audit["loaded"] > 0


def test_orders_are_counted_by_first_broken_rule(spark):
    columns = "order_id long, cust_id long, status string, priority string, total double, order_date string"
    rows = [(1, 7, "F", None, 5.0, "01/02/2020"), (2, 7, None, "", 5.0, "01/02/2020"), (3, 8, "F", "x", 5.0, "01/02/2020"),
            (4, 7, "X", "x", 5.0, "01/02/2020"), (5, 7, "F", "x", float("nan"), "01/02/2020"), (6, 7, "F", "x", None, "n/a"),
            (7, 7, "F", "x" * 16, 5.0, "01/02/2020"), (None, 7, "F", "x", 5.0, "01/02/2020"), (8, 7, "F", "x", -1.0, "01/02/2020")]
    found = jobs.orders_funnel(spark.createDataFrame(rows, columns), spark.createDataFrame([(7,), (None,)], "c_custkey long"))
    assert {r["outcome"]: r["n_rows"] for r in found.collect()} == {
        "accepted": 2, "fk:fk_customer": 1, "check:ck_status": 1, "check:ck_total": 2, "check:ck_date": 1, "length": 1, "null_key": 1}


def test_filled_and_lost_values(spark):
    rows = [(1, 7, "F", " ", 5.0, "x"), (None, 7, "F", "", 5.0, "x"), (2, 7, None, "low", 5.0, "1/2/2020")]
    orders = spark.createDataFrame(rows, "ORDER_ID long, cust_id long, status string, priority string, total double, order_date string")
    contract = replace(jobs.ORDERS, checks=(), foreign_keys=())
    tagged = validate(orders, contract, carry=orders.columns)
    found = {r["column_name"]: (r["n_loaded"], r["n_filled"], r["n_lost"]) for r in reports.silent_changes(tagged, contract).collect()}
    assert found == {"order_id": (2, 0, 0), "cust_id": (2, 0, 0), "status": (2, 0, 0), "priority": (2, 1, 0),
                     "total": (2, 0, 0), "order_date": (2, 0, 1)}
    assert reports.silent_changes(tagged.limit(0), contract).count() == 6


def test_a_foreign_key_back_to_its_table_is_named(spark, data_dir):
    schema = Schema.from_folder(spark, str(data_dir / "sf0.001"))
    own = ForeignKey("PEOPLE", ("CD_PESSOA",), ("CD_PESSOA",))
    specs = [replace(s, foreign_keys=(own,)) if s.target_table == "PEOPLE" else s for s in schema.specs]
    with pytest.raises(ValueError, match="PEOPLE.CD_PESSOA"):
        replace(schema, specs=specs, _contracts={}, _keys={}).validated("PEOPLE")
