"""Validation of one table against a hand-written contract: orders with injected faults."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadgate.contract import DATE, NUMBER, TEXT, Check, ColumnSpec, ForeignKey, TableContract
from loadgate.operators.audit import rejection_funnel
from loadgate.operators.keys import key_set
from loadgate.plans import validate as validation
from loadgate.plans.validate import validate

ORDERS = TableContract(
    table="ORDERS",
    columns=(
        ColumnSpec("order_id", NUMBER, 1),
        ColumnSpec("cust_id", NUMBER, 2),
        ColumnSpec("status", TEXT, 3, length=1),
        ColumnSpec("priority", TEXT, 4, length=15, default_sql="'3-MEDIUM' "),
        ColumnSpec("total", NUMBER, 5, precision=12, scale=2),
        ColumnSpec("order_date", DATE, 6),
        ColumnSpec("channel", TEXT, 7, length=8, default_sql="'LEGACY'"),
    ),
    primary_key=("order_id",),
    checks=(
        Check("ck_total", "total > 0"),
        Check("ck_date", '"ORDER_DATE" IS NOT NULL'),
        Check("ck_status", "status IN ('F','O','P')"),
    ),
    foreign_keys=(ForeignKey("CUSTOMER", ("cust_id",), ("c_custkey",)),),
)

FK = "fk:CUSTOMER.cust_id"


def staged_orders(orders):
    """Orders with faults injected by key arithmetic (a test fixture, not real data)."""
    k = F.col("o_orderkey")
    both = orders.unionByName(orders.filter(k % 53 == 0))
    return both.select(
        F.when(k % 211 == 0, None).otherwise(k).alias("order_id"),
        F.when(k % 43 == 0, None).when(k % 41 == 0, -F.col("o_custkey") - 1).otherwise(F.col("o_custkey")).alias("cust_id"),
        F.when(k % 29 == 0, "X").when(k % 31 == 0, None).otherwise(F.col("o_orderstatus")).alias("status"),
        F.when(k % 17 == 0, None).when(k % 19 == 0, "").when(k % 23 == 0, F.concat(F.col("o_orderpriority"), F.lit("#" * 15)))
        .otherwise(F.col("o_orderpriority")).alias("priority"),
        F.when(k % 37 == 0, -F.col("o_totalprice")).when(k % 47 == 0, None).otherwise(F.col("o_totalprice"))
        .cast("decimal(12,2)").alias("total"),
        F.when(k % 59 == 0, "n/a").otherwise(F.date_format("o_orderdate", "dd/MM/yyyy")).alias("order_date"),
    )


EXPECTED = {
    "sf0.001": {"length": 60, "null_key": 9, "duplicate_key": 54, "check:ck_date": 24, "check:ck_status": 49,
                "check:ck_total": 67, FK: 66, "accepted": 1200},
    "sf0.01": {"length": 594, "null_key": 71, "duplicate_key": 540, "check:ck_date": 238, "check:ck_status": 478,
               "check:ck_total": 637, FK: 594, "accepted": 12132},
}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_orders_funnel(spark, data_dir, sf):
    orders = spark.read.parquet(str(data_dir / sf / "orders.parquet"))
    customer = spark.read.parquet(str(data_dir / sf / "customer.parquet"))
    keys = key_set(customer, ["c_custkey"])
    tagged = validate(staged_orders(orders), ORDERS, lambda fk: keys)
    got = {r["outcome"]: r["n_rows"] for r in rejection_funnel(tagged).collect()}
    assert got == EXPECTED[sf]
    assert sum(got.values()) == staged_orders(orders).count()


def test_settled_keys_spare_shuffles(spark, data_dir, monkeypatch, capsys):
    """Keys at fault that are found first give the same outcomes, and whole rows stay where they are."""
    monkeypatch.setattr(validation, "LARGE_PARENT", 0)
    orders = staged_orders(spark.read.parquet(str(data_dir / "sf0.001" / "orders.parquet")))
    keys = key_set(spark.read.parquet(str(data_dir / "sf0.001" / "customer.parquet")), ["c_custkey"])
    stored_keys = key_set(orders.where("order_id % 7 = 0"), ["order_id"])
    for options in ({}, {"nulls": "accept"}, {"stored_keys": stored_keys}):
        tagged = validate(orders, ORDERS, lambda fk: keys, settle=True, **options)
        lazy = validate(orders, ORDERS, lambda fk: keys, **options)
        assert tagged.exceptAll(lazy).isEmpty() and lazy.exceptAll(tagged).isEmpty()
        tagged.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out


EDGE_ROWS = [
    (1, 1, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", "accepted"),
    (2, 1, None, "", Decimal("10.00"), "5/3/2020", "accepted"),
    (3, 1, "FF", "2-HIGH", Decimal("10.00"), "05/03/2020", "length"),
    (3, 1, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", "accepted"),
    (4, 1, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", "duplicate_key"),
    (4, 1, "X", "2-HIGH", Decimal("10.00"), "05/03/2020", "duplicate_key"),
    (None, 1, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", "null_key"),
    (None, 1, "O", "2-HIGH", Decimal("10.00"), "05/03/2020", "null_key"),
    (5, 1, "F", "2-HIGH", Decimal("10.00"), "31/02/2020", "check:ck_date"),
    (6, 1, "X", "2-HIGH", Decimal("10.00"), "05/03/2020", "check:ck_status"),
    (7, 1, "F", "2-HIGH", None, "05/03/2020", "check:ck_total"),
    (8, -1, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", FK),
    (9, None, "F", "2-HIGH", Decimal("10.00"), "05/03/2020", FK),
    (10, 1, "F", "Ã" * 15, Decimal("10.00"), "05/03/2020", "accepted"),
]
EDGE_SCHEMA = "order_id bigint, cust_id bigint, status string, priority string, total decimal(12,2), order_date string, expected string"


def _edge(spark, **options):
    df = spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)
    keys = spark.createDataFrame([(1,), (2,)], "c_custkey bigint")
    tagged = validate(df, ORDERS, lambda fk: keys, carry=["expected", "order_id"], **options)
    return {(r["src_order_id"], r["src_expected"]): r["outcome"] for r in tagged.collect()}


def test_edge_rows(spark):
    got = _edge(spark)
    assert all(v == exp for (_, exp), v in got.items()), got


def test_edge_options(spark):
    assert _edge(spark, unknown="accept")[(7, "check:ck_total")] == "accepted"
    assert _edge(spark, nulls="accept")[(9, FK)] == "accepted"
    assert _edge(spark, unit="bytes")[(10, "accepted")] == "length"


def test_text_numbers_and_defaults(spark):
    rows = [(1, "abc"), (2, "12345678901.00"), (3, "5.5"), (4, " "), (5, None)]
    df = spark.createDataFrame(rows, "order_id bigint, total string").withColumns({
        "cust_id": F.lit(1).cast("bigint"), "status": F.lit("F"), "priority": F.lit(None).cast("string"),
        "order_date": F.lit("01/01/2020")})
    keys = spark.createDataFrame([(1,)], "c_custkey bigint")
    tagged = validate(df, ORDERS, lambda fk: keys)
    got = {int(r["order_id"]): (r["outcome"], r["total"], r["priority"], r["channel"]) for r in tagged.collect()}
    assert got[1][0] == "type" and got[1][1] is None
    assert got[2][0] == "length"
    assert got[3] == ("accepted", Decimal("5.50"), "3-MEDIUM", "LEGACY")
    assert got[4][0] == "check:ck_total" and got[5][0] == "check:ck_total"


def test_empty_input_and_empty_parent(spark):
    df = spark.createDataFrame([], EDGE_SCHEMA).drop("expected")
    keys = spark.createDataFrame([], "c_custkey bigint")
    assert validate(df, ORDERS, lambda fk: keys).count() == 0
    one = spark.createDataFrame([EDGE_ROWS[0][:6]], EDGE_SCHEMA.rsplit(",", 1)[0])
    assert [r["outcome"] for r in validate(one, ORDERS, lambda fk: keys).collect()] == [FK]


def test_contract_without_rules(spark):
    bare = TableContract("T", (ColumnSpec("a", TEXT, 1), ColumnSpec("b", NUMBER, 2)))
    df = spark.createDataFrame([("x", 1), (None, None), ("x", 1)], "a string, b bigint")
    assert [r["outcome"] for r in validate(df, bare).collect()] == ["accepted"] * 3


def test_properties(spark, data_dir):
    """Accepted plus rejected is the input; accepted rows validate again with no rejection;
    repeating parent rows and repartitioning the input change nothing."""
    orders = staged_orders(spark.read.parquet(str(data_dir / "sf0.001" / "orders.parquet")))
    customer = spark.read.parquet(str(data_dir / "sf0.001" / "customer.parquet"))
    keys = key_set(customer, ["c_custkey"])
    tagged = validate(orders, ORDERS, lambda fk: keys)
    base = sorted((r["outcome"], r["n_rows"]) for r in rejection_funnel(tagged).collect())
    assert sum(n for _, n in base) == orders.count()
    accepted = tagged.filter(F.col("outcome") == "accepted").drop("outcome")
    again = validate(accepted, ORDERS, lambda fk: keys)
    assert again.filter(F.col("outcome") != "accepted").count() == 0
    doubled = customer.unionByName(customer)
    tagged2 = validate(orders.repartition(7), ORDERS, lambda fk: key_set(doubled, ["c_custkey"]))
    assert sorted((r["outcome"], r["n_rows"]) for r in rejection_funnel(tagged2).collect()) == base


def test_plan_has_no_python_or_nested_loops(spark, data_dir):
    orders = staged_orders(spark.read.parquet(str(data_dir / "sf0.001" / "orders.parquet")))
    customer = spark.read.parquet(str(data_dir / "sf0.001" / "customer.parquet"))
    tagged = validate(orders, ORDERS, lambda fk: key_set(customer, ["c_custkey"]))
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
