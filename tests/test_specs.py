"""Spec checks and load order."""

from loadgate.plans import jobs
from loadgate.plans.specs import load_order


def test_spec_lint(spark, data_dir):
    got = {(r[0], r[1]) for r in jobs.spec_lint(spark, str(data_dir / "sf0.001")).collect()}
    assert ("src_cooperatives", "unknown_key:primary_kee") in got
    assert ("src_member_cards", "fk_length_mismatch:MEMBERS") in got
    assert ("src_member_cards", "unknown_column:MEMBER_CARDS.CD_BENEFICIARIO") in got
    assert not any(src == "src_members" for src, _ in got)


def test_load_order(spark, data_dir):
    got = {r[0]: r[1] for r in jobs.load_order(spark, str(data_dir / "sf0.001")).collect()}
    assert got == {"MUNICIPALITIES": 0, "PLANS": 0, "PEOPLE": 0, "COOPERATIVES": 1, "ADDRESSES": 1,
                   "PROVIDERS": 2, "CONTRACTS": 2, "MEMBERS": 3}


def test_load_order_cycle(spark):
    def spec(target, parents):
        fks = ", ".join(f'{{"parent_table": "{p}", "child_columns": ["X"], "parent_columns": ["X"]}}' for p in parents)
        return (f"src_{target.lower()}", target, 1, True, f'{{"target_table": "{target}", "foreign_keys": [{fks}]}}')

    specs = spark.createDataFrame(
        [spec("A", []), spec("B", ["A", "C"]), spec("C", ["B"]), spec("D", ["A"]), spec("E", ["ELSEWHERE"])],
        "source_table string, target_table string, load_group int, enabled boolean, spec_json string",
    )
    got = {r[0]: r[1] for r in load_order(specs).collect()}
    assert got == {"A": 0, "B": None, "C": None, "D": 1, "E": 0}


def test_load_order_cycle_matches_sql(spark):
    import duckdb
    import pandas as pd

    from loadgate.plans.jobs import LOAD_ORDER_SQL

    def spec(target, parents):
        fks = ", ".join(f'{{"parent_table": "{p}", "child_columns": ["X"], "parent_columns": ["X"]}}' for p in parents)
        return (f"src_{target.lower()}", target, 1, True, f'{{"target_table": "{target}", "foreign_keys": [{fks}]}}')

    rows = [spec("A", []), spec("B", ["A", "C"]), spec("C", ["B"]), spec("D", ["A"]), spec("F", ["D", "A"]),
            spec("G", ["C"])]
    cols = ["source_table", "target_table", "load_group", "enabled", "spec_json"]
    load_specs = pd.DataFrame(rows, columns=cols)
    con = duckdb.connect()
    con.register("load_specs", load_specs)
    want = {r[0]: r[1] for r in con.sql(LOAD_ORDER_SQL).fetchall()}
    got = {r[0]: r[1] for r in load_order(spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["string", "string", "int", "boolean", "string"])))).collect()}
    assert got == want == {"A": 0, "B": None, "C": None, "D": 1, "F": 2, "G": None}
