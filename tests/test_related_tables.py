"""A whole schema load on another schema: one rejected parent row takes its descendants along."""

import json

import pytest

from loadgate.plans.load import load_related_tables
from loadgate.plans.schema import Schema
from loadgate.session import work_folder
from loadgate.sources.catalog import Catalog, read_specs
from loadgate.sources.tables import ParquetTargets, parquet_tables

OWNER = "APP"

# (table, column, type, width, precision, scale)
COLUMNS = [
    ("REGION", "R_REGIONKEY", "NUMBER", 22, None, 0), ("REGION", "R_NAME", "VARCHAR2", 40, None, None),
    ("NATION", "N_NATIONKEY", "NUMBER", 22, None, 0), ("NATION", "N_NAME", "VARCHAR2", 40, None, None),
    ("NATION", "N_REGIONKEY", "NUMBER", 22, None, 0),
    ("CUSTOMER", "C_CUSTKEY", "NUMBER", 22, None, 0), ("CUSTOMER", "C_NAME", "VARCHAR2", 40, None, None),
    ("CUSTOMER", "C_NATIONKEY", "NUMBER", 22, None, 0), ("CUSTOMER", "C_ACCTBAL", "NUMBER", 22, 15, 2),
    ("SUPPLIER", "S_SUPPKEY", "NUMBER", 22, None, 0), ("SUPPLIER", "S_NAME", "VARCHAR2", 40, None, None),
    ("SUPPLIER", "S_NATIONKEY", "NUMBER", 22, None, 0),
    ("ORDERS", "O_ORDERKEY", "NUMBER", 22, None, 0), ("ORDERS", "O_CUSTKEY", "NUMBER", 22, None, 0),
    ("ORDERS", "O_TOTALPRICE", "NUMBER", 22, 15, 2), ("ORDERS", "O_ORDERDATE", "DATE", 7, None, None),
    ("LINEITEM", "L_ORDERKEY", "NUMBER", 22, None, 0), ("LINEITEM", "L_PARTKEY", "NUMBER", 22, None, 0),
    ("LINEITEM", "L_SUPPKEY", "NUMBER", 22, None, 0), ("LINEITEM", "L_LINENUMBER", "NUMBER", 22, None, 0),
    ("LINEITEM", "L_QUANTITY", "NUMBER", 22, 15, 2),
    ("PART", "P_PARTKEY", "NUMBER", 22, None, 0),
]


def fk(parent, child, parent_col):
    return {"parent_table": parent, "child_columns": [child], "parent_columns": [parent_col]}


SPECS = [
    ("region", "REGION", 1, {"primary_key": "R_REGIONKEY"}),
    ("nation", "NATION", 2, {"primary_key": "N_NATIONKEY", "foreign_keys": [fk("REGION", "N_REGIONKEY", "R_REGIONKEY")]}),
    ("customer", "CUSTOMER", 3, {"primary_key": "C_CUSTKEY", "foreign_keys": [fk("NATION", "C_NATIONKEY", "N_NATIONKEY")]}),
    ("supplier", "SUPPLIER", 3, {"primary_key": "S_SUPPKEY", "foreign_keys": [fk("NATION", "S_NATIONKEY", "N_NATIONKEY")]}),
    ("orders", "ORDERS", 4, {"primary_key": "O_ORDERKEY", "foreign_keys": [fk("CUSTOMER", "O_CUSTKEY", "C_CUSTKEY")]}),
    ("lineitem", "LINEITEM", 5, {"foreign_keys": [fk("ORDERS", "L_ORDERKEY", "O_ORDERKEY"),
                                                 fk("SUPPLIER", "L_SUPPKEY", "S_SUPPKEY"),
                                                 fk("PART", "L_PARTKEY", "P_PARTKEY")]}),
]

EXPECTED = {
    "sf0.001": {"REGION": 4, "NATION": 20, "CUSTOMER": 117, "SUPPLIER": 8, "ORDERS": 1196, "LINEITEM": 3872},
    "sf0.01": {"REGION": 4, "NATION": 20, "CUSTOMER": 1214, "SUPPLIER": 87, "ORDERS": 12117, "LINEITEM": 41948},
}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_rejected_region_cascades(spark, data_dir, sf):
    folder = str(data_dir / sf)
    dict_columns = spark.createDataFrame(
        [(OWNER, t, c, i, ty, w, p, s, "Y", None) for i, (t, c, ty, w, p, s) in enumerate(COLUMNS)],
        "owner string, table_name string, column_name string, column_id int, data_type string, data_length bigint, "
        "data_precision int, data_scale int, nullable string, data_default string",
    )
    dict_constraints = spark.createDataFrame(
        [(OWNER, "REGION", "C_REGION_NOT_ZERO", "C", '"R_REGIONKEY" <> 0', "ENABLED")],
        "owner string, table_name string, constraint_name string, constraint_type string, "
        "search_condition string, status string",
    )
    load_specs = spark.createDataFrame(
        [(src, tgt, g, True, json.dumps(dict(spec, target_table=tgt, delimiter=","))) for src, tgt, g, spec in SPECS],
        "source_table string, target_table string, load_group int, enabled boolean, spec_json string",
    )
    tables = parquet_tables(spark, folder)
    schema = Schema(spark, tables, Catalog(dict_columns, dict_constraints, OWNER), read_specs(load_specs))
    targets = ParquetTargets(spark, work_folder(spark, "t-tpch"))
    targets.append(tables("part").select("p_partkey"), "PART")  # a parent already in the target
    run = load_related_tables(schema, targets, 1)
    loaded = {r["table_name"]: r["n_rows"] for r in run.audit.filter("stage = 'loaded'").collect()}
    assert loaded == EXPECTED[sf]
    assert {t: targets.read(t).count() for t in loaded} == EXPECTED[sf]
