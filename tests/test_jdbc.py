"""JDBC sources and targets, against in-memory Derby running inside the Spark JVM (no server)."""

import uuid

from pyspark.sql import functions as F

from loadgate.plans.load import load_related_tables
from loadgate.plans.schema import Schema
from loadgate.session import work_folder
from loadgate.sources import jdbc
from loadgate.sources.tables import ParquetTargets

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_partitioned_read_and_append_twice(spark, data_dir):
    url = _url()
    munic = spark.read.parquet(str(data_dir / "sf0.001" / "src_municipalities.parquet"))
    jdbc.jdbc_append(munic, url, "M", DERBY)
    back = jdbc.jdbc_table_scan(spark, url, "M", DERBY, '"cd_munic"', num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.select(*munic.columns).collect()), key=repr) == \
        sorted(map(tuple, munic.collect()), key=repr)
    jdbc.jdbc_append(munic, url, "M", DERBY)
    assert jdbc.jdbc_table_scan(spark, url, "M", DERBY).count() == 2 * munic.count()


def test_schema_load_into_jdbc_targets_matches_parquet(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    db = jdbc.JdbcTargets(spark, _url(), DERBY)
    files = ParquetTargets(spark, work_folder(spark, "t-files"))
    a = load_related_tables(Schema.from_folder(spark, folder), db, 10).audit
    b = load_related_tables(Schema.from_folder(spark, folder), files, 10).audit
    key = lambda df: sorted((r[0], r[1], r[2], r[4]) for r in df.collect())
    assert key(a) == key(b)
    log = db.read(db.LOG)
    assert key(log.select("table_name", "stage", "rule", "parent_table", "n_rows")) == key(a)
    loaded = {r["table_name"]: r["n_rows"] for r in a.filter(F.col("stage") == "loaded").collect()}
    assert {t: db.read(t).count() for t in loaded} == loaded


def test_catalog_read_from_database_views(spark, data_dir):
    from loadgate.sources.catalog import Catalog

    folder = str(data_dir / "sf0.001")
    url = _url()
    cols = spark.read.parquet(f"{folder}/dict_columns.parquet")
    rules = spark.read.parquet(f"{folder}/dict_constraints.parquet")
    # Dictionary views as a database would expose them: upper-case column names.
    text = "OWNER VARCHAR(30), TABLE_NAME VARCHAR(30)"
    jdbc.jdbc_append(cols.toDF(*[c.upper() for c in cols.columns]), url, "ALL_TAB_COLUMNS",
                     dict(DERBY, createTableColumnTypes=text + ", COLUMN_NAME VARCHAR(30), DATA_TYPE VARCHAR(30)"))
    jdbc.jdbc_append(rules.toDF(*[c.upper() for c in rules.columns]), url, "ALL_CONSTRAINTS",
                     dict(DERBY, createTableColumnTypes=text + ", CONSTRAINT_NAME VARCHAR(30), CONSTRAINT_TYPE VARCHAR(1), STATUS VARCHAR(10)"))
    from_db = Catalog.from_jdbc(spark, url, DERBY, "HEALTHREG")
    from_files = Schema.from_folder(spark, folder).catalog
    for spec in Schema.from_folder(spark, folder).specs:
        assert from_db.contract(spec) == from_files.contract(spec)
