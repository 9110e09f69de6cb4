"""Connected components, repeated merges and times that no clock change moves."""

from pyspark.sql import functions as F

from loadgate.functions.dates import legacy_timestamp
from loadgate.operators.components import connected_components
from loadgate.operators.versions import upsert_batches


def test_a_long_chain_is_one_component(spark):
    links = spark.range(200).select("id", (F.col("id") + 1).alias("next")).union(spark.range(1).selectExpr("500L", "501L"))
    found = connected_components(links.union(links.limit(3))).groupBy("component").count().collect()
    assert sorted(map(tuple, found)) == [(0, 201), (500, 2)]
    assert connected_components(links.limit(0)).count() == 0


def test_merging_goes_on_from_the_last_version(spark, tmp_path):
    rows = [(1, "01/02/2024 10:00:00", 1, "a"), (2, "01/02/2024 10:00:00", 1, "b"), (1, "05/02/2024 10:00:00", 2, "c"),
            (3, "06/02/2024 10:00:00", 3, "d")]
    source = spark.createDataFrame(rows, "id int, changed string, batch int, v string").withColumn(
        "exported", F.expr("timestamp_ntz'2024-03-01 00:00:00'"))
    merge = lambda df, folder: sorted((r["id"], r["v"]) for r in upsert_batches(
        spark, df, f"{tmp_path}/{folder}", ["id"], "changed", "exported", "batch").collect())
    assert merge(source, "once") == [(1, "c"), (2, "b"), (3, "d")]
    merge(source.where("batch < 3"), "steps")
    assert merge(source.where("batch = 3"), "steps") == merge(source.where("batch = 1"), "steps") == merge(source, "once")


def test_a_merge_writes_a_delta_and_now_and_then_a_table(spark, tmp_path):
    def source(batch, ids):
        return spark.createDataFrame([(i, f"0{batch}/02/2024 10:00:00", batch) for i in ids], "id int, changed string, batch int").withColumn(
            "exported", F.expr("timestamp_ntz'2024-03-01 00:00:00'"))

    def merge(rows):
        table = upsert_batches(spark, rows, str(tmp_path), ["id"], "changed", "exported", "batch", max_deltas=3)
        return dict(table.select("id", "batch").collect())

    def rows_in(pattern):
        folder, = tmp_path.glob(pattern)
        return spark.read.parquet(str(folder)).count()

    want = dict.fromkeys(range(100), 1)
    assert merge(source(1, range(100))) == want
    for batch in (2, 3, 4):
        want |= {batch: batch}
        assert merge(source(batch, [batch])) == want
    assert rows_in("v000002-on-000000-*") == 1 and rows_in("v000005-table-*") == 100
    # A made-up table without rows stands for one that a stopped job left half written.
    whole, = tmp_path.glob("v000005-table-*")
    spark.read.parquet(str(whole)).limit(0).write.parquet(f"{tmp_path}/v000006-table-stopped")
    assert merge(source(5, [5])) == want | {5: 5}
    assert merge(source(6, [6])) == want | {5: 5, 6: 6}


def test_times_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # has no 00:30 on that day
    try:
        rows = spark.createDataFrame([("15/10/2017 00:30:00",), ("31/02/2017 00:30:00",), ("x",), (None,)], "t string")
        assert [r[0] for r in rows.select(legacy_timestamp(F.col("t")).cast("string")).collect()] == ["2017-10-15 00:30:00", None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
