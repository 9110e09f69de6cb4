"""Jobs without a fixed SQL statement: checked by round trips, brute force or tolerances."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadgate.operators import matching, versions
from loadgate.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def test_reject_export_round_trip(spark, folder):
    messages = jobs.reject_export(spark, folder).collect()
    tagged = jobs.validate_table(spark, folder).filter(F.col("outcome") != "accepted")
    assert len(messages) == tagged.count()
    assert {m["table_name"] for m in messages} == {"MEMBERS"} and {m["run_no"] for m in messages} == {10}

    def key(d):
        return tuple(str(d.get(c)) for c in ("CD_BENEFICIARIO", "CD_CARTEIRA", "DT_INCLUSAO", "IE_SITUACAO"))

    from_json = sorted((m["outcome"],) + key(json.loads(m["row_json"])) for m in messages)
    expected = []
    for r in tagged.collect():
        d = {k: (None if v is None else (int(v) if isinstance(v, Decimal) else str(v))) for k, v in r.asDict().items()}
        expected.append((r["outcome"],) + key({k: v for k, v in d.items() if v is not None}))
    assert from_json == sorted(expected)
    assert not any(":null" in m["row_json"].replace(" ", "") for m in messages)


def test_reject_samples(spark, folder):
    samples = jobs.reject_samples(spark, folder)
    funnel = {r["outcome"]: r["n_rows"] for r in jobs.rejection_funnel(spark, folder).collect()}
    got = {r["outcome"]: r["n"] for r in samples.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {o: min(20, n) for o, n in funnel.items() if o != "accepted"}
    cols = ["outcome", "CD_BENEFICIARIO", "CD_CARTEIRA"]
    tagged = jobs.validate_table(spark, folder).groupBy(*cols).count().toDF("o", "b", "c", "count")
    picked = samples.groupBy(*cols).count().withColumnRenamed("count", "k")
    cond = (picked["outcome"] == tagged["o"]) & picked["CD_BENEFICIARIO"].eqNullSafe(tagged["b"]) \
        & picked["CD_CARTEIRA"].eqNullSafe(tagged["c"])
    joined = picked.join(tagged, cond, "left")
    assert joined.filter(F.col("count").isNull() | (F.col("k") > F.col("count"))).count() == 0


def test_merge_is_idempotent(spark, folder):
    members = spark.read.parquet(f"{folder}/src_members.parquet")
    args = dict(changed_at="dt_atualizacao", exported_at="exported_at", batch="export_batch")
    batch = members.filter(F.col("export_batch") == 3)
    once = versions.merge_batch(None, batch, ["cd_beneficiario"], **args)
    twice = versions.merge_batch(once, batch, ["cd_beneficiario"], **args)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_late_row_never_wins(spark):
    # made-up member versions for the test
    rows = [(1, "02/01/2024 10:00:00", "2024-09-09 00:00:00", 2, "new"),
            (1, "01/01/2024 10:00:00", "2024-09-16 00:00:00", 3, "late"),
            (1, "junk", "2024-09-30 00:00:00", 5, "unreadable")]
    df = spark.createDataFrame(rows, "k bigint, dt string, ts string, b int, v string") \
        .withColumn("ts", F.to_timestamp_ntz("ts"))
    got = versions.latest_versions(df, ["k"], "dt", "ts", "b", count_as="n").collect()
    assert [(r["v"], r["n"]) for r in got] == [("new", 3)]


def test_approximate_profiles_within_tolerance(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    approx = {r["table_name"]: r for r in jobs.approx_distinct_keys(spark, folder).collect()}
    for name in jobs.SOURCES:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        first = df.columns[0]
        exact = df.select(first).filter(F.col(first).isNotNull()).distinct().count()
        assert approx[name]["n_rows"] == df.count()
        assert abs(approx[name]["approx_distinct"] - exact) <= 0.05 * exact
    q = {(r["table_name"], r["column_name"]): r for r in jobs.approx_text_length_quantiles(spark, folder).collect()}
    people = spark.read.parquet(f"{folder}/src_people.parquet")
    lengths = sorted(r[0] for r in people.select(F.length("nm_pessoa")).filter("1 is not null").collect() if r[0] is not None)
    n = len(lengths)
    row = q[("src_people", "nm_pessoa")]
    assert row["n_values"] == n
    for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        lo = lengths.index(row[col]) if row[col] in lengths else -1
        hi = n - 1 - lengths[::-1].index(row[col]) if row[col] in lengths else -1
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_person_clusters_match_brute_force(spark):
    # made-up people for the test: same person with accents, case and punctuation changed
    rows = [
        (1, "José da Silva", "123.456.789-01", "01/02/1980", "Maria"),
        (2, "JOSE DA SILVA", "12345678901", "01/02/1980", "MARIA"),
        (3, "José da Silva", None, "1/2/1980", "maria"),
        (4, "Ana Souza", "98765432100", "03/04/1990", None),
        (5, "Ana Souza", "00000000000", "05/06/1991", None),
        (6, "Pedro Lima", "00000000000", "07/08/1970", None),
        (7, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "cd_pessoa bigint, nm_pessoa string, nr_cpf_cnpj string, dt_nascimento string, nm_mae string")
    got = {r["cd_pessoa"]: (r["cluster_id"], r["n_codes"]) for r in matching.person_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_people_match_despite_misspelt_names_but_not_by_document_alone(spark):
    # made-up people for the test
    rows = [
        (1, "Marcos Pereira", None, "01/02/1980", "Lúcia Pereira"), (2, "Markos Pereira", None, "1/2/1980", "LUCIA PEREIRA"),
        (3, "Tereza Souza", "12345678901", None, None), (4, "Teresa Sousa", "123.456.789-01", None, None),
        (5, "Paulo Andrade", "12345678901", "03/04/1990", None),  # somebody else with the same document
        (6, "Beatriz Ramos", "98765432100", None, None), (7, "Beatris Raimos", "98765432100", None, None),
        (8, "Mario Dias", None, "05/06/2001", "Rosa Dias"), (9, "Maria Dias", None, "05/06/2001", "Rosa Dias"),  # twins
        (10, "Jorge Nunes", "11122233344", None, None), (11, "Jarge Nunes", "11122233344", None, None),
        (None, "Jorge Nunes", "11122233344", None, None),
    ]
    df = spark.createDataFrame(rows, "cd_pessoa bigint, nm_pessoa string, nr_cpf_cnpj string, dt_nascimento string, nm_mae string")
    got = {r["cd_pessoa"]: r["cluster_id"] for r in matching.person_clusters(df).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 6: 6, 7: 6, 10: 10, 11: 10}


def test_a_document_shared_by_many_people_joins_only_equal_names(spark):
    people = spark.range(3000).select(
        F.col("id").alias("cd_pessoa"), F.when(F.col("id") % 3 == 0, "Ana Lima").otherwise(
            F.translate(F.concat(F.lit("P"), F.col("id").cast("string"), F.lit(" "), F.reverse(F.col("id").cast("string"))),
                        "0123456789", "BCDFGJLMNR")).alias("nm_pessoa"),
        F.lit("12345678901").alias("nr_cpf_cnpj"), F.lit("").alias("dt_nascimento"), F.lit(None).cast("string").alias("nm_mae"))
    found = matching.person_clusters(people).where("cd_pessoa % 3 = 0").agg(F.count("*"), F.max("cluster_id")).first()
    assert tuple(found) == (1000, 0)


def test_profiles_report_empty_exports_and_columns_without_values(spark):
    from loadgate.contract import DATE, TEXT, ColumnSpec, TableContract
    from loadgate.operators import profiling

    rows = spark.createDataFrame([(None, "1/2/2020"), (None, "x")], "a string, d string")
    tables = {"empty": rows.limit(0), "full": rows}
    profile = {tuple(r)[:2]: tuple(r)[2:] for r in profiling.column_profile(tables).collect()}
    assert profile == {("empty", "a"): (0, 0, 0, 0, None), ("empty", "d"): (0, 0, 0, 0, None),
                       ("full", "a"): (2, 2, 0, 0, None), ("full", "d"): (2, 0, 0, 2, 8)}
    lengths = {tuple(r)[:2]: tuple(r)[2:4] for r in profiling.approx_text_length_quantiles(tables).collect()}
    assert lengths == {("empty", "a"): (0, None), ("empty", "d"): (0, None), ("full", "a"): (0, None), ("full", "d"): (2, 1)}
    contract = TableContract("T", (ColumnSpec("A", TEXT, 1, length=2), ColumnSpec("D", DATE, 2)))
    sources = {name: (df, contract) for name, df in tables.items()}
    assert sorted(map(tuple, profiling.date_quality(sources).collect())) == [("empty", "D", 0, 0, 0), ("full", "D", 0, 1, 1)]
    assert sorted(map(tuple, profiling.width_report(sources).collect())) == [("empty", "A", 2, None, 0), ("full", "A", 2, None, 0)]


def test_profile_sends_values_without_names(spark):
    """Two exports share column names and values, rows repeat, and numbers have no text length."""
    from loadgate.operators import profiling

    a = spark.createDataFrame([(1, "x"), (2, " "), (2, " "), (3, None)], "id bigint, t string")
    profile = profiling.column_profile({"a": a, "b": a.where("id <> 2")})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in profile.collect()} == {
        ("a", "id"): (4, 0, 0, 3, None), ("a", "t"): (4, 1, 2, 2, 1), ("b", "id"): (2, 0, 0, 2, None), ("b", "t"): (2, 1, 0, 1, 1)}
    assert sorted(map(tuple, profiling.key_candidates({"a": a, "b": a.where("id <> 2")}).collect())) == [("b", "id")]
    plan = profile._jdf.queryExecution().sparkPlan().toString().splitlines()
    grouped = [line for line in plan if "HashAggregate" in line and "value" in line.split("functions")[0]]
    assert grouped and not any("_name" in line for line in grouped)


def test_width_report_counts_blanks_with_their_length(spark):
    from loadgate.contract import TEXT, ColumnSpec, TableContract
    from loadgate.operators.profiling import width_report

    contract = TableContract("T", (ColumnSpec("A", TEXT, 1, length=2), ColumnSpec("B", TEXT, 2, length=2, default_sql="'Z'")))
    df = spark.createDataFrame([("    ", "   "), ("abc", None), (None, "xyz")], "a string, b string")
    got = {r["column_name"]: (r["max_length"], r["n_over"]) for r in width_report({"T": (df, contract)}).collect()}
    assert got == {"A": (4, 2), "B": (3, 1)}
