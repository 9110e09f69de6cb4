"""People registered twice, and masked copies of the exports."""

import re

import pytest
from pyspark.sql import functions as F

from loadgate.functions.masks import mask_number, mask_text
from loadgate.operators.people import replaced_codes, with_kept_codes
from loadgate.plans import jobs
from loadgate.sources.tables import parquet_tables

from _compare import duck, same_result


def test_codes_are_merged_through_shared_documents(spark):
    # Made-up documents: 5-3 and 3-9 share one each, 7 stands alone, 4 has no digit.
    people = spark.createDataFrame(
        [(5, "11-1"), (3, "111"), (3, "222"), (9, "2.22"), (9, "2.22"), (7, "333"), (4, "--"), (2, None), (None, "333")],
        "cd_pessoa bigint, nr_cpf_cnpj string")
    replaced = replaced_codes(people)
    assert sorted(map(tuple, replaced.collect())) == [(5, 3), (9, 3)]
    rows = spark.createDataFrame([(1, 9), (2, 3), (3, None), (4, 9)], "id int, cd_pessoa bigint")
    assert sorted(map(tuple, with_kept_codes(rows, replaced).collect())) == [(1, 3), (2, 3), (3, None), (4, 3)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_merged_tables_hold_no_replaced_code(spark, data_dir, tmp_path, data):
    folder, output = str(data_dir / data), str(tmp_path / "merged")
    report = jobs.merge_duplicate_people(spark, folder, output)
    same, why = same_result(duck(folder), jobs.MERGE_DUPLICATE_PEOPLE_SQL, report)
    assert same, why
    old, new = parquet_tables(spark, folder), parquet_tables(spark, output)
    assert replaced_codes(new("src_people")).isEmpty()
    for name in ("src_addresses", "src_providers", "src_members"):
        assert new(name).join(report, "cd_pessoa").isEmpty()
        assert new(name).drop("cd_pessoa").exceptAll(old(name).drop("cd_pessoa")).isEmpty()
        assert new(name).count() == old(name).count()


def test_masked_numbers_never_meet_and_never_stay(spark):
    for digits in (1, 2, 3, 4):
        numbers = spark.range(10 ** digits).select(F.lpad(F.col("id").cast("string"), digits, "0").alias("n"))
        pairs = numbers.select("n", mask_number(F.col("n"), "a").alias("m")).collect()
        assert {m for _, m in pairs} == {n for n, _ in pairs}
        assert all(n != m for n, m in pairs)


def test_masks_keep_the_shape_of_a_value(spark):
    # Made-up values in the forms that exports use.
    values = ["123.456.789-01", "12345678901", "", None, "n/a", "José D'Ávila 1200\nß 漢", "x" * 300, "7" * 90, " 5 "]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    got = rows.select("v", mask_number(F.col("v"), "a"), mask_number(F.col("v"), "b"), mask_text(F.col("v"), "a")).collect()

    def shape(text, letters):
        text = re.sub("[0-9]", "0", text)
        return re.sub(r"[^\W\d_]", "x", text) if letters else text

    for v, number, other, text in got:
        if v is None:
            assert number is other is text is None
            continue
        assert shape(number, False) == shape(v, False) and shape(text, True) == shape(v, True)
        assert all(a != b for a, b in zip(v, text) if a.isalnum())
        assert (number != v and number != other) or not re.search("[0-9]", v) or len(v) < 5
    assert re.sub(r"\D", "", got[0][1]) == got[1][1]


def test_a_masked_copy_loads_like_the_exports(spark, data_dir, tmp_path):
    folder, output = str(data_dir / "sf0.001"), str(tmp_path / "masked")
    jobs.masked_test_copy(spark, folder, "made up", output)
    for path in (data_dir / "sf0.001").glob("*.parquet"):
        if not (tmp_path / "masked" / path.name).exists():
            (tmp_path / "masked" / path.name).symlink_to(path)

    def counts(source, job):
        return sorted(map(tuple, job(spark, source).drop("logged_at").collect()), key=repr)

    for job in (jobs.load_related_tables, jobs.load_member_cards):
        assert counts(output, job) == counts(folder, job)
    old, new = parquet_tables(spark, folder)("src_people"), parquet_tables(spark, output)("src_people")
    assert old.join(new, ["cd_pessoa", "nm_pessoa"]).where("length(nm_pessoa) > 9").isEmpty()
