"""CSV round trips with awkward text, CHECK classification and unresolvable rules."""

import pytest
from pyspark.sql import functions as F

from loadgate.contract import Check
from loadgate.operators.rules import attach_checks, check_accept, domain_check, value_list_column

# Made-up export rows for the test: quotes, delimiters, a line break, blanks, a decomposed accent.
ROWS = [
    (1, 'Ana "Zica" Souza', " padded ", "a,b;c", "José"),
    (2, "line\nbreak", "", None, "plain"),
    (3, None, "   ", "x", ""),
    (4, "007", "'quoted'", ";", "semi;colon"),
]
SCHEMA = "id bigint, name string, blank string, punct string, accent string"


def test_value_list_classification():
    assert value_list_column("SG_UF IN ('AC','AL')") == "SG_UF"
    assert value_list_column('"SG_UF" in (\'A\', \'B\')') == "SG_UF"
    assert value_list_column("QT IN (1, 2, -3.5)") == "QT"
    assert value_list_column("SG_UF NOT IN ('AC')") is None
    assert value_list_column("UPPER(SG_UF) IN ('AC')") is None
    assert value_list_column("A IN ('X') OR B = 1") is None
    assert value_list_column("A IN (SELECT 1)") is None


def test_value_list_null_passes_but_compound_unknown_fails(spark):
    df = spark.createDataFrame([(None, 1), ("X", 1), ("A", None), ("a", 1)], "c string, n int")
    rules = [Check("ck_list", "c IN ('A','B')"), Check("ck_cmp", "n > 0")]
    got = sorted(map(tuple, check_accept(df, rules).collect()), key=repr)
    assert got == [(None, 1)]
    passes = [r[0] for r in df.select(domain_check("c", ["A", "B"])).collect()]
    assert passes == [True, False, True, False]


def test_unresolvable_check_names_the_rule(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="CK_MISSING"):
        attach_checks(df, [Check("CK_OK", "a > 0"), Check("CK_MISSING", "NO_SUCH_COLUMN > 0")])


def test_quoted_names_are_columns(spark):
    df = spark.createDataFrame([(None,), ("x",)], "NM string")
    kept = check_accept(df, [Check("NN", '"NM" IS NOT NULL')]).collect()
    assert [r[0] for r in kept] == ["x"]
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") in ("false", None)
    assert df.select(F.lit(1)).count() == 2


def test_checks_do_not_depend_on_ansi_mode(spark):
    checks = [Check("CK_A", '"NM" IS NOT NULL'), Check("CK_B", "TX > 0 AND 100 >= tx"), Check("CK_C", "NM <> 'say \"TX\" > 1'")]
    rows = [("x", "5"), (None, "5"), ("x", "abc"), ("x", "1.5"), ('say "TX" > 1', "5"), ("x", "-1"), ("x", "200"), ("x", None)]
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            df = spark.createDataFrame(rows, "NM string, TX string")
            assert sorted(map(tuple, check_accept(df, checks).collect())) == [("x", "1.5"), ("x", "5")]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
