import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.functions.dates import legacy_date, legacy_timestamp
from loadgate.functions.numbers import number_text_status, parse_number_text
from loadgate.functions.text import is_blank, sql_literal_text


def test_legacy_date_rules(spark):
    rows = [
        ("05/03/2020", dt.date(2020, 3, 5)),
        ("5/3/2020", dt.date(2020, 3, 5)),
        (" 05/03/2020 00:00:00 ", dt.date(2020, 3, 5)),
        ("29/02/2020", dt.date(2020, 2, 29)),
        ("31/02/2019", None),
        ("00/00/0000", None),
        ("2020-03-05", None),
        ("05/03/20", None),
        ("n/a", None),
        ("", None),
        ("05/03/2020x", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want date")
    got = df.select("want", legacy_date(F.col("s")).alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got), got


def test_legacy_timestamp(spark):
    df = spark.createDataFrame([("12/10/2024 03:14:24",), ("12/10/2024",), (None,), ("1/2/2024 9:05:00",)], "s string")
    got = [r[0] for r in df.select(legacy_timestamp(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 10, 12, 3, 14, 24), None, None, dt.datetime(2024, 2, 1, 9, 5)]


def test_number_text(spark):
    dtype = T.DecimalType(10, 2)
    rows = [("626.35", Decimal("626.35"), "ok"), (" 12.345 ", Decimal("12.35"), "ok"),
            ("-0.005", Decimal("-0.01"), "ok"), ("626,35", None, "type"), ("R$ 1.234,50", None, "type"),
            ("123456789", None, "length"), ("99999999.995", None, "length"), ("", None, "null"),
            ("   ", None, "null"), (None, None, "null"), ("1.", None, "type"), ("+7", Decimal("7.00"), "ok")]
    df = spark.createDataFrame(rows, "s string, v decimal(10,2), st string")
    got = df.select("v", "st", parse_number_text(F.col("s"), dtype).alias("gv"),
                    number_text_status(F.col("s"), dtype).alias("gs")).collect()
    assert all(r["v"] == r["gv"] and r["st"] == r["gs"] for r in got), got


def test_blank_and_literals(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), ("a",), (None,)], "s string")
    assert [r[0] for r in df.select(is_blank(F.col("s"))).collect()] == [True, True, True, False, None]
    assert sql_literal_text("'MIGRACAO' ") == "MIGRACAO"
    assert sql_literal_text("0") == "0"
    assert sql_literal_text("'it''s'") == "it's"
    assert sql_literal_text(None) is None
