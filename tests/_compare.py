"""Shared helpers: run reference SQL in DuckDB over a data folder and compare with a DataFrame."""

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def same_result(con, sql: str, df) -> tuple[bool, str]:
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in df.columns]
    want = rows(rel.fetchall())
    got = rows(df.collect())
    if want_cols != got_cols:
        return False, f"columns {want_cols} != {got_cols}"
    if want != got:
        extra = [r for r in got if r not in set(want)][:3]
        missing = [r for r in want if r not in set(got)][:3]
        return False, f"{len(want)} vs {len(got)} rows; missing {missing}; extra {extra}"
    return True, ""
