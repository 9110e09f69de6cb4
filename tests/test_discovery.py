"""Keys, references, dependencies, formats and differences found by search, against brute force on small tables."""

import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from loadgate.operators import versions

COLUMNS = ["a", "b", "c", "d", "e"]


def made_up_rows(seed: int, n: int) -> list[tuple]:
    """Text rows with repeats, NULLs, a column that copies another one and a pair that is nearly a key."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.choice("pqrs"), rng.choice([None, "x", "y", "ab", ""])
        rows.append((a, b, a.upper() if rng.random() > 0.03 else "?", str(i // 12), str(i % 12) if rng.random() > 0.02 else None))
    return rows + rows[: n // 10]


@pytest.fixture(scope="module")
def tables(spark):
    schema = ", ".join(f"{c} string" for c in COLUMNS)
    return {name: spark.createDataFrame(rows, schema) for name, rows in
            (("t", made_up_rows(1, 150)), ("u", made_up_rows(2, 40)), ("empty", []))}


def subsets(columns):
    return itertools.chain.from_iterable(itertools.combinations(columns, k) for k in range(len(columns) + 1))


def smallest(found: dict) -> dict:
    return {s: share for s, share in found.items() if not any(set(o) < set(s) for o in found)}


def shape(text: str) -> str:
    def of(ch):
        kind = unicodedata.category(ch)
        return "9" if ch in "0123456789" else "A" if kind == "Lu" else "a" if kind[0] == "L" else ch
    return "".join(map(of, text))


def test_delivery_differences(spark):
    """Made up: repeated and NULL keys, later and greater rows, NULLs against values."""
    old = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, None, 1), (3, "x", 1), (None, "x", 1), (5, "s", 9)], "k int, v string, at int")
    new = spark.createDataFrame([(1, "b", 3), (2, "n", 1), (4, "x", 1), (4, "y", 1), (None, "y", 1), (5, "s", 9)], "k int, v string, at int")

    def diff(a, b):
        return {tuple(r) for r in versions.delivery_diff(a, b, "k", [F.col("at")], ignored=["at"]).collect()}

    assert diff(old, new) == {(2, "changed", "v"), (3, "removed", None), (4, "added", None)}
    assert diff(new, old) == {(2, "changed", "v"), (3, "added", None), (4, "removed", None)}
    assert diff(new, new) == diff(new.limit(0), new.limit(0)) == set()
