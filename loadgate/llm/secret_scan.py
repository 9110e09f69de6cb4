"""Find credentials in texts and remove false alarms with a random forest.

A wide pattern finds candidates: long runs of letters, digits and the signs of
encoded keys. The forest then judges each by its length, its character transitions,
how much of it common words cover, its path and the words around it. It is trained
from findings that people (or rules) have labelled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches

# An equals sign belongs to a candidate only as padding at its end: in NAME=value it ends the name.
CANDIDATE = regex.compile(r"(?<![\p{L}\p{N}_+/-])(?=[A-Za-z_+/-]*+[0-9])"
                          r"(?:[A-Za-z0-9_+/-]|=(?![A-Za-z0-9_+/-])){16,}+(?![\p{L}\p{N}])")
CLUES = ("token", "secret", "password", "passwd", "key", "auth", "credential", "bearer")
HARMLESS = ("sha", "commit", "hash", "md5", "checksum", "uuid", "id", "example", "license", "isbn")
PATH_HINTS = ("test", "example", "sample", "doc", "mock", "fixture", "env", "config", "conf", "secret")
CONTEXT = 40
FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                   ("before", pa.string()), ("after", pa.string()), ("path", pa.string())])
FOUND_DDL = "doc_id bigint, start bigint, end bigint, value string, before string, after string, path string"


def candidates(docs: DataFrame, path_column: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every candidate of every text with its place (code points, end exclusive) and surroundings.

    Null and empty texts have none; repeated rows give their candidates each.
    """
    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in rows:
                for doc, path, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    text = text.as_py() or ""
                    for m in CANDIDATE.finditer(text):
                        a, b = m.span()
                        yield doc, a, b, m[0], text[max(0, a - CONTEXT):a], text[b:b + CONTEXT], path or ""
        yield from batches(found(), FOUND)

    path = F.col(path_column).cast("string") if path_column else F.lit("")
    return docs.select(id_column, path.alias("path"), text_column).transform(map_batches, find, FOUND_DDL)


def features(value: str, before: str, after: str, path: str, common: frozenset[str]) -> list[float]:
    """What the forest sees of a candidate."""
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value]
    moves = Counter(zip(kinds, kinds[1:]))
    steps = max(1, len(value) - 1)
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    words = [w for w in regex.findall(r"[a-z]+", value.lower()) if len(w) > 3 and w in common]
    near, line = before.lower(), after.lower()
    return [
        len(value), entropy, len(counts) / len(value), kinds.count(0) / len(value), float(set(value.lower()) <= set("0123456789abcdef")),
        *(moves[a, b] / steps for a in range(3) for b in range(3)), sum(map(len, words)) / len(value),
        float(near.rstrip().endswith(("=", ":", '="', ":'", "='", ': "', '= "'))), float(near.endswith(('"', "'")) and line[:1] in "\"'"),
        *(float(any(w in near for w in group)) for group in (CLUES, HARMLESS)), float(any(w in line for w in HARMLESS)),
        *(float(w in path.lower()) for w in PATH_HINTS),
    ]


@dataclass(frozen=True)
class Forest:
    """Decision trees as nested tuples (feature, threshold, left, right) with shares of secrets at the leaves."""

    trees: tuple
    common: frozenset[str]

    def score(self, value: str, before: str, after: str, path: str) -> float:
        """Share of the trees' votes for a secret."""
        x = features(value, before, after, path, self.common)
        return sum(_leaf(tree, x) for tree in self.trees) / len(self.trees)


def _leaf(tree: tuple | float, x: list[float]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] <= tree[1] else tree[3]
    return tree


def fit(findings: DataFrame, max_findings: int = 5_000, trees: int = 40, depth: int = 8, seed: int = 7) -> Forest:
    """Train on findings (as ``candidates`` gives them) with a boolean ``is_secret``.

    At most ``max_findings`` distinct findings of either label are used, picked by
    hash. Common words are those of the findings' surroundings. Without findings
    the forest calls nothing a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.where("is_secret is not null and value is not null").select(*columns)
    rows = [row for label in (True, False) for row in
            labelled.where(F.col("is_secret") == label).orderBy(F.xxhash64("value", "before", "after")).limit(max_findings).collect()]
    if not rows:
        return Forest((0.0,), frozenset())
    seen = Counter(w for row in rows for w in set(regex.findall(r"[a-z]{4,}", f"{row['before']} {row['after']}".lower())))
    common = frozenset(w for w, n in seen.most_common(5_000) if n > 2)
    x = np.array([features(r["value"], r["before"], r["after"], r["path"], common) for r in rows])
    y = np.array([r["is_secret"] for r in rows], float)
    rng = np.random.default_rng(seed)
    grown = tuple(_grow(x[pick], y[pick], depth, rng) for pick in (rng.integers(0, len(y), len(y)) for _ in range(trees)))
    return Forest(grown, common)


def _grow(x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | float:
    """A tree that splits where the labels separate best among a few random features."""
    if not depth or len(y) < 4 or y.min() == y.max():
        return float(y.mean())
    best = (np.inf, 0, 0.0)
    for feature in rng.choice(x.shape[1], max(1, round(math.sqrt(x.shape[1]))), replace=False).tolist():
        order = np.argsort(x[:, feature], kind="stable")
        values, labels = x[order, feature], y[order]
        cut = np.flatnonzero(np.diff(values) > 0)
        if not len(cut):
            continue
        left, n = np.cumsum(labels)[cut], cut + 1
        right, m = labels.sum() - left, len(y) - n
        impurity = left * (1 - left / n) + right * (1 - right / m)
        i = int(impurity.argmin())
        best = min(best, (float(impurity[i]), feature, float((values[cut[i]] + values[cut[i] + 1]) / 2)))
    if best[0] == np.inf:
        return float(y.mean())
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], _grow(x[low], y[low], depth - 1, rng), _grow(x[~low], y[~low], depth - 1, rng)


def scan(docs: DataFrame, forest: Forest, least: float = 0.5, path_column: str | None = None,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, start, end, value, score)`` of the candidates that the forest takes for secrets."""
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    schema = pa.schema([*(FOUND.field(i) for i in range(4)), pa.field("score", pa.float64())])

    def judge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scored = ((*row[:4], shared.value.score(*row[3:])) for row in zip(*(c.to_pylist() for c in batch.columns)))
            yield from batches((row for row in scored if row[4] >= least), schema)

    return candidates(docs, path_column, id_column, text_column).transform(map_batches,
        judge, "doc_id bigint, start bigint, end bigint, value string, score double")
