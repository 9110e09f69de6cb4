"""Importance resampling: draw the documents that look most like a target text collection.

Word runs are hashed into buckets, by the CRC-32 of their bytes. A bucket's gain is the
logarithm of how much likelier it is in the target than in the corpus; a document's
weight is the sum of its runs' gains. Adding Gumbel noise to the weights and taking the
highest scores draws without replacement, in proportion to the likelihood ratio.

Frequent words and word pairs make up most runs, so their CRC states are computed once
and sent to all tasks; every other run takes its CRC directly. Both give the same
buckets, so bucket totals are exact whatever counts as frequent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadgate.llm.words import batches, map_batches
from loadgate.session import stored

# Bytes of words: digits, letters (capitals become small) and all bytes of characters beyond ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FREQUENT = pa.schema([("run", pa.binary()), ("n", pa.int64())])
TOTALS = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])
WEIGHTS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])
BLOCK_WORDS = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, cut at every ASCII character that is no letter or digit."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Runs:
    """CRC-32 of every run of 1 to ``longest`` words of a text; CRCs of frequent runs are looked up."""

    def __init__(self, longest: int = 1, frequent: dict[bytes, int] | None = None) -> None:
        frequent = frequent or {}
        self._longest = longest
        self._words = _WordStates((run, crc) for run, crc in frequent.items() if b" " not in run)
        self._pairs = _PairStates(self._words, ((tuple(run.split(b" ")), crc) for run, crc in frequent.items() if b" " in run))

    def __call__(self, words: list[bytes]) -> np.ndarray:
        states = list(map(self._words.__getitem__, words))
        found = [states]
        for length in range(2, min(self._longest, len(words)) + 1):
            if length == 2:
                states = list(map(self._pairs.__getitem__, zip(words, words[1:])))
            else:
                states = [crc32(b" " + word, state) for state, word in zip(states, words[length - 1:])]
            found.append(states)
        return np.concatenate([np.array(s, np.int64) for s in found])


class _WordStates(dict):
    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _PairStates(dict):
    def __init__(self, words: _WordStates, known: Iterator[tuple[tuple[bytes, bytes], int]]) -> None:
        super().__init__(known)
        self._words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self._words[pair[0]])


def frequent_runs(docs: DataFrame, longest: int = 1, share: float = 1e-5, text_column: str = "text") -> dict[bytes, int]:
    """CRC-32 of words, and of pairs if ``longest`` is 2 or more, that make up about ``share`` of all or more.

    Tasks count blocks of a million words and report only runs with that share of a
    block. So at most ``1 / share`` runs of each length reach the result, from a
    corpus of any size.
    """
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n_words = [Counter() for _ in range(min(longest, 2))], 0

        def report() -> Iterator[tuple]:
            for counted in counts:
                total = counted.total()
                yield from ((b" ".join(run) if isinstance(run, tuple) else run, n) for run, n in counted.items() if n >= share * total)
            yield b"", n_words

        for batch in rows:
            for text in batch.column(0):
                words = words_of(text.as_py())
                n_words += len(words)
                for counted, runs in zip(counts, (words, zip(words, words[1:]))):
                    counted.update(runs)
                if n_words >= BLOCK_WORDS:
                    yield from batches(report(), FREQUENT, 100_000)
                    counts, n_words = [Counter() for _ in counts], 0
        yield from batches(report(), FREQUENT, 100_000)

    found = docs.select(text_column).transform(map_batches, count, "run binary, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    found = stored(found, "frequent-runs")
    total = found.where(F.length("run") == 0).agg(F.sum("n")).first()[0] or 0
    kept = found.where((F.length("run") > 0) & (F.col("n") >= share * total)).select("run", F.crc32("run").alias("crc"))
    return {bytes(run): crc for run, crc in kept.collect()}  # at most 1 / share words and as many pairs


def bucket_totals(texts: DataFrame, buckets: int, runs: Runs, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(runs)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in rows:
            for text in batch.column(0):
                totals += np.bincount(shared.value(words_of(text.as_py())) % buckets, minlength=buckets)
        yield from batches(((b, int(totals[b])) for b in np.flatnonzero(totals).tolist()), TOTALS, buckets)

    found = texts.select(text_column).transform(map_batches, count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row a bucket
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, with one run added to every bucket."""
    s_all, t_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log(float(t + 1) * float(s_all + buckets) / (float(s + 1) * float(t_all + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
             target_text_column: str = "text") -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; the drawn ones have a rank from 1.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties going to smaller ids.
    The noise depends on ``seed`` and the id alone, so a draw can be repeated. A null
    or empty text has no features and weight 0. Repeated rows are drawn separately
    with the same score; a null id counts as the smallest and has the noise of an
    empty id. An empty table gives an empty result; an empty target favours rare
    buckets. Other columns are ignored.
    """
    spark = docs.sparkSession
    runs = Runs(longest, frequent_runs(docs, longest, text_column=text_column))
    gain = gains(bucket_totals(docs, buckets, runs, text_column), bucket_totals(target, buckets, runs, target_text_column))
    shared = spark.sparkContext.broadcast((runs, gain))

    def weigh(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, gain = shared.value
        for batch in rows:
            weighed = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                found = runs(words) % buckets
                weighed.append((doc, len(words), len(found), int(gain[found].sum())))
            yield from batches(weighed, WEIGHTS)

    weighed = docs.select(id_column, text_column).transform(
        map_batches, weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select("*", score.alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    placed = _in_order(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_first("doc_id")])
    drawn = placed.where("eligible").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def _in_order(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with their ``place`` from 1 in the given order, each task numbering one range of it."""
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    number = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's place in it below
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("number", number)
    numbered = stored(ranged.select("*", F.shiftright("number", 33).alias("part")), "ordered")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    starts = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("number") - F.shiftleft("part", 33) + F.col("start") + 1
    return numbered.join(F.broadcast(starts), "part").withColumn("place", place)
