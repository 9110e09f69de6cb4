"""Find documents whose sets of word n-grams are similar (Jaccard), exactly and without comparing all pairs.

Every document becomes the set of its distinct n-grams; documents with equal sets
form one class and are handled once. Sets are put in one global order, rare
n-grams first. Two sets can only reach the threshold when they share an n-gram
within their first few ("prefix filtering"), so prefixes are joined and cheap
bounds drop most of what they bring together:

* length: the smaller set must be large enough for the larger one;
* position: what follows the first shared n-gram must suffice for the overlap;
* suffix: per range of hashes, the overlap is at most the smaller of the counts.

What is left is verified once per pair on the whole sets.

Groups of near copies share all their frequent n-grams, so their pairs would grow
with the square of the group. Instead every prefix n-gram first links its sets to
one centre, the set that meets it earliest and thus has the fewest n-grams of its
own. Only sets that are then still in different components are compared with each
other, which completes the result: no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches
from loadgate.operators.components import connected_components
from loadgate.session import stored

ORDER_BITS = 21  # the order counts n-grams in 2^21 hashed counters: 8 MB, whatever the corpus
SLICES = 16
RANGES = 16
SIGNATURES = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("set_id", pa.int64()), ("n", pa.int64()),
                        ("prefix", pa.list_(pa.int64())), ("ranges", pa.list_(pa.int32()))])
SIGNATURES_DDL = "doc_id bigint, text_hash bigint, set_id bigint, n bigint, prefix array<bigint>, ranges array<int>"


class Shingles:
    """The set of distinct n-grams of a text, as sorted 64-bit hashes.

    Letters A-Z are lower-cased and words are runs of characters other than ASCII
    white space. A text with fewer than ``size`` words is one n-gram of all its
    words; one without words has none.
    """

    def __init__(self, size: int, remember: int = 200_000) -> None:
        self._size, self._remember = size, remember
        self._known: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self._known) > self._remember:
            self._known.clear()
        for word in set(words).difference(self._known):
            self._known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self._known.__getitem__, words), np.uint64, len(words))
        span = min(self._size, len(words))
        if not span:
            return hashes
        grams = np.full(len(words) - span + 1, span, np.uint64)
        for k in range(span):
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(grams)]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.unique(grams ^ (grams >> np.uint64(32)))


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_hash, group)``, one row per row of ``docs``.

    Two documents link when 100 * shared >= ``percent`` * all their distinct
    n-grams of ``words`` words; ``component_id`` is the smallest id reachable by
    links, the document's own included, and ``group`` names the component whatever its
    ids (null without n-grams). ``text_hash`` is Spark's xxhash64 of the text. Null or empty texts have no n-grams and
    link with nothing, repeated rows link with each other, a null id never names a
    component others could have named, and an empty table gives an empty result.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signatures = stored(_signatures(texts, percent, words), "signatures")
    sets = signatures.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"),
        F.first("prefix").alias("prefix"), F.first("ranges").alias("ranges"),
    )
    links = _links(texts, sets, percent, words)
    components = connected_components(links).withColumnRenamed("node", "set_id")
    members = signatures.select("doc_id", "text_hash", "set_id", "n")
    sizes = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = sizes.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(names, "component").select("set_id", "component_id", "component")
    return members.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash", F.col("component").alias("group"),
    )


def one_of_each(docs: DataFrame, percent: int = 80, words: int = 5,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of every group of similar documents: the one with the smallest id.

    Documents without n-grams all stay, but for repeated rows with the same id and text.
    """
    found = similar_documents(docs, percent, words, id_column, text_column)
    keys = stored(found.groupBy("group", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies")), "group-members")
    first = keys.where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    chosen = F.col("group").isNull() | (F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash")))
    marked = stored(
        keys.join(first, "group", "left").select("doc_id", "text_hash", "copies", chosen.alias("chosen"))
        .where("copies > 1 or not chosen"), "repeats"
    ).toDF("__id", "__hash", "copies", "chosen")
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text_column) == F.col("__hash"))
    once = docs.join(marked.where("chosen"), same, "left_semi").withColumn("__hash", F.xxhash64(text_column))
    return docs.join(marked, same, "left_anti").unionByName(once.dropDuplicates([id_column, "__hash"]).drop("__hash"))


def _signatures(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Per document: the id of its set, its size, its rarest n-grams and its counts per range of hashes."""
    shared = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, words))

    def sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingles(words), shared.value

        def signed(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc, text, text_hash in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                grams = shingles(text.as_py())
                n = len(grams)
                order = np.lexsort((grams, counts[grams >> np.uint64(64 - ORDER_BITS)]))
                first = grams[order[:n + (-percent * n // 100) + 1 if n else 0]]
                per_range = np.bincount((grams & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES)
                set_id = xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)
                yield doc, text_hash, set_id, n, first.view(np.int64), per_range

        for batch in rows:
            yield from batches(signed(batch), SIGNATURES)

    return texts.withColumn("text_hash", F.xxhash64("text")).transform(map_batches, sign, SIGNATURES_DDL)


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur, in hashed counters over the whole corpus.

    Each task adds up its own counters, so the shuffle carries a fixed amount per
    task. Any counts give a right result; good ones keep frequent n-grams out of
    the prefixes.
    """
    width = (1 << ORDER_BITS) // SLICES

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        counts = np.zeros(1 << ORDER_BITS, np.uint32)
        for batch in rows:
            for text in batch.column(0):
                np.add.at(counts, shingles(text.as_py()) >> np.uint64(64 - ORDER_BITS), np.uint32(1))
        if counts.any():
            parts = [counts[i * width:(i + 1) * width].tobytes() for i in range(SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def add(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.uint32)
        for table in tables:
            for part in table.column("counts"):
                total += np.frombuffer(part.as_py(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         ["slice", "counts"])

    ddl = "slice int, counts binary"
    summed = texts.select("text").transform(map_batches, count, ddl).groupBy("slice").applyInArrow(add, ddl)
    total = np.zeros(1 << ORDER_BITS, np.uint32)
    for row in summed.collect():  # SLICES rows of a fixed size
        total[row["slice"] * width:(row["slice"] + 1) * width] = np.frombuffer(row["counts"], np.uint32)
    return total


def _links(texts: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """``(a, b)``: links enough to connect every pair of sets that reaches the threshold."""
    sets = stored(sets, "sets")
    grams = sets.select("set_id", "n", F.posexplode("prefix").alias("at", "gram"))
    repeated = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("gram")
    grams = stored(grams.join(repeated, "gram"), "shared-grams")
    centres = grams.groupBy("gram").agg(F.min(F.struct("at", "set_id", "n")).alias("c"))
    near = (
        grams.join(centres, "gram").where(F.col("set_id") != F.col("c.set_id"))
        .where(_fits(F.col("n"), F.col("at"), F.col("c.n"), F.col("c.at"), percent))
        .select(F.least("set_id", "c.set_id").alias("a"), F.greatest("set_id", "c.set_id").alias("b")).distinct()
    )
    compared = stored(near, "centre-pairs")
    links = stored(_verified(compared, texts, sets, percent, words), "centre-links")
    rest = _between_components(grams, connected_components(links), percent)
    rest = stored(rest.join(compared, ["a", "b"], "left_anti"), "other-pairs")
    return links.union(_verified(rest, texts, sets, percent, words))


def _between_components(grams: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a prefix n-gram and pass the bounds but are in different components.

    Per n-gram, the component with the most sets is not compared with itself: every
    pair between components holds a set outside it, and those few meet the others.
    """
    placed = grams.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    placed = stored(placed, "placed-grams")
    per_gram = placed.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("k")).groupBy("gram").agg(
        F.max(F.struct("k", "component")).alias("top"), F.count(F.lit(1)).alias("components"))
    mixed = per_gram.where("components > 1").select("gram", F.col("top.component").alias("largest"))
    x = placed.join(mixed, "gram").where("component <> largest").alias("x")
    y = placed.join(mixed, "gram").alias("y")
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.set_id") < F.col("y.set_id"))
    return x.join(
        y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & once
        & _fits(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent)
    ).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def _fits(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Length and position bounds: can two sets that first share an n-gram at these places reach the threshold?"""
    length = (F.least(n, other_n) * 100) >= (F.greatest(n, other_n) * percent)
    left = F.least(n - at, other_n - other_at)
    return length & (left * (100 + percent) >= (n + other_n) * percent)


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs that reach the threshold: suffix bound first, then the whole sets."""
    info = sets.select("set_id", "n", "ranges", "doc_id")
    both = pairs.join(info.toDF("a", "n_a", "ranges_a", "doc_a"), "a").join(info.toDF("b", "n_b", "ranges_b", "doc_b"), "b")
    most = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda p, q: F.least(p, q)), F.lit(0), lambda s, v: s + v)

    def enough(shared: Column) -> Column:
        return shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent

    left = stored(both.where(enough(most)).select("a", "b", "n_a", "n_b", "doc_a", "doc_b"), "bounded-pairs")
    wanted = stored(left.select(F.explode(F.array("doc_a", "doc_b")).alias("wanted")).distinct(), "wanted")
    if wanted.count() <= 4_000_000:  # 8 bytes each: 32 MB at most; beyond, texts are shuffled
        wanted = F.broadcast(wanted)

    def shingle(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        schema = pa.schema([("set_id", pa.int64()), ("grams", pa.list_(pa.int64()))])
        for batch in rows:
            found = (shingles(text.as_py()) for text in batch.column(0))
            yield from batches(((xxhash.xxh3_64_intdigest(g.tobytes()) - (1 << 63), g.view(np.int64)) for g in found), schema, 500)

    grams = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text").transform(map_batches,
        shingle, "set_id bigint, grams array<bigint>")
    whole = left.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
    return whole.where(enough(F.size(F.array_intersect("grams_a", "grams_b")))).select("a", "b").distinct()
