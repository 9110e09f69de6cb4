"""Link all vectors within a cosine of each other, exactly: a metric range join over pivot cells.

Unit vectors with a cosine of at least c lie within a distance r of each other.
Pivots partition the vectors: each belongs to its nearest pivot's cell. By the
triangle inequality a vector may have partners in another cell only if it lies within
r of the border and within r of the ball that holds the cell's members; it is then
copied to that cell as well, and every cell is joined on its own. A cell is split by
its number of members into parts that each meet all vectors dealt to the cell, so a
task holds one bounded part and streams the rest past it.

Equal vectors are handled once and counted, so thousands of copies cost one row.

The cells prune well when vectors are clustered at the scale of r. Vectors spread
evenly in many dimensions are all near every border; the join then compares most
pairs, still exactly, in matrix blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches
from loadgate.operators.components import connected_components
from loadgate.session import stored

MIN_PIVOTS = 8
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.int64())])


def link_vectors(vectors: DataFrame, cosine: float = 0.9, max_pivots: int = 256, part_rows: int = 2048,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``, in double
    precision; ``component_id`` is the smallest id reachable by links; ``kept`` marks
    it. Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths. Repeated rows link with
    each other. An empty table gives an empty result. Pivots are a sample of at most
    ``max_pivots`` vectors: any choice gives the same result.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = (F.size("v") > 0) & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    keyed = stored(rows.withColumn("key", F.xxhash64("v")), "vectors")
    unique = keyed.where("v is not null").groupBy("key").agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("copies"))
    unique = stored(unique, "unique-vectors")
    found = stored(_compare(unique, cosine, max_pivots, part_rows), "vector-links")
    counts = found.where("linked is not null").select(F.col("a").alias("key"), "linked")
    components = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    placed = keyed.select("vec_id", "key", F.col("v").isNotNull().alias("usable"))
    names = (
        placed.where("usable").groupBy("key").agg(F.min("vec_id").alias("first_id"))
        .join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    )
    ids = names.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_key = names.join(ids, "component").join(counts, "key").select("key", "component_id", "linked")
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
    return placed.join(by_key, "key", "left").select(
        "vec_id", F.when(F.col("usable"), F.col("linked") - 1).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _compare(unique: DataFrame, cosine: float, max_pivots: int, part_rows: int) -> DataFrame:
    """Rows (a, null, linked) with the number of vectors linked to a, itself included, and rows (a, b, null)
    with links enough to connect all that are linked."""
    spark = unique.sparkSession
    wanted = max(MIN_PIVOTS, min(max_pivots, unique.count() // (4 * part_rows)))
    pivots = [row["v"] for row in unique.orderBy(F.xxhash64("key")).limit(wanted).select("v").collect()]
    dims = max(map(len, pivots), default=0)
    centres = np.array([_unit(np.array(p + [0.0] * (dims - len(p)))) for p in pivots]).reshape(len(pivots), dims)
    shared = spark.sparkContext.broadcast(centres)
    radius = math.sqrt(2 - 2 * cosine) + 1e-6

    def place(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cell of each vector and its distance from the cell's pivot."""
        schema = pa.schema([("cell", pa.int64()), ("away", pa.float64())])
        for batch in rows:
            squared = (_squared(shared.value, v) for v in batch.column(0).to_pylist())
            yield from batches(((int(d.argmin()), math.sqrt(d.min())) for d in squared), schema)

    cells = unique.select("v").transform(map_batches, place, "cell bigint, away double").groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("away").alias("away")).collect()  # one row per pivot
    split, reach = np.ones(len(pivots), np.int64), np.zeros(len(pivots))
    for row in cells:
        split[row["cell"]], reach[row["cell"]] = -(-row["n"] // part_rows), row["away"] + radius
    first = np.cumsum(split) - split

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shared.value
        schema = pa.schema([("cell", pa.int64()), ("probe", pa.int32()), ("key", pa.int64()), ("copies", pa.int64()),
                            ("v", pa.list_(pa.float64()))])
        apart = np.linalg.norm(centres[:, None] - centres[None], axis=2)

        def dealt(batch: pa.RecordBatch) -> Iterator[tuple]:
            for key, copies, v in zip(*(c.to_pylist() for c in batch.columns)):
                squared = _squared(centres, v)
                home = int(squared.argmin())
                to_border = (squared - squared[home]) / (2 * np.maximum(apart[home], 1e-12))
                near = (to_border <= radius) & (np.sqrt(squared) <= reach)
                near[home] = True
                yield int(first[home]) + key % int(split[home]), 0, key, copies, v
                for cell in np.flatnonzero(near).tolist():
                    for part in range(int(first[cell]), int(first[cell] + split[cell])):
                        yield part, 1, key, copies, v

        for batch in rows:
            yield from batches(dealt(batch), schema, 5_000)

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in itertools.groupby(_runs(rows), key=lambda run: run[0]):
            yield from batches(_join_cell(pieces, cosine), LINKS, 50_000)

    dealt = unique.select("key", "copies", "v").transform(map_batches, deal, "cell bigint, probe int, key bigint, copies bigint, v array<double>")
    return dealt.repartition("cell").sortWithinPartitions("cell", "probe").transform(map_batches, join, "a bigint, b bigint, linked bigint")


def _squared(centres: np.ndarray, v: list[float]) -> np.ndarray:
    """Squared distances of a vector from all pivots; missing dimensions count as 0, further ones are left out."""
    x = np.zeros(centres.shape[1])
    x[:len(v)] = _unit(np.array(v))[:len(x)]
    return ((centres - x) ** 2).sum(1)


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max()
    return v / np.sqrt((v * v).sum())


def _runs(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(cell, probe, keys, copies, unit vectors) for each run of equal cell and kind in sorted rows."""
    for batch in rows:
        cell, probe = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero(np.diff(cell) | np.diff(probe)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
            part = batch.slice(a, b - a)
            sizes = part.column(4).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                these = np.flatnonzero(sizes == size)
                vectors = part.column(4).take(pa.array(these)).flatten().to_numpy().reshape(len(these), size)
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                vectors = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
                yield (int(cell[a]), int(probe[a]), part.column(2).to_numpy()[these], part.column(3).to_numpy()[these], vectors)


def _join_cell(pieces: Iterator[tuple], cosine: float) -> Iterator[tuple]:
    """Count the partners of a part's own vectors and connect them, streaming the cell's vectors past them."""
    own: dict[int, list[tuple]] = {}  # by number of dimensions
    built: dict[int, tuple] = {}
    edges: set[tuple[int, int]] = set()
    for _, probe, keys, copies, vectors in pieces:
        size = vectors.shape[1]
        if not probe:
            own.setdefault(size, []).append((keys, vectors))
            continue
        if size not in own:
            continue
        if size not in built:
            held = np.concatenate([v for _, v in own[size]])
            built[size] = (np.concatenate([k for k, _ in own[size]]), held, held.astype(np.float32), np.zeros(len(held), np.int64))
        mine, exact, rough, counts = built[size]
        for at in range(0, len(keys), 1024):
            other = vectors[at:at + 1024]
            p, o = np.nonzero(other.astype(np.float32) @ rough.T >= cosine - 1e-4)
            close = np.concatenate([(other[p[i:i + 65536]] * exact[o[i:i + 65536]]).sum(1) >= cosine
                                    for i in range(0, len(p), 65536)] or [np.zeros(0, bool)])
            p, o = p[close], o[close]
            np.add.at(counts, o, copies[at + p])
            first = np.full(len(other), -1)
            first[p[::-1]] = o[::-1]  # the first partner of each vector streamed past
            for left, right in ((mine[o], mine[first[p]]), (keys[at + p], mine[first[p]])):
                differ = left != right
                edges.update(map(tuple, np.unique(np.stack([left[differ], right[differ]], 1), axis=0).tolist()))
    for mine, _, _, counts in built.values():
        yield from ((key, None, n) for key, n in zip(mine.tolist(), counts.tolist()))
    yield from ((a, b, None) for a, b in edges)
