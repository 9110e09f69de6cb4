"""Write a tokenised corpus as Arrow stream files of equal-length sequences, and read it back.

A shard is two files. ``*.tokens.arrow`` holds the ids of its documents one after
the other, cut into sequences of a fixed length: record batches of a fixed number
of rows with two fixed-size lists, ``ids`` and ``mask`` (one bit each: true for a
token, false for the padding after the shard's last token). Sequence *i* therefore lies at a known
place and maps into numpy without a copy. ``*.docs.arrow`` lists the documents in
order with their number of tokens. The table ``shards`` names the files that
belong to the corpus; files of tasks that failed or ran twice are not in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm.words import ID_TYPE, TextEncoder, batches, map_batches

SHARDS_DDL = "shard bigint, path string, n_docs bigint, n_tokens bigint"
SHARDS = pa.schema([("shard", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
DOCS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
TOKENS_DDL = "shard bigint, place bigint, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids binary"
TOKENS = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()),
                    ("start_in_shard", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


class ShardWriter:
    """Writes one shard; ``add`` takes documents in order."""

    def __init__(self, store: fs.FileSystem, path: str, id_type: np.dtype, length: int, rows: int) -> None:
        kind = pa.from_numpy_dtype(id_type)
        self._schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._id_type, self._length, self._rows = id_type, length, rows
        self._files = [store.open_output_stream(f"{path}.{x}.arrow") for x in ("tokens", "docs")]
        self._tokens = ipc.new_stream(self._files[0], self._schema)
        self._docs = ipc.new_stream(self._files[1], DOCS)
        self._held: list[np.ndarray] = []
        self._n_held = 0
        self._listed: list[tuple] = []
        self.n_docs = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._listed.append((doc_id, len(ids)))
        self._held.append(ids.astype(self._id_type))
        self._n_held += len(ids)
        self.n_docs += 1
        self.n_tokens += len(ids)
        if self._n_held >= self._rows * self._length:
            self._flush(last=False)

    def close(self) -> None:
        self._flush(last=True)
        for part in (self._tokens, self._docs, *self._files):
            part.close()

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self._held) if self._held else np.zeros(0, self._id_type)
        lot = self._rows * self._length
        while len(ids) >= lot or last and len(ids):
            part, ids = ids[:lot], ids[lot:]
            padding = -len(part) % self._length
            mask = np.arange(len(part) + padding) < len(part)
            part = np.concatenate([part, np.zeros(padding, self._id_type)])
            self._tokens.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (part, mask)],
                schema=self._schema,
            ))
        self._held, self._n_held = [ids], len(ids)
        for batch in batches(self._listed, DOCS, 100_000):
            self._docs.write_batch(batch)
        self._listed = []


class Sequences:
    """Random access to the sequences of a ``*.tokens.arrow`` file.

    ``sequences[i]`` is ``(ids, mask)``, a numpy array and an Arrow array of booleans
    that both point into the file's memory map (or, for a store that cannot be
    mapped, into the bytes read).
    """

    def __init__(self, uri: str) -> None:
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self._batches = list(ipc.open_stream(source))
        self._rows = len(self._batches[0]) if self._batches else 1

    def __len__(self) -> int:
        return sum(map(len, self._batches))

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch, row = self._batches[i // self._rows], i % self._rows
        width = batch.schema.types[0].list_size
        ids, mask = (c.flatten().slice(row * width, width) for c in batch.columns)
        return ids.to_numpy(zero_copy_only=True), mask


def write_corpus(docs: DataFrame, folder: str, ranks: dict[bytes, int], end_id: int = 0, length: int = 2048,
                 rows_per_batch: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise ``docs`` and write them to ``folder`` in ascending id order; returns the shard table.

    ``folder`` is a URI (or path) that every executor reaches. Every document is
    followed by ``end_id``, so a null or empty text is that id alone. Ids take two
    bytes when the vocabulary allows it, else four. Rows with a null id come first,
    repeated ids stand side by side; an empty table gives a corpus without shards.
    Documents are spread by ranges of ids, so a shard is one range.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    size = max(end_id, *ranks.values()) + 1
    id_type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{base}/data", recursive=True)

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        encode = TextEncoder(shared.value)
        shard = TaskContext.get().partitionId()
        name = f"data/{shard:06d}-{uuid.uuid4().hex[:8]}"
        writer = None
        for batch in rows:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer = writer or ShardWriter(store, f"{base}/{name}", id_type, length, rows_per_batch)
                writer.add(doc, np.append(encode(text.as_py()), ID_TYPE.type(end_id)))
        if writer:
            writer.close()
            yield from batches([(shard, f"{folder}/{name}", writer.n_docs, writer.n_tokens)], SHARDS)

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.transform(map_batches, write, SHARDS_DDL).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a corpus written by ``write_corpus``, one row each, read from its files.

    doc_id, start (tokens of all documents before it in the corpus), n_tokens and
    ids (little-endian unsigned 32-bit), each with its end token.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for shard, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from batches(_documents(shard, path), TOKENS, 1_000)

    parts = max(1, shards.count())
    tokens = shards.select("shard", "path").repartitionByRange(parts, "shard").transform(map_batches, read, TOKENS_DDL)
    return tokens.join(F.broadcast(starts), "shard").select(  # as many rows as files
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids"
    )


def _documents(shard: int, path: str) -> Iterator[tuple]:
    """(shard, place, doc_id, start, n_tokens, ids) of the documents of one shard, batch by batch."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{name}.tokens.arrow") as tokens, store.open_input_stream(f"{name}.docs.arrow") as docs:
        stream = iter(ipc.open_stream(tokens))
        held = np.zeros(0, ID_TYPE)
        place = start = 0
        for batch in ipc.open_stream(docs):
            for doc, n in zip(*(c.to_pylist() for c in batch.columns)):
                parts, have = [held], len(held)
                while have < n:
                    ids, mask = (c.flatten() for c in next(stream).columns)
                    parts.append(ids.filter(mask).to_numpy().astype(ID_TYPE))
                    have += len(parts[-1])
                held = np.concatenate(parts) if len(parts) > 1 else held
                yield shard, place, doc, start, n, held[:n].tobytes()
                held, place, start = held[n:], place + 1, start + n
