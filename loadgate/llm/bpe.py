"""Byte-level BPE over a corpus: every distinct word is encoded once, in one place.

1. Tasks split texts into words and keep, per block of documents, the number of
   the word at every position, and the block's distinct words.
2. The distinct words of all blocks are shuffled by word, so equal words meet and
   each is encoded once; their ids go back to the blocks that hold them. Positions
   travel along, spread over all tasks.
3. Each block puts the ids in order of position.

Words travel in packed lists, one row per block and hash group, instead of a row
per word: the shuffles carry a few thousand rows where a plain explode would carry
one per word of the corpus. A very frequent word costs one entry per block.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadgate.llm.words import (
    ID_TYPE, WordFinder, batches, map_batches, pack_numbers, pack_strings, unpack_numbers, unpack_strings,
)

KNOWN_WORDS = 500_000
BLOCKS = pa.schema([("block", pa.string()), ("word_group", pa.int32()), ("numbers", pa.binary()), ("payload", pa.binary())])
BLOCKS_DDL = "block string, word_group int, numbers binary, payload binary"
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbouring parts merge, lowest rank first and leftmost among equals.

    A heap of possible merges keeps very long words at n log n.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))  # end of the part that starts here; 0 once it is merged away
    before = list(range(-1, n))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two parts has changed
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            merged = word[start:end[stop]]
            if merged in ranks:
                heapq.heappush(heap, (ranks[merged], start, end[stop]))
        if start:
            left = before[start]
            merged = word[left:stop]
            if merged in ranks:
                heapq.heappush(heap, (ranks[merged], left, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], block_chars: int = 16_000_000,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids)`` of every document; ids are little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value). Repeated rows, repeated and
    null ids are kept as they are; an empty table gives an empty result; other
    columns are ignored. A block holds ``block_chars`` characters or one longer text.
    """
    spark = docs.sparkSession
    groups = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = spark.sparkContext.broadcast(ranks)
    finder = spark.sparkContext.broadcast(WordFinder())

    def split(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = finder.value
        task, n_blocks = TaskContext.get().partitionId(), 0
        block = _Block(groups)
        for batch in rows:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                block.add(doc, words_of(text), len(text))
                if block.chars >= block_chars:
                    yield from batches(block.rows(f"{task}-{n_blocks}"), BLOCKS, 16)
                    block, n_blocks = _Block(groups), n_blocks + 1
        yield from batches(block.rows(f"{task}-{n_blocks}"), BLOCKS, 16)

    def encode_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for batch in rows:
            for row in batch.to_pylist():
                if row["word_group"] < 0:
                    yield from batches([tuple(row.values())], BLOCKS)
                    continue
                words = unpack_strings(row["payload"])
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode_word(word, shared.value), ID_TYPE).tobytes()
                ids = [known[w] for w in words]
                packed = pack_strings([pack_numbers([len(i) // ID_TYPE.itemsize for i in ids]),
                                       pack_numbers(np.frombuffer(b"".join(ids), ID_TYPE))])
                yield from batches([(row["block"], row["word_group"], row["numbers"], packed)], BLOCKS)
                if len(known) > KNOWN_WORDS:  # bounds the task's memory; a word seen later is encoded again
                    known.clear()

    return (
        docs.select(id_column, text_column).transform(map_batches, split, BLOCKS_DDL)
        .repartition(groups, "word_group").transform(map_batches, encode_words, BLOCKS_DDL)
        .groupBy("block").applyInArrow(_reassemble, "doc_id bigint, ids binary")
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of its ids.

    The token-byte table is as large as the vocabulary, so every task holds it and
    looks ids up there. No ids, or null, give empty bytes.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    def look_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in rows:
            values = batch.column(batch.schema.get_field_index(ids_column))
            decoded = [b"".join(map(token, np.frombuffer(v.as_py() or b"", ID_TYPE).tolist())) for v in values]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.transform(map_batches, look_up, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


class _Block:
    """Documents of one block: the word number at each position, and the distinct words."""

    def __init__(self, groups: int) -> None:
        self._groups = groups
        self._number: dict[str, int] = {}
        self._docs: list[int | None] = []
        self._positions: list[np.ndarray] = []
        self.chars = 0

    def add(self, doc: int | None, words: list[str], chars: int) -> None:
        number = self._number
        for word in set(words).difference(number):
            number[word] = len(number)
        self._docs.append(doc)
        self._positions.append(np.fromiter(map(number.__getitem__, words), "<u4", len(words)))
        self.chars += chars

    def rows(self, name: str) -> Iterator[tuple]:
        """One row with the positions, whose group is negative, and one for each group of words.

        The name gets a checksum of the content: should a task that is run again see its
        rows in another order, parts of its two results are not taken for one block.
        """
        if not self._docs:
            return
        positions = np.concatenate(self._positions)
        name = f"{name}-{zlib.crc32(positions.tobytes(), zlib.crc32(repr(self._docs).encode())):08x}"
        place = np.zeros(len(self._number), np.int64)  # words numbered anew by frequency: small numbers pack best
        order = np.argsort(-np.bincount(positions, minlength=len(place)), kind="stable")
        place[order] = np.arange(len(place))
        yield name, -1 - zlib.crc32(name.encode()) % self._groups, pack_strings([str(d).encode() for d in self._docs]), pack_strings(
            [pack_numbers([len(p) for p in self._positions]), pack_numbers(place[positions])])
        words = list(self._number)
        grouped: dict[int, tuple[list[int], list[bytes]]] = {}
        for number, at in enumerate(order.tolist()):
            raw = words[at].encode()
            numbers, members = grouped.setdefault(zlib.crc32(raw) % self._groups, ([], []))
            numbers.append(number)
            members.append(raw)
        for group, (numbers, members) in grouped.items():
            yield name, group, pack_numbers(np.diff(numbers, prepend=0)), pack_strings(members)


def _reassemble(block: pa.Table) -> pa.Table:
    """The ids of a block's documents, in order of position."""
    docs: list[int | None] = []
    none = np.zeros(0, np.int64)
    lengths, positions, numbers, sizes, ids = none, none, [none], [none], [none.astype(ID_TYPE)]
    for row in block.to_pylist():
        first, second = row["numbers"], unpack_strings(row["payload"])
        if row["word_group"] < 0:
            docs = [None if d == b"None" else int(d) for d in unpack_strings(first)]
            lengths, positions = map(unpack_numbers, second)
        else:
            numbers.append(np.cumsum(unpack_numbers(first)))
            sizes.append(unpack_numbers(second[0]))
            ids.append(unpack_numbers(second[1]).astype(ID_TYPE))
    number, n_ids, every_id = map(np.concatenate, (numbers, sizes, ids))
    if len(number) != positions.max(initial=-1) + 1:
        raise RuntimeError("a task that was run again saw its documents in another order; store them before encoding")
    size, start = np.zeros((2, len(number)), np.int64)
    size[number], start[number] = n_ids, np.cumsum(n_ids) - n_ids
    ends = np.cumsum(lengths).tolist()
    texts = (_gathered(every_id, start[positions[a:b]], size[positions[a:b]]) for a, b in zip([0, *ends], ends))
    return pa.Table.from_batches(batches(zip(docs, texts), ENCODED), ENCODED)


def _gathered(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> bytes:
    """The bytes of the runs of ``values`` that begin at ``start``, one after the other."""
    ends = np.cumsum(size)
    return values[np.repeat(start - ends + size, size) + np.arange(size.sum())].tobytes()
