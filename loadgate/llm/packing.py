"""Pack tokenised documents into training sequences of a fixed size with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full
sequences; what is left over is placed longest first, each piece into the open
sequence whose free space fits it most tightly. A segment tree over the free
space finds that sequence in logarithmic time.

Packing needs no shuffle: each task packs its own documents in lots of a bounded
number of tokens, so only the last few sequences of a lot hold padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadgate.llm.words import ID_TYPE, TextEncoder, batches, map_batches

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECES_DDL = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


class OpenSequences:
    """Open sequences by free space; ``tightest`` takes the one with the least space that is enough."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._at: dict[int, list[int]] = {}

    def add(self, sequence: int, free: int) -> None:
        self._at.setdefault(free, []).append(sequence)
        self._count(free, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """(sequence, free space) with the least free space of at least ``length``, taken out; None without one."""
        node = length + self._leaves
        if not self._tree[node]:
            while node > 1 and (node % 2 or not self._tree[node + 1]):  # up, until a right sibling holds some
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:  # down to its first leaf
                node = 2 * node if self._tree[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._count(free, -1)
        return self._at[free].pop(), free

    def _count(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._tree[node] += by
            node //= 2


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece, none longer than ``capacity``; sequences count from 0."""
    spots: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    space = OpenSequences(capacity)
    opened = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = space.tightest(lengths[i])
        if found is None:
            found = (opened, capacity)
            opened += 1
        sequence, free = found
        spots[i] = (sequence, capacity - free)
        if free > lengths[i]:
            space.add(sequence, free - lengths[i])
    return spots


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], end_id: int = 1, capacity: int = 2048,
                   lot_tokens: int = 8_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise ``docs``, end each with ``end_id`` and pack them into sequences of ``capacity`` tokens.

    One row per piece: doc_id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens (of the whole document, with
    the end token), sequence_id and offset (place in the sequence). Each token
    lies in exactly one piece, sequences are filled from offset 0 without gaps.
    A null or empty text is the end token alone; repeated rows are packed each by
    itself; a null id is kept; an empty table gives no pieces. Other columns are
    ignored. A task holds at most ``lot_tokens`` tokens and one document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    width = ID_TYPE.itemsize

    def pack(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(shared.value)
        end = end_id.to_bytes(width, "little")
        next_sequence = TaskContext.get().partitionId() << 40
        lot: list[tuple] = []
        held = 0

        def placed(pieces: list[tuple]) -> Iterable[tuple]:
            nonlocal next_sequence
            spots = best_fit_decreasing([p[2] for p in pieces], capacity)
            for piece, (sequence, offset) in zip(pieces, spots):
                yield *piece, next_sequence + sequence, offset
            next_sequence += 1 + max((s for s, _ in spots), default=-1)

        for batch in rows:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()).tobytes() + end
                total = len(ids) // width
                for start in range(0, total, capacity):
                    part = ids[start * width:(start + capacity) * width]
                    lot.append((doc, start, len(part) // width, part, total))
                held += total
                if held >= lot_tokens:
                    yield from batches(placed(lot), PIECES)
                    lot, held = [], 0
        yield from batches(placed(lot), PIECES)

    return docs.select(id_column, text_column).transform(map_batches, pack, PIECES_DDL)
