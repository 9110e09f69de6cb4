"""Splitting text for byte-level BPE, and packing many short byte strings into one value."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The split pattern of byte-level BPE vocabularies; every match is encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_TYPE = np.dtype("<u4")
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``df.mapInArrow(task, schema)`` with record batches of about 4 MB.

    Spark's default of 64 MB is held several times over by each task, in the
    executor and in its Python worker. A limit that the session names is kept.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, "4m")
    return df.mapInArrow(task, schema)


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema
    )


def pack_strings(values: Sequence[bytes]) -> bytes:
    """Byte strings as one compressed value: their number, their lengths byte by byte of equal weight, then their bytes."""
    lengths = np.fromiter(map(len, values), "<u4", len(values))
    head = np.array([len(values)], "<u4").tobytes() + _by_weight(lengths)
    return zstandard.compress(head + b"".join(values), 3)


def unpack_strings(packed: bytes) -> list[bytes]:
    """The byte strings that ``pack_strings`` packed."""
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    lengths = _from_weights(np.frombuffer(raw, "u1", 4 * n, 4))
    ends = (np.cumsum(lengths) + 4 * (n + 1)).tolist()
    return [raw[a:b] for a, b in zip([4 * (n + 1), *ends], ends)]


def pack_numbers(values: np.ndarray | Sequence[int]) -> bytes:
    """Numbers below 2^32, compressed byte by byte of equal weight."""
    return zstandard.compress(_by_weight(np.asarray(values, "<u4")), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed, as signed 64-bit integers."""
    return _from_weights(np.frombuffer(zstandard.decompress(packed), "u1"))


def _by_weight(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers.view("u1").reshape(-1, 4).T).tobytes()


def _from_weights(raw: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(raw.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordFinder:
    """All matches of ``SPLIT`` in a text, with letters and digits as the encoding library knows them.

    Python's ``regex`` knows letters of later Unicode versions. Texts that hold a
    character on which the two differ are matched with the library's characters
    spelt out. Make it once and send it to the tasks: it asks the library about
    every character.
    """

    def __init__(self) -> None:
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        exact, differing = SPLIT, set()
        for kind in (r"\p{L}", r"\p{N}"):
            own = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
            known = bytes(own.encode_ordinary(every)).decode()
            exact = exact.replace(f" ?{kind}+", f" ?[{_ranges(known)}]+").replace(kind, _ranges(known))
            differing |= set(known) ^ set(regex.findall(kind, every))
        self._plain, self._exact = regex.compile(SPLIT), regex.compile(exact)
        common = "".join(c for c in sorted(differing) if ord(c) < 0x10000)
        self._may_differ = re.compile(f"[{_ranges(common)}\U00010000-\U0010ffff]")  # quick: one table look-up a character

    def __call__(self, text: str) -> list[str]:
        return (self._exact if self._may_differ.search(text) else self._plain).findall(text)


def _ranges(characters: Iterable[str]) -> str:
    """Ascending characters as ranges of a regular expression's set, without its brackets."""
    runs: list[list[int]] = []
    for code in map(ord, characters):
        if runs and runs[-1][1] == code - 1:
            runs[-1][1] = code
        else:
            runs.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs)


class TextEncoder:
    """Texts to the ids of a byte-level vocabulary; strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers; null counts as empty."""
        return np.asarray(self._encoding.encode_to_numpy(text or "", disallowed_special=()), ID_TYPE)
