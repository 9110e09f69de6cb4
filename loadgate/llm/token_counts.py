"""Token counts of a corpus without its token ids: every distinct word is counted once.

1. Tasks split texts into words with the tokenizer's own normaliser and splitter and
   keep, per block of documents, how often each word stands in each document. The
   frequencies and the block's distinct words are written to the shared work folder.
2. The distinct words of all blocks are shuffled by word, so equal words meet and the
   tokenizer cuts each of them into pieces once. Only the numbers of pieces return.
3. Each block sums frequency times pieces for its documents.

Words travel in packed lists, one row per block and hash group. A word that stands in
every document costs one entry per block, so no word can fill a task.
"""

from __future__ import annotations

import functools
import itertools
import uuid
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadgate.llm.words import batches, map_batches, pack_numbers, pack_strings, unpack_numbers, unpack_strings
from loadgate.session import work_folder

FREQUENCIES = -1
BLOCKS = pa.schema([("block", pa.string()), ("word_group", pa.int32()), ("docs", pa.list_(pa.int64())), ("payload", pa.binary())])
BLOCKS_DDL = "block string, word_group int, docs array<bigint>, payload binary"
COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
KNOWN_WORDS = 500_000


def count_tokens(docs: DataFrame, tokenizer: str | Path, block_chars: int = 8_000_000,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every document: its UTF-8 length and its number of tokens.

    ``tokenizer`` is a ``.json`` file of the tokenizers library. Counts equal the
    length of what the library's ``encode`` returns without begin and end tokens; a
    special token's string inside a text counts as that token. A null or empty text
    has no bytes and no tokens. Repeated rows, repeated and null ids are kept as they
    are; an empty table gives an empty result; other columns are ignored. A block
    holds ``block_chars`` characters or one longer text.
    """
    spark = docs.sparkSession
    groups = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    definition = Path(tokenizer).read_text("utf-8")
    WordSplitter(definition)  # refuses what it cannot count before any task starts
    shared = spark.sparkContext.broadcast(definition)

    def split(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(shared.value)
        block = _Block(groups, splitter)
        for batch in rows:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(doc, text.as_py() or "")
                if block.chars >= block_chars:
                    yield from batches(block.rows(), BLOCKS, 16)
                    block = _Block(groups, splitter)
        yield from batches(block.rows(), BLOCKS, 16)

    def count_pieces(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = _load(shared.value).model.tokenize
        known: dict[bytes, int] = {}
        for batch in rows:
            for row in batch.to_pylist():
                words = unpack_strings(row["payload"])
                for word in words:
                    if word not in known:
                        known[word] = len(cut(word.decode()))
                pieces = pack_numbers([known[w] for w in words])
                yield from batches([(row["block"], row["word_group"], None, pieces)], BLOCKS)
                if len(known) > KNOWN_WORDS:  # bounds the task's memory; a word seen later is counted again
                    known.clear()

    staged = work_folder(spark, "word-frequencies")
    docs.select(id_column, text_column).transform(map_batches, split, BLOCKS_DDL).write.parquet(staged)
    blocks = spark.read.parquet(staged)
    pieces = (
        blocks.where(F.col("word_group") != FREQUENCIES).repartition(groups, "word_group")
        .transform(map_batches, count_pieces, BLOCKS_DDL)
    )
    whole = blocks.where(F.col("word_group") == FREQUENCIES).unionByName(pieces)
    return whole.groupBy("block").applyInArrow(_sum_up, "doc_id bigint, n_bytes bigint, n_tokens bigint")


@functools.lru_cache(maxsize=2)
def _load(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class WordSplitter:
    """Texts to parts that a tokenizer treats separately, and such parts to the words that it cuts into pieces."""

    def __init__(self, definition: str) -> None:
        tokenizer = _load(definition)
        added = tokenizer.get_added_tokens_decoder().values()
        unusual = [t.content for t in added if t.normalized or t.single_word or t.lstrip or t.rstrip]
        if unusual or tokenizer.pre_tokenizer is None:
            raise ValueError(f"only tokenizers that split words and take added tokens literally can be counted: {unusual}")
        names = sorted((t.content for t in added), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self._normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_blanks = not self.words(" \n ")

    def parts(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens in ``text``, and the parts between them.

        A tokenizer that drops white space never joins what stands on both sides of it,
        so parts end at blanks and line ends too: most of them then occur many times.
        """
        between = self._special.split(text) if self._special else [text]
        if not self._drops_blanks:
            return len(between) - 1, between
        return len(between) - 1, " ".join(between).replace("\n", " ").split(" ")

    def words(self, part: str) -> list[str]:
        return [word for word, _ in self._split(self._normalise(part))]


class _WordNumbers(dict):
    """The numbers of a part's words; each part is split once, and each word numbered when it first occurs."""

    def __init__(self, splitter: WordSplitter) -> None:
        super().__init__()
        self._words_of = splitter.words
        self.number: dict[str, int] = {}

    def __missing__(self, part: str) -> list[int]:
        number = self.number
        found = self[part] = [number.setdefault(word, len(number)) for word in self._words_of(part)]
        return found


class _Block:
    """Documents of one block: how often each holds which word, and the distinct words."""

    def __init__(self, groups: int, splitter: WordSplitter) -> None:
        self._groups = groups
        self._parts_of = splitter.parts
        self._numbers_of = _WordNumbers(splitter)
        self._docs: list[tuple[int | None, int, int, int]] = []
        self._numbers: list[np.ndarray] = []
        self._counts: list[np.ndarray] = []
        self.chars = 0

    def add(self, doc: int | None, text: str) -> None:
        n_special, parts = self._parts_of(text)
        words = list(itertools.chain.from_iterable(map(self._numbers_of.__getitem__, parts)))
        numbers, counts = np.unique(np.array(words, "<u4"), return_counts=True)
        self._docs.append((doc, len(text.encode()), n_special, len(numbers)))
        self._numbers.append(numbers)
        self._counts.append(counts)
        self.chars += len(text)

    def rows(self) -> Iterator[tuple]:
        """One row with the frequencies, one for each group of words.

        Words are numbered anew by group and alphabet, so each group's numbers of
        pieces fill one range.
        """
        if not self._docs:
            return
        name = uuid.uuid4().hex
        words = sorted((zlib.crc32(raw) % self._groups, raw, n) for raw, n in ((w.encode(), n) for w, n in self._numbers_of.number.items()))
        place = np.zeros(len(words), "<u4")
        place[[n for _, _, n in words]] = np.arange(len(words))
        docs, *measures = zip(*self._docs)
        yield name, FREQUENCIES, docs, pack_strings([
            *map(pack_numbers, measures), pack_numbers(place[np.concatenate(self._numbers)]),
            pack_numbers(np.concatenate(self._counts)),
        ])
        for group, members in itertools.groupby(words, lambda w: w[0]):
            yield name, group, None, pack_strings([raw for _, raw, _ in members])


def _sum_up(block: pa.Table) -> pa.Table:
    """Bytes and tokens of a block's documents."""
    rows = sorted(block.to_pylist(), key=lambda row: row["word_group"])
    head, groups = rows[0], rows[1:]
    n_bytes, n_special, n_words, numbers, counts = map(unpack_numbers, unpack_strings(head["payload"]))
    pieces = np.concatenate([np.zeros(0, np.int64), *(unpack_numbers(g["payload"]) for g in groups)])
    before = np.concatenate([[0], np.cumsum(pieces[numbers] * counts)])
    ends = np.cumsum(n_words)
    n_tokens = before[ends] - before[ends - n_words] + n_special
    return pa.table([pa.array(head["docs"], pa.int64()), pa.array(n_bytes), pa.array(n_tokens)], schema=COUNTS)
