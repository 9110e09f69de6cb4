"""Format conversations for training and find each turn in the result, whatever the template does.

The template is a black box: a function from turns to a string. Successive prefixes
of a conversation are rendered and each output is compared with the one before.
What was added is the new turn's span; if the earlier output changed, the template
rewrites history and the conversation is marked. To find a turn's text inside its
span, the prefix is rendered once more with a probe in place of the text; after a
rewrite, the texts are located anew in the whole conversation.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Strings that chat templates read as structure.
CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_BREAKS = regex.compile(r"(?=\\)|" + "|".join(f"(?<={regex.escape(c[0])})(?={regex.escape(c[1:])})" for c in CONTROL))
_TURN = regex.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", regex.DOTALL)
FIRST_PROBE = 0xE000  # characters for private use start here

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("text", pa.string()), ("turn_ends", pa.list_(pa.int64())),
    ("loss_spans", pa.list_(pa.list_(pa.int64()))), ("rewritten_turns", pa.int64()),
])
FORMATTED_DDL = "conv_id bigint, text string, turn_ends array<bigint>, loss_spans array<array<bigint>>, rewritten_turns bigint"


def escape(text: str) -> str:
    """``text`` without any control string: a backslash breaks each one; backslashes are doubled."""
    return _BREAKS.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return regex.sub(r"\\(.)", r"\1", text, flags=regex.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text of each turn between markers, control strings escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in the output of ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    """A formatted conversation: where each turn ends, where trained texts lie, which turns changed earlier output."""

    text: str = ""
    turn_ends: list[int] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    rewritten: list[int] = field(default_factory=list)


def render(turns: list[Turn], template: Template, trained_role: str = "assistant") -> Rendered:
    """Render growing prefixes of ``turns`` and locate every turn and every text of ``trained_role``.

    When a turn changes what stood before it, turn ends beyond the first change are
    dropped: they no longer point at what they named. Trained texts are then located
    in the final output; those that the template left out of it have no span.
    """
    out = Rendered()
    spans: dict[int, tuple[int, int]] = {}
    for k, (role, _) in enumerate(turns):
        now = template(turns[:k + 1])
        if not now.startswith(out.text):
            same = _common(out.text, now)
            out.rewritten.append(k)
            out.turn_ends = [end for end in out.turn_ends if end <= same]
            spans = {at: span for at, span in spans.items() if span[1] <= same}
        elif role == trained_role and (span := _locate(turns[:k + 1], k, template, now)):
            spans[k] = span
        out.text = now
        out.turn_ends.append(len(now))
    if out.rewritten:
        for k, (role, _) in enumerate(turns):
            if role == trained_role and (span := _locate(turns, k, template, out.text)):
                spans[k] = span
    out.loss_spans = [spans[k] for k in sorted(spans)]
    return out


def _locate(turns: list[Turn], k: int, template: Template, rendered: str) -> tuple[int, int] | None:
    """Where the text of turn ``k`` lies in ``rendered``, the output for ``turns``; None if it is not there."""
    probe = next(c for c in map(chr, itertools.count(FIRST_PROBE)) if c not in rendered)
    probed = template([*turns[:k], (turns[k][0], probe), *turns[k + 1:]])
    start = probed.find(probe)
    end = len(rendered) - (len(probed) - start - len(probe))
    same = 0 <= start <= end and rendered[:start] == probed[:start] and rendered[end:] == probed[start + len(probe):]
    return (start, end) if same else None


def _common(a: str, b: str) -> int:
    """Length of the common beginning of two strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def format_conversations(turns: DataFrame, template: Template = marked_turns, trained_role: str = "assistant",
                         id_column: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    conv_id, text, turn_ends, loss_spans ([start, end) of the trained texts) and
    rewritten_turns (turns after which earlier output had changed). Null roles and
    texts count as empty; rows without a conv_id form one conversation; turns with
    equal numbers, repeated rows included, follow each other by role and text; an
    empty table gives no rows. Tasks hold one conversation at a time.
    """
    def lines(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rows:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rendered() -> Iterable[tuple]:
            for conv, group in itertools.groupby(lines(rows), key=lambda row: row[0]):
                r = render([(role, text) for _, role, text in group], template, trained_role)
                yield conv, r.text, r.turn_ends, r.loss_spans, len(r.rewritten)
        yield from batches(rendered(), FORMATTED, 500)

    body = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (
        turns.select(F.col(id_column).alias("conv_id"), "turn", *body).repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").transform(map_batches, write, FORMATTED_DDL)


def read_back(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turns, trained, formatted_chars)`` from the output of ``format_conversations`` alone.

    ``turns`` holds role and text of each turn, ``trained`` the unescaped texts under the loss mask.
    """
    ddl = "conv_id bigint, turns array<struct<role:string,text:string>>, trained array<string>, formatted_chars bigint"
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pair)), ("trained", pa.list_(pa.string())),
                        ("formatted_chars", pa.int64())])

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = (
                (conv, [{"role": r, "text": t} for r, t in read_turns(text)], [unescape(text[a:b]) for a, b in spans], len(text))
                for conv, text, spans in zip(*(c.to_pylist() for c in batch.columns))
            )
            yield from batches(found, schema, 500)

    return formatted.select("conv_id", "text", "loss_spans").transform(map_batches, read, ddl)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with the default template and summarise what the output says.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 of the text under the loss mask, and formatted_chars.
    """
    read = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
