"""Find personal data in texts: e-mail addresses, IP addresses, card and telephone numbers.

Rules find the regular forms. A character-level network, trained on labelled spans,
adds forms that the rules miss: telephone numbers without "+", addresses written with
"(at)" or "[.]", card numbers with other separators. It reads overlapping windows around
every digit, "@" and "(at)"; each of the four kinds holds one, so no span lies outside
the windows. The
spans that the windows propose are then reconciled over the whole text: the best set
without overlaps is kept, and what a rule has examined and refused (a card number
with a wrong check digit, say) stays out.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.span_tagger import Tagger, classes_of
from loadgate.llm.words import batches, map_batches
from loadgate.session import stored

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
# (?:\G|(?<!...)) keeps long runs linear: a match can only begin where a run of its signs begins.
RULES = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": regex.compile(r"[0-9]([\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
AT = r"[(\[]at[)\]]"
MARKS = regex.compile(rf"[0-9@]|{AT}")
# How people write the kinds where no rule finds them: the sign to replace, and what stands for it.
OTHER_FORMS = {
    "email": ("@", ("(at)", "[at]", " (at) ", " [at] ")),
    "ip": (r"\.", ("[.]", "(.)", " . ")),
    "card": (r"(?<=[0-9])[ -]?(?=(?:[0-9][ -]?){4}(?:(?:[0-9][ -]?){4})*$)", ("/", "_", "  ", " - ")),
    "phone": (r"^\+", ("", "00", "0")),
}
WINDOW, STEP = 96, 48
WINDOWS_AT_ONCE = 128  # the network holds about 100 kB for each
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = pa.schema([("doc_id", pa.int64()), ("base", SPANS), ("spans", SPANS)])
SPANS_DDL = "array<struct<kind:string,start:bigint,end:bigint>>"


def luhn(digits: str) -> bool:
    """Does the check digit fit?"""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    digits = regex.sub(r"[^0-9]", "", text)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the rules accept, by kind and place, and what they examined and refused."""
    accepted: list[Span] = []
    refused: list[Span] = []
    if not MARKS.search(text):
        return accepted, refused
    for kind in KINDS:
        if kind == "email" and "@" not in text:
            continue
        for m in RULES[kind].finditer(text):
            if _valid(kind, m[0]):
                accepted.append((kind, *m.span()))
            elif kind != "card" or sum(c.isdigit() for c in m[0]) >= 16:  # shorter numbers never were cards
                refused.append((kind, *m.span()))
    return accepted, refused


def window_starts(text: str) -> list[int]:
    """Starts of the windows to read: together they cover every digit and "@" with its surroundings."""
    starts = {max(0, (m.start() // STEP + k) * STEP) for m in MARKS.finditer(text) for k in (-1, 0)}
    return sorted(s for s in starts if s < len(text))


def _tags(start: int, spans: Iterable[Span]) -> np.ndarray:
    """Per character of a window: 0, or 2k + 1 where a span of kind k begins and 2k + 2 inside it."""
    tags = np.zeros(WINDOW, np.int64)
    for kind, a, b in spans:
        k = KINDS.index(kind)
        low, high = max(0, a - start), min(WINDOW, b - start)
        if low < high:
            tags[low:high] = 2 * k + 2
            if a >= start:
                tags[low] = 2 * k + 1
    return tags


def _window(text: str, start: int) -> np.ndarray:
    classes = classes_of(text[start:start + WINDOW])
    return np.pad(classes, (0, WINDOW - len(classes)))


def proposed(tags: np.ndarray, start: int, length: int) -> Iterator[tuple[Span, float]]:
    """Whole spans in a window's tags, heavier the farther they lie from the window's cut edges."""
    at = 0
    while at < WINDOW:
        if tags[at] % 2 == 0:
            at += 1
            continue
        end = at + 1
        while end < WINDOW and tags[end] == tags[at] + 1:
            end += 1
        margin = min(at if start else WINDOW, WINDOW - end if start + WINDOW < length else WINDOW)
        if margin and start + end <= length:
            yield (KINDS[tags[at] // 2], start + at, start + end), 1 + margin / WINDOW
        at = end


def reconcile(weights: dict[Span, float]) -> list[Span]:
    """The spans without overlaps that weigh most together."""
    spans = sorted(weights, key=lambda s: (s[2], s[1], s[0]))
    best: list[tuple[float, int, bool]] = [(0.0, 0, False)]  # weight, number of spans before, taken
    ends = np.array([s[2] for s in spans])
    for i, span in enumerate(spans):
        before = int(np.searchsorted(ends[:i], span[1], "right"))
        with_it = best[before][0] + weights[span]
        best.append((with_it, before, True) if with_it > best[i][0] else (best[i][0], i, False))
    chosen, at = [], len(spans)
    while at:
        if best[at][2]:
            chosen.append(spans[at - 1])
        at = best[at][1]
    return chosen[::-1]


@dataclass
class Examples:
    """Rows, and what makes labelled texts of them.

    The texts are made where they are used, so they do not pass from one Python worker to another.
    """

    rows: DataFrame
    labelled: Callable[[pa.RecordBatch], Iterator[tuple[str, list[Span]]]]


def _given(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Span]]]:
    for text, spans in zip(batch.column(0), batch.column(1)):
        yield text.as_py() or "", [(s["kind"], s["start"], s["end"]) for s in spans.as_py() or []]


def train(examples: DataFrame | Examples, max_windows: int = 1_500, epochs: int = 12) -> Tagger:
    """Train on ``(text, spans)`` with spans as arrays of (kind, start, end), or on what ``rule_examples`` returns.

    Uses at most ``max_windows`` windows, picked by hash, that hold a digit or "@".
    Without any, the tagger proposes nothing.
    """
    schema = pa.schema([("window", pa.list_(pa.int8())), ("tags", pa.list_(pa.int8()))])
    if isinstance(examples, DataFrame):
        examples = Examples(examples.select("text", "spans"), _given)
    labelled = examples.labelled

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches(((_window(text, start).astype(np.int8), _tags(start, spans).astype(np.int8))
                            for batch in rows for text, spans in labelled(batch) for start in window_starts(text)), schema)

    made = examples.rows.transform(map_batches, cut, "window array<tinyint>, tags array<tinyint>").distinct()
    rows = stored(made.orderBy(F.xxhash64("window"), "tags").limit(max_windows), "training-windows").collect()
    tagger = Tagger.new(2 * len(KINDS) + 1)
    if not rows:
        tagger.p["bias"][0] = 100.0
        return tagger
    tagger.train(np.array([r["window"] for r in rows]), np.array([r["tags"] for r in rows]), epochs)
    return tagger


def rule_examples(docs: DataFrame, text_column: str = "text") -> Examples:
    """Examples for training without labels by hand.

    Every text comes as it is, labelled by the rules, and, if they find anything, once
    more with those spans written in forms that no rule knows. Texts without digits or
    "@" are left out.
    """
    def labelled(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Span]]]:
        for row in batch.column(0):
            text = row.as_py()
            spans = rule_spans(text)[0]
            yield text, spans
            if spans:
                yield in_other_forms(text, spans)

    return Examples(docs.where(F.col(text_column).rlike("[0-9@]")).select(text_column), labelled)


def in_other_forms(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its spans in forms that no rule finds, and their new places. Of overlapping spans the first is kept.

    The form is picked by the span's own characters, so equal texts come out equal.
    """
    out, written, at, length = [], [], 0, 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a < at:
            continue
        sign, forms = OTHER_FORMS[kind]
        new = regex.sub(sign, forms[zlib.crc32(text[a:b].encode()) % len(forms)], text[a:b])
        out += [text[at:a], new]
        length += a - at
        written.append((kind, length, length + len(new)))
        length, at = length + len(new), b
    return "".join([*out, text[at:]]), written


def find_personal_data(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, base, spans)`` per row of ``docs``: what the rules find, and that with what the tagger adds.

    Spans are (kind, start, end) in code points, end exclusive, ordered by kind and
    start. Null and empty texts have none; repeated rows are searched each; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, len(batch), 1_000):
                part = batch.slice(at, 1_000)
                texts = [t.as_py() or "" for t in part.column(1)]
                found = _search(texts, shared.value)
                yield from batches(((doc, _as_rows(base), _as_rows(spans)) for doc, (base, spans)
                                    in zip(part.column(0).to_pylist(), found)), FOUND)

    return docs.select(id_column, text_column).transform(map_batches, search, f"doc_id bigint, base {SPANS_DDL}, spans {SPANS_DDL}")


def _search(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    ruled = [rule_spans(text) for text in texts]
    places = [(i, start) for i, text in enumerate(texts) for start in window_starts(text)]
    weights: list[dict[Span, float]] = [{} for _ in texts]
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[at:at + WINDOWS_AT_ONCE]
        tags = tagger.decode(np.stack([_window(texts[i], start) for i, start in some]))
        for (i, start), row in zip(some, tags):
            for span, weight in proposed(row, start, len(texts[i])):
                weights[i][span] = max(weight, weights[i].get(span, 0.0))
    out = []
    for text, (base, refused), found in zip(texts, ruled, weights):
        taken = _joined([*base, *refused])
        free = {s: w for s, w in found.items() if _plausible(text, s) and not _overlaps(s, taken)}
        out.append((base, sorted([*base, *reconcile(free)], key=lambda s: (KINDS.index(s[0]), s[1], s[2]))))
    return out


def _plausible(text: str, span: Span) -> bool:
    """Added spans must hold what their kind cannot do without."""
    kind, part = span[0], text[span[1]:span[2]]
    if kind == "email":
        return len(part) > 4 and regex.search(f"@|{AT}", part) is not None
    if kind == "ip":
        numbers = regex.findall("[0-9]+", part)
        return len(numbers) == 4 and part.count(".") == 3 and _valid(kind, ".".join(numbers))
    return _valid(kind, part)


def _joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted((a, b) for _, a, b in spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _overlaps(span: Span, taken: tuple[list[int], list[int]]) -> bool:
    starts, ends = taken
    before = bisect_left(starts, span[2])
    return before > 0 and ends[before - 1] > span[1]


def _as_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": kind, "start": a, "end": b} for kind, a, b in spans]


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` masked; all other columns and null texts stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    place = docs.columns.index(text_column)

    def clean(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column(place).to_pylist()
            found = _search([t or "" for t in texts], shared.value)
            masked = [t if t is None else mask(t, spans) for t, (_, spans) in zip(texts, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.schema.field(place).type))

    return docs.transform(map_batches, clean, docs.schema)
