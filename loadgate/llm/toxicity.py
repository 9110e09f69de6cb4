"""Score texts for toxicity with a classifier trained by weak supervision.

Many small voters look at a text: one per word or word stem of a lexicon, which is
gathered from labelled documents, and some for patterns such as shouting. A voter says "toxic" or
abstains. A generative label model starts from how often each voter fires on labelled
texts of either class, refines these rates from the votes, finds which voters repeat each
other, and gives every training text a probability. A linear classifier learns those probabilities and
scores the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.llm.words import batches, map_batches
from loadgate.session import stored

WORDS = regex.compile(r"\p{L}[\p{L}\p{M}'’-]*\p{L}")
PATTERNS = {
    "<shouting>": regex.compile(r"(?:\b\p{Lu}{3,}\b[^\p{L}]{1,4}){5}"),
    "<exclaiming>": regex.compile(r"!{3,}"),
    "<masked>": regex.compile(r"\b\p{L}[*#@$]{2,}\p{L}?\b"),
    "<spelled out>": regex.compile(r"\b(?:\p{L}[.\-_ ]){4,}\p{L}\b"),
}
STEMS = range(3, 9)  # lengths of word stems that can be voters
COUNTED_AT_ONCE = 50_000  # words and stems that a task counts before Spark adds them up; bounds its memory
UNITS = pa.schema([("word", pa.string()), ("t", pa.int64()), ("c", pa.int64())])
SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


@dataclass(frozen=True)
class Toxicity:
    """A fitted linear classifier: a weight for each voter and a bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null counts as empty."""
        total = self.bias + sum(map(self.weights.__getitem__, self._voters(text or "")))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    @cached_property
    def _voters(self) -> Voters:
        return Voters(self.weights)


def forms(word: str) -> set[str]:
    """A word and its stems: first letters, followed by a hyphen."""
    return {word, *(word[:k] + "-" for k in STEMS if len(word) > k)}


def units(text: str) -> set[str]:
    """Distinct lower-case words of a text, and their stems."""
    return set().union(*map(forms, set(WORDS.findall(text.lower()))))


class Voters:
    """Called with a text, lists the voters that say "toxic" to it; remembers what recent words matched."""

    def __init__(self, names: Iterable[str], remember: int = 100_000) -> None:
        self._names, self._remember = set(names), remember
        self._matched: dict[str, tuple[str, ...]] = {}

    def __call__(self, text: str) -> list[str]:
        words = set(WORDS.findall(text.lower()))
        if len(self._matched) > self._remember:
            self._matched.clear()
        for word in words.difference(self._matched):
            self._matched[word] = tuple(self._names & forms(word))
        found = {name for word in words for name in self._matched[word]}
        return [*found, *(name for name, pattern in PATTERNS.items() if name in self._names and pattern.search(text))]


def fit(labelled: DataFrame, max_words: int = 400, min_texts: int = 8) -> Toxicity:
    """Learn from ``(text, toxic)`` with labels 0 or 1; see ``labelled_texts`` for a bounded sample.

    At most ``max_words`` words or stems become voters, each in ``min_texts`` toxic texts
    or more: a number, not a share, so that rare languages have voters too. Those come first
    that find a toxic text which more frequent ones miss. Rows without a label are left out.
    With no toxic text, or no word that tells them, every text gets the same score.
    """
    sample = stored(labelled.where("toxic in (0, 1)").select("text", "toxic"), "labelled")

    counts = sample.select("text", F.col("toxic").cast("int")).transform(map_batches, _unit_counts, "word string, t bigint, c bigint")
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n_toxic, n_clean = total["toxic"], total["n"] - total["toxic"]
    ratio = ((F.col("t") + 0.1) / (n_toxic + 1)) / ((F.col("c") + 0.1) / (n_clean + 1))
    lexicon = (
        counts.groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .where((F.col("t") >= min_texts) & (ratio >= 25))
        .orderBy(F.desc("t"), F.length("word"), "word").limit(20 * max_words).collect()
    )
    names = _without_repeats(row["word"] for row in lexicon) + list(PATTERNS)
    number = {name: i for i, name in enumerate(names)}

    def vote(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(number)
        for batch in rows:
            votes = (([number[v] for v in voters(text.as_py() or "")], label.as_py())
                     for text, label in zip(*batch.columns))
            yield from batches(votes, pa.schema([("votes", pa.list_(pa.int32())), ("toxic", pa.int32())]))

    if not n_toxic or not lexicon:
        share = (n_toxic + 0.5) / (total["n"] + 1)
        return Toxicity({}, math.log(share / (1 - share)) if share < 0.5 else 0.0)
    cast = sample.select("text", F.col("toxic").cast("int")).transform(map_batches, vote, "votes array<int>, toxic int")
    cast = cast.collect()  # one short list per labelled text
    words = _that_find_most([row["votes"] for row in cast if row["toxic"]], len(names) - len(PATTERNS), max_words)
    names = [names[i] for i in words] + list(PATTERNS)
    column = {number[name]: i for i, name in enumerate(names)}
    votes, toxic = np.zeros((len(cast), len(names)), bool), np.zeros(len(cast), bool)
    for i, row in enumerate(cast):
        votes[i, [column[v] for v in row["votes"] if v in column]], toxic[i] = True, row["toxic"]
    rates = np.stack([votes[toxic].mean(0), votes[~toxic].mean(0) if n_clean else np.zeros(len(names))], 1)
    posterior = label_model(votes, n_toxic / total["n"], rates)
    weights, bias = linear_classifier(votes, posterior)
    return Toxicity({name: float(w) for name, w in zip(names, weights)}, bias)


def _unit_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each unit is; a unit comes again once ``COUNTED_AT_ONCE`` are passed on."""
    seen = (Counter(), Counter())
    for batch in rows:
        for text, label in zip(*batch.columns):
            seen[label.as_py()].update(units(text.as_py() or ""))
            if len(seen[0]) + len(seen[1]) > COUNTED_AT_ONCE:
                yield from batches(_counted(*seen), UNITS, 5_000)
                seen = (Counter(), Counter())
    yield from batches(_counted(*seen), UNITS, 5_000)


def _counted(clean: Counter, toxic: Counter) -> Iterator[tuple]:
    yield from ((word, n, clean[word]) for word, n in toxic.items())
    yield from ((word, 0, n) for word, n in clean.items() if word not in toxic)


def _without_repeats(lexicon: Iterable[str]) -> list[str]:
    """The lexicon without words and stems all of whose words a stem before them finds."""
    chosen: dict[str, None] = {}
    for name in lexicon:
        stem = name.rstrip("-")
        longest = len(stem) + (name != stem)
        if not any(stem[:k] + "-" in chosen for k in STEMS if k < longest):
            chosen[name] = None
    return list(chosen)


def _that_find_most(toxic_votes: list[list[int]], n_words: int, most: int) -> list[int]:
    """At most ``most`` of the words 0 to ``n_words`` - 1, which are sorted by frequency.

    First those that find a toxic text which all words before them miss, then the rest.
    """
    first = {min(votes) for votes in toxic_votes if votes}
    return sorted(sorted(range(n_words), key=lambda word: word not in first)[:most])


def label_model(votes: np.ndarray, balance: float, rates: np.ndarray, belief: float = 200, rounds: int = 50) -> np.ndarray:
    """Probability of the toxic class for each row of ``votes`` (texts by voters), without their labels.

    Expectation maximisation over each voter's firing rates on toxic and on clean
    texts. ``rates`` (voters by two) are first estimates that count as ``belief``
    texts. Abstaining says nothing. Voters that fire together more often than the
    classes explain share their weight.
    """
    x = votes.astype(float)
    on_toxic, on_clean = rates.T + np.array([[0.002], [0.0005]])
    posterior = np.zeros(len(x))
    for _ in range(rounds):
        share = 1 / (1 + _repetition(x, posterior, on_toxic, on_clean))
        score = np.log(balance / (1 - balance)) + x @ (np.log(on_toxic / on_clean) * share)
        score[~votes.any(1)] -= 3
        updated = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
        on_toxic = (posterior @ x + belief * (rates[:, 0] + 0.002)) / (posterior.sum() + belief)
        on_clean = ((1 - posterior) @ x + belief * (rates[:, 1] + 0.0005)) / ((1 - posterior).sum() + belief)
    return posterior


def _repetition(x: np.ndarray, posterior: np.ndarray, on_toxic: np.ndarray, on_clean: np.ndarray) -> np.ndarray:
    """Per voter, the summed correlations above 0.3 with others that remain within the classes."""
    rest = x - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
    scale = np.sqrt((rest ** 2).sum(0)) + 1e-9
    within = (rest.T @ rest) / np.outer(scale, scale)
    np.fill_diagonal(within, 0)
    return np.where(within > 0.3, within, 0).sum(1)


def linear_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method."""
    x = np.hstack([votes.astype(float), np.ones((len(votes), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step * min(1, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: Toxicity, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every row of ``docs``; null and empty texts are scored as texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = (shared.value.score(text.as_py()) for text in batch.column(1))
            yield from batches(zip(batch.column(0).to_pylist(), found), SCORES, 10_000)

    return docs.select(id_column, text_column).transform(map_batches, rate, "doc_id bigint, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame, fold: int | None = None, folds: int = 5,
                   max_labels: int = 20_000) -> DataFrame:
    """``(text, toxic)`` of at most ``max_labels`` labelled documents, picked by a hash of their id.

    Documents of ``fold`` (see ``fold_of``) are left out. The labels are few enough
    to be sent to every task, so the documents are not shuffled.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null")
    if fold is not None:
        known = known.where(fold_of("doc_id", folds) != fold)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(max_labels)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def fold_of(id_column: str, folds: int = 5) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def without_toxic(docs: DataFrame, model: Toxicity, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_column)

    def keep(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < least for t in batch.column(place)], pa.bool_()))

    return docs.transform(map_batches, keep, docs.schema)
