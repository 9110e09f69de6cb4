"""Token counts, importance resampling and whitening against the plain computation, on small rows with odd ones among them."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadgate.llm import importance, token_counts, whitening
from loadgate.llm.words import tokenizer_file

WORDS = "river stone Cloud amber LANTERN quiet Ünder copper 12345 meadow's signal::harbor zzyzxq winter".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


# Made up for the tests: texts with special strings, letters new in Unicode, combining accents and odd white space.
TEXTS = [
    (1, prose(1, 300)), (2, prose(1, 300)), (3, prose(3, 25)), (4, None), (5, ""), (6, " \n\t "), (7, "ok"), (7, "ok"),
    (None, "no id, Ünïcode ☃ é 12345   tabs\t\t\x1f\x85"), (8, "x" * 40_000), (9, prose(9, 4_000)),
    (10, "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> 's 'S İstanbul ΣΑΣ \U00010d4a\U0001e5d0 \U00016d40"), (11, prose(11, 20)),
    (12, prose(12, 19)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The extra columns bear names that the operators use themselves."""
    rows = [(i, t, "n", 0.5, [1]) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, score double, docs array<int>").repartition(3)


def test_token_counts_equal_the_library(docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(str(path))
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    for block_chars in (1, 4_000_000):
        rows = token_counts.count_tokens(docs, path, block_chars=block_chars).collect()
        assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_token_counts_of_a_tokenizer_that_keeps_white_space(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(str(path))
    rows = token_counts.count_tokens(docs, path).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(len(library.encode(t or "", add_special_tokens=False).ids) for _, t in TEXTS)


def test_tokenizers_with_other_added_tokens_are_refused():
    definition = tokenizer_file("word_bpe_49k.json").read_text("utf-8").replace('"lstrip": false', '"lstrip": true', 1)
    definition = definition.replace('"lstrip":false', '"lstrip":true', 1)
    with pytest.raises(ValueError):
        token_counts.WordSplitter(definition)


def plain_draw(texts, target, longest, buckets, min_words, percent, seed):
    """The same draw with one loop over all runs and one sort."""
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    s, t = (Counter(b for text in some for b in runs(text)[1]) for some in ([x for _, x in texts], target))
    n_s, n_t = s.total(), t.total()
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in s}
    rows = []
    for doc, text in texts:
        n_words, found = runs(text)
        h = int(hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((doc, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = {r[0]: i for i, r in enumerate(eligible[:len(eligible) * percent // 100], 1)}
    return sorted(((r[0], r[2], r[3], r[4], drawn.get(r[0])) for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_draw_equals_the_plain_computation(spark, docs, longest):
    target = [prose(20, 40), None, "", "zzyzxq ünder"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resample(docs, table, percent=50, longest=longest, buckets=97, min_words=20, seed=7).collect()
    assert sorted(map(tuple, rows), key=repr) == plain_draw(TEXTS, target, longest, 97, 20, 50, 7)


def test_frequent_runs_change_no_bucket():
    words = importance.words_of(prose(1, 50))
    table = {run: zlib.crc32(run) for run in (words[0], b" ".join(words[:2]))}
    assert importance.Runs(3, table)(words).tolist() == importance.Runs(3)(words).tolist()
    assert importance.Runs(2)([]).tolist() == []


def test_draw_of_no_documents(docs):
    assert importance.resample(docs.limit(0), docs.limit(0)).count() == 0


def vectors(n: int, width: int) -> list:
    rng = np.random.default_rng(5)
    return (rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + 30).astype("f4").tolist()


def test_whitening_equals_the_plain_computation(spark):
    good = vectors(200, 6)
    rows = [*enumerate(good), (900, good[0]), (900, good[0]), (None, good[1])]
    odd = [(901, None), (902, []), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (904, [math.nan] * 6), (905, [math.inf] * 6), (906, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id bigint, embedding array<float>, x int").repartition(3)
    found = whitening.whiten(table, components=4).collect()

    x = np.floor(64 * np.array(good, float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov((distinct - sums / n).T, bias=True))
    assert len(found) == 4 * len(rows) and {r["n"] for r in found} == {n}
    for row in found:
        i = {900: 0, None: 1}.get(row["vec_id"], row["vec_id"])
        k = -row["component"]
        assert row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert abs(row["whitened"]) == pytest.approx(abs((x[i] - sums / n) @ axes[:, k]) / math.sqrt(values[k]), abs=1e-7)
        assert row["explained"] == pytest.approx(values[k] / values.sum())
        assert row["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    """Made up: copies of one vector, no vector, and vectors that differ in one direction only."""
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id bigint, embedding array<double>")
    rows = whitening.whiten(line).collect()
    assert {r["component"] for r in rows} == {1} and rows[0]["explained"] == pytest.approx(1)
