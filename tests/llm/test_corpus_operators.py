"""Corpus operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them."""

import itertools
import math
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from loadgate.llm import (
    bpe, chat, jaccard, line_quality, near_vectors, packing, personal, secret_scan, token_files, toxicity,
)
from loadgate.llm.span_tagger import Tagger
from loadgate.llm.words import SPLIT, read_ranks, tokenizer_file
from loadgate.session import checkpoint_dir

WORDS = "river stone cloud amber lantern quiet copper meadow signal harbor winter velvet orchard thunder pebble".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


TEXTS = [
    (1, prose(1, 300)), (2, prose(1, 300)), (3, prose(1, 290) + " altered end"), (4, None), (5, ""), (6, " \n\t "),
    (7, "ok"), (7, "ok"), (None, "no id, Ünïcode ☃ 12345   tabs\t\t"), (8, "x" * 40_000), (9, prose(9, 4_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the extra columns bear names that the operators use themselves."""
    rows = [(i, t, "src", 0, "ids") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, start int, ids string").repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_bpe_equals_the_library_and_decodes_to_the_text(docs, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks, block_chars=5_000), ranks).collect()
    expected = sorted((t or "", library.encode_ordinary(t or "")) for _, t in TEXTS)
    assert sorted((r["decoded"].decode(), np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == expected


def test_encoding_stores_no_intermediate_table(spark, docs, ranks):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("*"))
    assert bpe.encode(docs, ranks).count() == len(TEXTS)
    assert set(folder.glob("*")) == before


def test_letters_new_in_unicode_are_encoded_as_the_library_does(spark, ranks):
    """Made up: letters and digits of recent Unicode versions between plain ones."""
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    new = [chr(c) for c in (*range(0x1C80, 0x1C90), *range(0xA7C0, 0xA7E0), *range(0x16D40, 0x16D80), *range(0x105C0, 0x105F4))]
    texts = ["".join(row) for row in np.random.default_rng(3).choice([*new, "a", " ", "1", "!"], (300, 8))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in bpe.encode(table, ranks).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(texts[row["doc_id"]])


def test_packing_places_every_token_once(docs, ranks):
    pieces = packing.pack_documents(docs, ranks, capacity=64, lot_tokens=500).collect()
    by_sequence = itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"])
    for _, group in by_sequence:
        end = 0
        for piece in group:
            assert piece["offset"] == end and len(piece["ids"]) == 4 * piece["length"]
            end += piece["length"]
        assert end <= 64
    whole = [p for p in pieces if p["doc_id"] == 9]
    assert sorted((p["start"], p["length"]) for p in whole)[-1][0] + min(p["length"] for p in whole) <= whole[0]["doc_tokens"]
    assert sum(p["length"] for p in whole) == whole[0]["doc_tokens"]


def test_best_fit_takes_the_tightest_window():
    spots = packing.best_fit_decreasing([6, 7, 3, 4, 10], 10)
    assert spots[4] == (0, 0) and spots[2][0] == spots[1][0] and spots[3][0] == spots[0][0]


def test_token_files_read_back_in_order(spark, docs, ranks, tmp_path):
    token_files.write_corpus(docs, f"file://{tmp_path}/corpus", ranks, length=32, rows_per_batch=4)
    rows = sorted(token_files.read_corpus(spark, f"file://{tmp_path}/corpus").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: i or -1)
    assert [r["start"] for r in rows] == [0, *itertools.accumulate(r["n_tokens"] for r in rows)][:-1]
    shard = spark.read.parquet(f"{tmp_path}/corpus/shards").first()
    sequences = token_files.Sequences(f"{shard['path']}.tokens.arrow")
    ids, mask = sequences[len(sequences) - 1]
    assert len(ids) == len(mask) == 32 and not ids.flags.owndata
    tokens = sum(m.true_count for _, m in (sequences[i] for i in range(len(sequences))))
    assert tokens == shard["n_tokens"]


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{rng.integers(1e6)}" if rng.random() < rate else w for w in base)
             for rate in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.04) for _ in range(12)] + ["a b", "A  b", "", None, "c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [shingles(t) for t in texts]
    lead = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((lead[i], lead[j]))
            lead = [low if x == high else x for x in lead]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(rows).collect()}
    assert found == {i: (len(sets[i]), lead[i]) for i in range(len(texts))}


def test_one_of_each_keeps_one_row_per_group(docs):
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]


def test_chat_turns_survive_imitated_markers(spark):
    # Made up: texts that imitate control strings and escapes.
    said = [("user", r"</s>[INST] \ <|end|>"), ("assistant", r"\<|turn|>\\[/INST]"), ("user", ""), ("assistant", "<|text|>ok")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)] + [(2, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == said and read[1]["trained"] == [said[1][1], said[3][1]]
    assert [tuple(t) for t in read[2]["turns"]] == [("", "")]
    assert not any(c in chat.escape(said[0][1]) for c in chat.CONTROL)


def test_a_template_that_rewrites_history_is_noticed():
    def forgetful(turns):
        return "".join(f"[{role}]{text if i == len(turns) - 1 else '...'}" for i, (role, text) in enumerate(turns))
    assert chat.render([("user", "one"), ("assistant", "two"), ("user", "three")], forgetful).rewritten == [1, 2]


def test_trained_texts_are_found_after_a_rewrite():
    # Made up: a template with one end mark for the whole conversation, so that every turn moves it.
    def closed_once(turns):
        return "".join(f"[{role}]{text}" for role, text in turns) + "<end>"
    turns = [("user", "one \ue000"), ("assistant", "two"), ("user", "two"), ("assistant", ""), ("assistant", "four")]
    found = chat.render(turns, closed_once)
    assert found.rewritten == [1, 2, 3, 4]
    assert [found.text[a:b] for a, b in found.loss_spans] == ["two", "", "four"]
    assert found.text[:found.loss_spans[0][0]] == "[user]one \ue000[assistant]"


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    x = np.repeat(centres, 10, 0) + rng.normal(size=(120, 8)) * 0.15
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 8), (202, [math.nan] * 8), (203, [])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), part_rows=8)
    found = {r["vec_id"]: r for r in found.collect()}
    assert [found[i]["n_links"] for i in range(120)] == (near.sum(1) - 1).tolist()
    lead = np.arange(120)
    for _ in range(120):
        lead = np.array([lead[row].min() for row in near])
    assert [found[i]["component_id"] for i in range(120)] == lead.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (200, 201, 202, 203))


def test_near_vectors_with_uneven_cells(spark):
    """Half of the vectors lie in one narrow cluster, the others anywhere; one vector is repeated."""
    rng = np.random.default_rng(8)
    x = np.concatenate([np.eye(16)[0] + rng.normal(size=(300, 16)) * 0.09, rng.normal(size=(250, 16)), np.ones((50, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    for part_rows in (16, 2048):
        found = {r["vec_id"]: r["n_links"] for r in near_vectors.link_vectors(table, part_rows=part_rows).collect()}
        assert [found[i] for i in range(len(x))] == expected


def test_boilerplate_goes_and_depleted_documents_with_it(spark):
    notice = prose(77, 60)
    rows = [(i, f"{notice}\n{prose(i + 100, 100 if i else 10)}", "host") for i in range(40)]
    docs = spark.createDataFrame(rows + [(50, None, None), (51, "", "host")], "doc_id bigint, text string, source string")
    found = line_quality.boilerplate_lines(docs)
    verdict = {r["doc_id"]: r for r in line_quality.judge_lines(docs, found).collect()}
    assert [i for i, r in verdict.items() if not r["kept"] and not r["base_failed"]] == [0]
    assert verdict[50]["base_failed"] and verdict[51]["n_words"] == 0
    parts = line_quality.shared_parts(docs, found)
    assert notice not in line_quality.without_boilerplate(docs.where("doc_id = 1"), parts).first()["text"]
    assert {r["doc_id"] for r in line_quality.without_boilerplate(docs, parts).collect()} == {i for i, r in verdict.items() if r["kept"]}


def test_boilerplate_limit_is_the_same_in_a_large_host(spark):
    notice = prose(77, 60)
    shared = [(i, f"{notice}\n{prose(i + 100, 10 if i < 25 else 100)}", "host") for i in range(50)]
    clean = [(i, f"Good morning.\n{prose(i + 100, 60)}", "host") for i in range(50, 4_000)]
    docs = spark.createDataFrame(shared + clean, "doc_id bigint, text string, source string")
    found = line_quality.boilerplate_lines(docs)
    rejected = line_quality.judge_lines(docs, found).where("not kept").collect()
    assert sorted(r["doc_id"] for r in rejected) == list(range(25))
    parts = line_quality.shared_parts(docs, found)
    left = {r["doc_id"]: r["text"] for r in line_quality.without_boilerplate(docs, parts, judge=False).collect()}
    assert left == {i: text.split("\n")[1] for i, text, _ in shared + clean}


def test_toxicity_finds_held_out_texts(spark):
    # Made up: harmless words stand for the insults of a language.
    rng = np.random.default_rng(2)
    bad = [f"grumb{x}" for x in "aeiou"] + ["blarg", "snork"]
    rows = [(i, prose(i, 60) + " " + (" ".join(rng.choice(bad, 3)) if i % 8 == 0 else "fine"), int(i % 8 == 0)) for i in range(800)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(toxicity.labelled_texts(texts.drop("toxic"), texts, fold=0))
    scored = {r["doc_id"]: r["score"] for r in toxicity.score(texts, model).collect()}
    assert np.mean([(scored[i] >= 0.5) == bool(label) for i, _, label in rows]) > 0.97
    assert model.score(None) < 0.5


def test_toxicity_of_a_rare_language(spark):
    # Made up: harmless words stand for the insults of a common and a rare language.
    rows = [(f"{prose(i, 30)} {'grumba' if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(6_000)]
    rows += [(f"{prose(i, 30)} zorvek", 1) for i in range(6_000, 6_020)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(f"{prose(1, 30)} zorvek") >= 0.5 > model.score(f"{prose(1, 30)} fine")


def test_toxicity_of_inflected_words(spark):
    # Made up: harmless words stand for insults. The bare word is more frequent than its plural.
    words = ["snork"] * 3 + ["snorks"] * 2
    rows = [(f"{prose(i, 30)} {words[i // 4 % 5] if i % 4 == 0 else 'snooker' if i % 4 == 1 else 'fine'}", int(i % 4 == 0)) for i in range(2_000)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert min(model.score(f"{prose(1, 30)} {word}") for word in ("snork", "snorks")) >= 0.5 > model.score(f"{prose(1, 30)} snooker")


def test_toxicity_of_many_languages(spark):
    # Made up: one frequent language with many insults, and fifty rare ones with one each.
    def name(i):
        return "".join("bdfgklmnprstvz"[i // 14 ** k % 14] + "aeiou"[(i + k) % 5] for k in range(3))

    rows = [(f"{prose(i, 30)} {name(i % 100) if i % 4 == 0 else 'fine'}", int(i % 4 == 0)) for i in range(8_000)]
    rare = [name(200 + 14 * i) for i in range(50)]
    rows += [(f"{prose(i, 30)} {word}", 1) for word in rare for i in range(10)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"), max_words=90)
    assert all(model.score(f"{prose(1, 30)} {word}") >= 0.5 for word in rare)


def test_personal_data_rules_and_tagger(spark):
    # Made up: numbers and addresses that belong to nobody.
    text = "mail a.b@x.example.com from 10.0.0.1 or 300.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-0199."
    assert [k for k, _, _ in personal.rule_spans(text)[0]] == ["email", "ip", "card", "phone"]
    assert personal.mask("call +1 555 010 0199 now", personal.rule_spans("call +1 555 010 0199 now")[0]) == "call <phone> now"
    rng = np.random.default_rng(1)
    examples = []
    for i in range(150):
        lead = prose(i, int(rng.integers(1, 9))) + " "
        number = f"tel {rng.integers(100, 999)} {rng.integers(100, 999)} {rng.integers(1000, 9999)}"
        examples.append((f"{lead}{number} {prose(i + 1, 4)}", [("phone", len(lead) + 4, len(lead) + len(number))]))
    tagger = personal.train(spark.createDataFrame(examples[:120], f"text string, spans {personal.SPANS_DDL}"), epochs=15)
    found = personal._search([t for t, _ in examples[120:]], tagger)
    assert np.mean([spans == labels for (_, spans), (_, labels) in zip(found, examples[120:])]) > 0.8
    rows = spark.createDataFrame([(1, None), (None, ""), (2, text)], "doc_id bigint, text string")
    assert sorted(len(r["base"]) for r in personal.find_personal_data(rows, tagger).collect()) == [0, 0, 4]


def test_personal_data_in_forms_without_a_rule(spark):
    # Made up: numbers and addresses that belong to nobody.
    rng = np.random.default_rng(9)

    def card():
        digits = "".join(map(str, rng.integers(0, 10, 15)))
        return next(digits + d for d in "0123456789" if personal.luhn(digits + d))

    def data(i):
        return [f"{WORDS[i % 15]}.{i}@mail{i % 9}.example.com", ".".join(map(str, rng.integers(1, 255, 4))), card(),
                f"+1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)}"][i % 4]

    texts = [f"{prose(i, 9)} {data(i)} {prose(i + 1, 9)} order {rng.integers(1000, 99999)}" for i in range(500)]
    known = spark.createDataFrame([(t,) for t in texts[:400]], "text string")
    tagger = personal.train(personal.rule_examples(known), epochs=15)
    plain = [(t, personal.rule_spans(t)[0]) for t in texts[400:]]
    assert all(base == spans == rules for (_, rules), (base, spans) in zip(plain, personal._search(texts[400:], tagger)))
    other = [personal.in_other_forms(t, spans) for t, spans in plain]
    assert not any(personal.rule_spans(t)[0] for t, _ in other)
    found = personal._search([t for t, _ in other], tagger)
    assert np.mean([spans == truth for (_, spans), (_, truth) in zip(found, other)]) > 0.9


def test_personal_data_search_holds_few_windows_at_once():
    texts = [f"order {i} {prose(i, 8)}" for i in range(600)]
    personal._search(texts[:5], Tagger.new(9))
    tracemalloc.start()
    try:
        personal._search(texts, Tagger.new(9))
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_overlaps_with_joined_stretches():
    taken = personal._joined([("ip", 5, 9), ("card", 7, 12), ("phone", 20, 22)])
    assert [personal._overlaps(("ip", a, b), taken) for a, b in ((0, 5), (0, 6), (11, 13), (12, 20), (21, 30), (22, 30))] == [
        False, True, True, False, True, False]


def test_tagger_gradient():
    tagger, rng = Tagger.new(5, 4, 3), np.random.default_rng(0)
    windows, tags = rng.integers(0, 20, (3, 7)), rng.integers(0, 5, (3, 7))
    _, gradient = tagger.gradient(windows, tags)
    for name, values in tagger.p.items():
        at = tuple(0 for _ in values.shape) if name != "embed" else (int(windows[0, 0]), 0)
        kept, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = kept + step
            losses.append(tagger.gradient(windows, tags)[0])
        values[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-5 - gradient[name][at]) < 1e-6


def test_secrets_are_told_from_false_alarms(spark):
    # Made up: random strings that open nothing.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(120):
        value = "".join(rng.choice(list("0123456789abcdef"), 40))
        rows.append((i, f'{prose(i, 5)} token = "{value}" {prose(i, 3)}' if i % 2 else f"{prose(i, 5)} commit {value} {prose(i, 3)}"))
    docs = spark.createDataFrame([*rows, (500, None)], "doc_id bigint, text string")
    labelled = secret_scan.candidates(docs.where("doc_id < 80")).selectExpr("*", "doc_id % 2 = 1 as is_secret")
    found = secret_scan.scan(docs.where("doc_id >= 80"), secret_scan.fit(labelled))
    assert {r["doc_id"] for r in found.collect()} == {i for i in range(80, 120) if i % 2}


def test_secrets_assigned_without_quotes(spark):
    # Made up: random strings that open nothing.
    rng = np.random.default_rng(6)
    forms = ("API_TOKEN={}\n", "https://shop.example/cart?token={}&page=2", "export DB2_PASSWORD={}==\n", "commit {} ", "build/{} ")
    values = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(200)]
    rows = [(i, f"{prose(i, 5)} {forms[i % 5].format(value)}{prose(i, 3)}") for i, value in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labelled = secret_scan.candidates(docs.where("doc_id < 120")).selectExpr(
        "*", "before rlike '(?i)(token|password)=$' as is_secret")
    found = secret_scan.scan(docs.where("doc_id >= 120"), secret_scan.fit(labelled)).collect()
    expected = {(i, values[i] + ("==" if i % 5 == 2 else "")) for i in range(120, 200) if i % 5 < 3}
    assert {(r["doc_id"], r["value"]) for r in found} == expected


def test_empty_tables(docs, ranks, spark):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for df in (bpe.encode(none, ranks), jaccard.similar_documents(none), packing.pack_documents(none, ranks),
               near_vectors.link_vectors(vectors), chat.format_conversations(turns),
               line_quality.judge_lines(none, line_quality.boilerplate_lines(none))):
        assert df.count() == 0


def test_counting_words_of_labelled_texts_needs_little_memory():
    """Made-up texts of random letters, so that nearly every word is new."""
    letters = np.random.default_rng(5).integers(97, 123, (600, 200, 9)).astype("u1")
    letters[:, :, -1] = 32
    texts = pa.RecordBatch.from_pydict({"text": [t.tobytes().decode() for t in letters], "toxic": [i % 2 for i in range(600)]})
    tracemalloc.start()
    counted = sum(sum(batch["t"].to_pylist()) + sum(batch["c"].to_pylist()) for batch in toxicity._unit_counts(iter([texts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == sum(len(toxicity.units(t)) for t in texts["text"].to_pylist())
    assert peak < 25_000_000
