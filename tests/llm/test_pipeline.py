"""The corpus pipeline from documents to packed sequences, on small rows."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "river stone cloud amber lantern quiet copper meadow signal harbor winter velvet orchard thunder pebble".split()
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int, removed_words string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 30 near copies, clean texts, a null and an empty one, labels; column names clash with measures."""
    lines = [prose(i, 12) for i in range(10)]
    near = [(i, "\n".join([*lines, prose(100 + i, 12)]), "one-host") for i in range(30)]
    clean = [(i, f"{prose(i, 90)}\n{prose(i + 5_000, 20)}", "other") for i in range(30, 90)]
    toxic = [(i, f"{prose(i, 80)} {'snork blarg' if i % 2 else 'fine'}", "other") for i in range(90, 290)]
    rows = [(i, t, "en", s, len(t or ""), 77, "own") for i, t, s in [*near, *clean, *toxic, (990, None, None), (991, "", "other")]]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(90, 290)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_one_of_a_group_of_near_copies_survives_the_quality_rules(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"]: r for r in corpus_pipeline.drop_poor(spark, docs, folder).collect()}
    assert len([i for i in kept if i < 30]) == 1 and set(range(30, 290)) <= set(kept)
    assert not {990, 991} & set(kept)
    assert {(r["n_words"], r["removed_words"]) for r in kept.values()} == {(77, "own")}
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())


def test_pipeline_keeps_clean_documents_and_one_near_copy(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert len([i for i in ids if i < 30]) == 1 and set(range(30, 90)) <= ids
    assert not {i for i in ids if 90 <= i < 290 and i % 2}
