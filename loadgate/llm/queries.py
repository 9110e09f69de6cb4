"""Ready-to-run corpus jobs: each takes a session and the folder holding the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm import (
    bpe, importance, jaccard, line_quality, near_vectors, packing, personal, token_counts, token_files, toxicity, whitening,
)
from loadgate.llm.words import read_ranks, tokenizer_file
from loadgate.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the many-language byte-level vocabulary and decoded again, as digests.

    doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded bytes, equal to the text's).
    """
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.floor(F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as Arrow token files and read back: place, length and checksum of each.

    doc_id, start (ids of all documents before it), n_tokens (with the end id) and
    ids_crc32 of the ids as little-endian unsigned 32-bit integers.
    """
    target = work_folder(spark, "tokens")
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    token_files.write_corpus(_table(spark, folder, "documents"), target, ranks, end_id=0)
    return token_files.read_corpus(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens: where each piece of a document lies.

    doc_id, start, length, ids_crc32 of the piece's ids, doc_tokens, sequence_id and offset.
    """
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(_table(spark, folder, "documents"), ranks, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set of 5-word shingles and the group of near copies it belongs to.

    doc_id, n_shingles and component_id, the smallest doc_id reachable by links of
    Jaccard similarity 0.8 or more.
    """
    found = jaccard.similar_documents(_table(spark, folder, "documents"), percent=80, words=5)
    return found.select("doc_id", "n_shingles", "component_id")


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word, symbol and repetition counts and whether it is kept.

    Rejected are documents that fail the base rules and those that hold little but
    lines which many documents of their source share.
    """
    docs = _table(spark, folder, "documents")
    return line_quality.judge_lines(docs, line_quality.boilerplate_lines(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, from a classifier that has not seen the labels of one document in five.

    doc_id, held_out (its label was not used), score from 0 to 1 and predicted (score of 0.5 or more).
    """
    docs = _table(spark, folder, "documents")
    known = toxicity.labelled_texts(docs, _table(spark, folder, "labels"), fold=0)
    return toxicity.score(docs, toxicity.fit(known)).select(
        "doc_id", F.coalesce(toxicity.fold_of("doc_id") == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the number of others within a cosine of 0.9 and the group they form.

    vec_id, n_links, component_id (smallest vec_id reachable by links) and kept (the vector that names its group).
    """
    return near_vectors.link_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    doc_id, n_email, n_ip, n_card and n_phone found by the rules, base_sha256 of
    those spans (kind:start:end, comma-joined) and spans, all spans written alike.
    """
    docs = _table(spark, folder, "documents")
    tagger = personal.train(personal.rule_examples(docs))
    found = personal.find_personal_data(docs, tagger)
    written = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
               for c in ("base", "spans")}
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(written["base"], 256).alias("base_sha256"), written["spans"].alias("spans"))


def token_counts_by_document(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Every document's length in tokens of the lower-case vocabulary, to plan context windows and budgets.

    doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).
    """
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents to train on when the model should do well on texts like the benchmark's.

    doc_id, n_features, weight, score and rank (null for documents that were not drawn).
    """
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, seed=2024)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 principal components, each with variance 1.

    vec_id, component, n, deviation, whitened, explained and identity_error, as
    ``whitening.whiten`` describes them.
    """
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=16)
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
