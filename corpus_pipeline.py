"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept and works on all of it: toxic documents
go, then poor and depleted ones, then all but one document of each group of near
copies; personal data is masked, and what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm import jaccard, line_quality, packing, personal, toxicity
from loadgate.llm.words import read_ranks, tokenizer_file
from loadgate.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit(toxicity.labelled_texts(docs, labels)))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many texts of their source share.

    Near copies share most lines with each other, so a large group of them looks
    like boilerplate. Of every group that would vanish whole, one text stays as it is.
    """
    parts = stored(line_quality.shared_parts(docs, line_quality.boilerplate_lines(docs)), "shared-parts")
    body = F.xxhash64("text").alias("body")
    depleted = docs.select("doc_id", "text", body).join(
        parts.where(line_quality.is_depleted()).select("body").distinct(), "body", "left_semi")
    groups = jaccard.similar_documents(stored(depleted, "depleted"), percent=80, words=5).groupBy("group").agg(
        F.min(F.struct("doc_id", "text_hash"))["text_hash"].alias("body"), F.count_distinct("text_hash").alias("texts"))
    spared = groups.where("group is not null and texts > 1").select("body")
    return _measured(line_quality.without_boilerplate(docs, parts.join(spared, "body", "left_anti")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with a Jaccard similarity of 0.8 or more on 5-word shingles."""
    return jaccard.one_of_each(docs, percent=80, words=5)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    tagger = personal.train(personal.rule_examples(docs))
    return _measured(personal.without_personal_data(docs, tagger))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2048 tokens: one row per piece of a document, with its ids."""
    return packing.pack_documents(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, the length of the text, as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; every stage is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
