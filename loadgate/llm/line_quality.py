"""Drop boilerplate lines and reject documents that hold little else.

A line that many different documents of one host share (menus, notices, headers)
is boilerplate. Lines are normalised and hashed, the distinct texts that hold a
line are counted per host, and lines above the limit are removed. The limit is a
number of texts, the same for small and large hosts. A document that loses most of
its words is depleted and rejected. Exact copies of a text count once, so a text is
not boilerplate because it was copied.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.session import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def words_in(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A column alone does not promise that: a filter pushed below a projection takes
    its expressions along, and would compute them anew for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text."""
    windows = _let(words, lambda all_words: F.slice(
        F.transform(all_words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("window"), i.alias("at"))),
        1, F.greatest(F.size(all_words) - 2, F.lit(0)),
    ))
    again = _let(F.sort_array(windows), lambda s: F.filter(s, lambda x, j: (
        (x["window"] == F.get(s, j + 1)["window"]) | (x["window"] == F.get(s, j - 1)["window"]))))
    places = F.flatten(F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.size(F.array_distinct(places)).cast("bigint")


def base_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A document fails with fewer than 50 words or when more than half of its words
    lie in repeated three-word windows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"__words": words_in(F.col(text)), "__lines": lines})
    measured = split.withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("bigint"),
        "n_symbols": (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_repeat_words": repeated_words(F.col("__words")),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).drop("__words", "__lines")


def normalised_line(line: Column) -> Column:
    """Lower case, single spaces, digits as zeros: lines that differ only in these are the same line."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(line), SPACE, " ")), "[0-9]", "0")


def boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", min_texts: int = 20) -> DataFrame:
    """``(host, line)`` hashes of the lines that more than ``min_texts`` distinct texts of a host share."""
    placed = docs.select(_host(host), F.xxhash64(text).alias("body"), F.array_distinct(_line_hashes(text)).alias("lines"))
    counts = placed.select("host", "body", F.explode("lines").alias("line")).groupBy("host", "line").agg(
        F.count_distinct("body").alias("n"))
    return stored(counts.where(F.col("n") > min_texts).select("host", "line"), "boilerplate")


def judge_lines(docs: DataFrame, found: DataFrame, host: str = "source", text: str = "text",
                max_removed_percent: float = 50.0) -> DataFrame:
    """``docs`` with the base measures, ``removed_words`` (in the lines of ``found``) and ``kept``.

    ``kept`` is false for documents that fail the base rules and for those that
    lose more than ``max_removed_percent`` of their words with their boilerplate
    lines. Documents without a host form one host; null and empty texts fail the
    base rules; repeated rows are judged alike; an empty table stays empty. All
    columns of ``docs`` are returned except those with the names of the measures,
    which are replaced.
    """
    removed = shared_parts(docs, found, host, text).select("host", "body", "removed_words")
    own = [c for c in docs.columns if c not in ("removed_words", "kept")]
    measured = base_measures(docs.select(own), text).withColumns({"__host": _host(host), "__body": F.xxhash64(text)})
    judged = measured.join(
        stored(removed, "removed-words").toDF("__host", "__body", "removed_words"), ["__host", "__body"], "left"
    ).withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    depleted = 100 * F.col("removed_words") > max_removed_percent * F.col("n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("__host", "__body")


def shared_parts(docs: DataFrame, found: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The lines of ``found`` in every text that holds some, one row per host and distinct text.

    host, body (xxhash64 of the text), removed_words (words in those lines),
    text_words (all its words) and cut (hashes of those lines).
    """
    sizes = _line_sizes(text)
    lines = docs.select(
        _host(host), F.xxhash64(text).alias("body"), F.aggregate(sizes, F.lit(0), lambda s, n: s + n).alias("text_words"),
        F.posexplode(F.arrays_zip(_line_hashes(text).alias("line"), sizes.alias("words"))).alias("at", "x"),
    ).select("host", "body", "text_words", "at", F.col("x.line").alias("line"), F.col("x.words").alias("words"))
    return lines.join(found, ["host", "line"]).dropDuplicates(["host", "body", "at"]).groupBy("host", "body").agg(
        F.sum("words").cast("bigint").alias("removed_words"), F.first("text_words").alias("text_words"),
        F.collect_set("line").alias("cut"))


def without_boilerplate(docs: DataFrame, parts: DataFrame, host: str = "source", text: str = "text",
                        max_removed_percent: float = 50.0, judge: bool = True) -> DataFrame:
    """``docs`` with the lines of ``parts`` (see ``shared_parts``) cut out of their texts.

    With ``judge``, documents that fail the base rules or are depleted are left out,
    as ``judge_lines`` finds them. Texts are joined once. Null texts stay null; all
    columns come out as they were, whatever their names.
    """
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"),
                        _host(host), F.xxhash64(text).alias("body"))
    if judge:
        whole = base_measures(whole).where("not base_failed").select("row", "text", "host", "body")
    joined = whole.join(parts, ["host", "body"], "left")
    if judge:
        joined = joined.where(F.coalesce(~is_depleted(max_removed_percent), F.lit(True)))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        "cut", F.xxhash64(normalised_line(line)))), "\n")
    cleaned = F.when(F.col("cut").isNull(), F.col("text")).otherwise(left)
    return joined.select(F.col("row").withField(text, cleaned).alias("row")).select("row.*")


def is_depleted(max_removed_percent: float = 50.0) -> Column:
    """True for rows of ``shared_parts`` whose text loses more than that share of its words."""
    return 100 * F.col("removed_words") > max_removed_percent * F.col("text_words")


def _host(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias("host")


def _lines(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _line_hashes(text: str) -> Column:
    return F.transform(_lines(text), lambda line: F.xxhash64(normalised_line(line)))


def _line_sizes(text: str) -> Column:
    return F.transform(_lines(text), lambda line: F.size(words_in(line)))
