"""Find person records registered twice under different codes.

Records are normalised (case, accents, spelling, document formatting). Those that
share a document, or a birth date and mother, are linked when their names agree but
for a letter, and linked records form clusters. No pairs are enumerated: a key shared
by many records links each of them to one, not to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.dates import legacy_date
from loadgate.operators.components import connected_components
from loadgate.session import stored

# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝáàâãäåéèêëíìîïóòôõöúùûüçñý"
PLAIN = "AAAAAAEEEEIIIIOOOOOUUUUCNYaaaaaaeeeeiiiiooooouuuucny"


def fold_name(c: Column) -> Column:
    """Upper-case letters and single spaces only: accents (composed or combining) folded,
    punctuation and digits dropped."""
    s = F.regexp_replace(c, r"\p{M}", "")
    s = F.translate(s, ACCENTED, PLAIN)
    s = F.upper(s)
    s = F.regexp_replace(s, r"[^A-Z]+", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return F.when(F.length(s) > 0, s)


def document_key(c: Column) -> Column:
    """Digits of a tax document with 11 or 14 digits, not all the same digit; else NULL."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    ok = F.length(d).isin(11, 14) & ~d.rlike(r"^(\d)\1*$")
    return F.when(ok, d)


def spelling(c: Column) -> Column:
    """A folded name with letters that sound alike written alike: Thiago and Tiago, Souza and Sousa, Markos and Marcos."""
    s = F.translate(F.regexp_replace(c, "PH", "F"), "YWKZH", "IVCS")
    return F.regexp_replace(s, r"([A-Z])\1+", "$1")


def person_signs(people: DataFrame, code: str, name: str, document: str, birth: str,
                 mother: str | None) -> DataFrame:
    """``(code, sign, name)``: what else must agree, and the name that must then agree or nearly so.

    Signs are the tax document, and the birth date with the mother's name. A birth
    date with exactly the same name suffices, so that sign holds the name itself.
    """
    spelled = spelling(fold_name(F.col(name)))
    born = legacy_date(F.col(birth)).cast("string")
    signs = [
        F.struct(F.concat(F.lit("document "), document_key(F.col(document))).alias("sign"), spelled.alias("name")),
        F.struct(F.concat(F.lit("born "), born, F.lit(" "), spelled).alias("sign"), F.lit("").alias("name")),
    ]
    if mother is not None:
        by_mother = F.concat(F.lit("born "), born, F.lit(" of "), spelling(fold_name(F.col(mother))))
        signs.append(F.struct(by_mother.alias("sign"), spelled.alias("name")))
    return (people.select(F.col(code).alias("code"), F.inline(F.array(*signs)))
            .where("code is not null and sign is not null and name is not null").distinct())


def name_keys(name: str) -> Column:
    """Keys that two names share when they are equal or differ in one letter, as ``(whole, key)`` structs.

    A replaced letter gives both names the same text around the same place. A
    dropped letter makes the longer name, without that letter, equal to the whole
    of the shorter one; only keys marked ``whole`` may start a group. The last
    letter of a word must agree, as it tells Mario from Maria.
    """
    inner = F.filter(F.sequence(F.lit(1), F.length(name)),
                     lambda i: ~F.substring(F.col(name), i + 1, F.lit(1)).isin("", " "))

    def key(whole: bool, text: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), text.alias("key"))

    def without(i: Column) -> Column:
        return F.overlay(F.col(name), F.lit(""), i, F.lit(1))

    return F.concat(
        F.array(key(True, F.col(name))),
        F.transform(inner, lambda i: key(True, F.concat(i.cast("string"), F.lit("?"), without(i)))),
        F.transform(inner, lambda i: key(False, without(i))),
    )


def person_links(signs: DataFrame) -> DataFrame:
    """``(code, first)``: every code linked to the smallest one with the same sign and nearly the same name.

    Only signs that several codes share are looked at. Names meet through equal
    keys, so a sign shared by very many records costs one link per record and
    key, never one per pair.
    """
    signs = stored(signs, "person-signs")
    shared = signs.groupBy("sign").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low < high")
    keys = signs.join(shared.select("sign"), "sign", "left_semi").select("code", "sign", F.inline(name_keys("name")))
    keys = stored(keys, "name-keys")
    first = keys.where("whole").groupBy("sign", "key").agg(F.min("code").alias("first"))
    return keys.join(first, ["sign", "key"]).where("code <> first").select("code", "first")


def person_clusters(people: DataFrame, code: str = "cd_pessoa", name: str = "nm_pessoa",
                    document: str = "nr_cpf_cnpj", birth: str = "dt_nascimento",
                    mother: str | None = "nm_mae") -> DataFrame:
    """Person codes that look like the same person, with their cluster and its size.

    Two records match when their names agree but for spelling or one letter and so
    does their tax document, or their birth date and mother's name; or when the
    birth date and the whole name agree. A shared document alone is not enough.
    One row per code in a cluster of two or more distinct codes: the code, the
    cluster id (its smallest code) and the number of codes in the cluster.
    """
    links = person_links(person_signs(people, code, name, document, birth, mother))
    clusters = connected_components(links).toDF("code", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_codes"))
    return clusters.join(sizes, "cluster_id").select(F.col("code").alias(code), "cluster_id", "n_codes")
