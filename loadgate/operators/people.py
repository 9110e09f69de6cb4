"""People in the exports: one code for a person registered twice, and copies that name nobody."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.functions.dates import legacy_date
from loadgate.functions.masks import mask_number, mask_text
from loadgate.operators.components import connected_components
from loadgate.operators.profiling import document_digits


def replaced_codes(people: DataFrame, person: str = "cd_pessoa", document: str = "nr_cpf_cnpj") -> DataFrame:
    """``(person, <person>_kept)`` for every code that another, smaller one of the same person replaces.

    Codes that share a document are one person, also through further codes.
    Punctuation in documents does not count; rows without a code or a digit are left
    out. Every code is linked to the smallest one of its document, so a document
    held by a million codes makes a million links, not all their pairs.
    """
    held = people.select(document_digits(F.col(document)).alias("document"), F.col(person).alias("code"))
    held = held.where("document is not null and code is not null").distinct()
    smallest = held.groupBy("document").agg(F.min("code").alias("first"))
    links = held.join(smallest, "document").where("code <> first").select("code", "first")
    return connected_components(links).where("node <> component").select(
        F.col("node").alias(person), F.col("component").alias(f"{person}_kept"))


def with_kept_codes(rows: DataFrame, replaced: DataFrame, person: str = "cd_pessoa") -> DataFrame:
    """``rows`` with the kept code in place of a replaced one, and all else unchanged."""
    code = F.coalesce(F.col("_kept"), F.col(person)).alias(person)
    return rows.join(replaced.toDF(person, "_kept"), person, "left").select(
        *[code if c == person else F.col(f"`{c}`") for c in rows.columns])


def rows_per_replaced_code(replaced: DataFrame, tables: Mapping[str, DataFrame], person: str = "cd_pessoa") -> DataFrame:
    """``replaced`` with the number of rows of each table that hold the replaced code, under the mapping's names."""
    for name, rows in tables.items():
        counts = rows.groupBy(person).agg(F.count(F.lit(1)).alias(name))
        replaced = replaced.join(counts, person, "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return replaced


def masked(rows: DataFrame, secret: str, numbers: Sequence[str] = (), texts: Sequence[str] = (),
           birthdays: Sequence[str] = ()) -> DataFrame:
    """``rows`` with people made unrecognisable: see ``mask_number`` and ``mask_text``.

    Of a birthday only the year stays, as the first of January; unreadable ones become
    NULL. Names of columns that the table lacks are ignored.
    """
    def mask(name: str) -> Column:
        c = F.col(f"`{name}`")
        if name in numbers:
            c = mask_number(c, secret)
        elif name in texts:
            c = mask_text(c, secret)
        elif name in birthdays:
            c = F.date_format(legacy_date(c), "'01/01/'yyyy")
        return c.alias(name)

    return rows.select(*map(mask, rows.columns))
