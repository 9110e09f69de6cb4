"""Shape a source export to its target table.

Each step is one ``select``, so Catalyst folds them into a single projection
over the scan and prunes the source columns nobody uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.contract import DATE, NUMBER, TEXT, TableContract
from loadgate.functions.dates import legacy_date
from loadgate.functions.numbers import (
    BAD_TYPE,
    TOO_LONG,
    number_text_status,
    parse_number_text,
)
from loadgate.functions.text import is_blank, sql_literal_text

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
                 T.FloatType, T.DoubleType)


def _source_names(df: DataFrame) -> dict[str, str]:
    return {name.upper(): name for name in df.columns}


def carried_name(name: str) -> str:
    """Name under which a raw source column travels next to the target columns."""
    return f"src_{name.lower()}"


def conform_missing_columns(df: DataFrame, contract: TableContract, extra: str = "drop",
                            carry: Sequence[str] = ()) -> DataFrame:
    """Target columns in dictionary order, matched to source columns ignoring case.

    A target column the source lacks becomes a NULL of the target type. Source
    columns the target lacks are dropped (``extra="drop"``) or raise
    (``extra="error"``). Columns named in ``carry`` are kept raw as ``src_<name>``.
    """
    names = _source_names(df)
    target = {c.name.upper() for c in contract.columns}
    if extra == "error":
        unknown = [n for u, n in names.items() if u not in target]
        if unknown:
            raise ValueError(f"{contract.table}: source columns without a target column: {unknown}")
    cols = [
        F.col(names[c.name.upper()]).alias(c.name) if c.name.upper() in names
        else F.lit(None).cast(c.spark_type).alias(c.name)
        for c in contract.columns
    ]
    cols += [F.col(names[k.upper()]).alias(carried_name(k)) for k in carry]
    return df.select(*cols)


def _default_for(field: T.StructField, text: str) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.lit(text)
    return F.lit(text).try_cast(field.dataType)


def fill_defaults(df: DataFrame, contract: TableContract) -> DataFrame:
    """Replace NULL, empty or blank values with the column's declared default.

    The default is the dictionary's SQL literal read as a value; kept values are
    left untouched (no trimming or case change).
    """
    fields = {f.name: f for f in df.schema.fields}
    cols = []
    for name in df.columns:
        spec = next((c for c in contract.columns if c.name == name), None)
        text = sql_literal_text(spec.default_sql) if spec is not None else None
        if text is None or spec.kind not in (TEXT, NUMBER):
            cols.append(F.col(name))
            continue
        field = fields[name]
        missing = F.col(name).isNull()
        if isinstance(field.dataType, T.StringType):
            missing = missing | is_blank(F.col(name))
        cols.append(F.when(missing, _default_for(field, text)).otherwise(F.col(name)).alias(name))
    return df.select(*cols)


def _to_date(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return legacy_date(c)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    return F.lit(None).cast("date")


def conform_dates(df: DataFrame, contract: TableContract) -> DataFrame:
    """Parse the DATE columns of the target from legacy day/month/year text."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    dates = {c.name for c in contract.columns if c.kind == DATE}
    return df.select(*[
        _to_date(F.col(n), fields[n]).alias(n) if n in dates else F.col(n) for n in df.columns
    ])


def convert_number_text(df: DataFrame, column: str, dtype: T.DecimalType,
                        value_name: str | None = None, status_name: str = "status") -> DataFrame:
    """Add the decimal value of a number-text column and its conversion status."""
    c = F.col(column)
    return df.withColumns({
        value_name or column: parse_number_text(c, dtype),
        status_name: number_text_status(c, dtype),
    })


def convert_to_target(df: DataFrame, contract: TableContract, unit: str = "chars") -> DataFrame:
    """Convert conformed, default-filled columns to the target types in one projection.

    Adds ``_type_fail`` (number text that is not a number) and ``_length_fail``
    (text longer than its width, or a number with too many integer digits).
    Failed conversions are NULL, and so is NaN. Other columns pass through.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = {c.name: c for c in contract.columns}
    out: list[Column] = []
    type_fails: list[Column] = []
    length_fails: list[Column] = []
    for name in df.columns:
        spec = targets.get(name)
        src = F.col(name)
        dtype = fields[name]
        if spec is None:
            out.append(src)
            continue
        if spec.kind == TEXT:
            v = src if isinstance(dtype, T.StringType) else src.cast("string")
            if spec.length is not None:
                size = F.octet_length(v) if unit == "bytes" else F.length(v)
                length_fails.append(v.isNotNull() & (size > F.lit(spec.length)))
        elif spec.kind == NUMBER:
            target = spec.spark_type
            if isinstance(dtype, T.StringType):
                status = number_text_status(src, target)
                v = parse_number_text(src, target)
                type_fails.append(status == F.lit(BAD_TYPE))
                length_fails.append(status == F.lit(TOO_LONG))
            elif isinstance(dtype, NUMERIC_TYPES):
                v = src.try_cast(target)
                no_number = F.isnan(src) if isinstance(dtype, (T.FloatType, T.DoubleType)) else F.lit(False)
                length_fails.append(src.isNotNull() & v.isNull() & ~no_number)
            else:
                v = src.try_cast(target)
                type_fails.append(src.isNotNull() & v.isNull())
        elif spec.kind == DATE:
            v = _to_date(src, dtype)
        else:
            v = src.cast("string")
        out.append(v.alias(name))

    def any_of(conds: list[Column]) -> Column:
        if not conds:
            return F.lit(False)
        acc = F.coalesce(conds[0], F.lit(False))
        for c in conds[1:]:
            acc = acc | F.coalesce(c, F.lit(False))
        return acc

    out.append(any_of(type_fails).alias("_type_fail"))
    out.append(any_of(length_fails).alias("_length_fail"))
    return df.select(*out)
