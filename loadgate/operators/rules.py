"""Row rules: size limits, CHECK conditions and value lists.

A rule is a name plus a boolean ``Column`` that is never NULL, so the rows that
pass and the rows that fail are complements by construction.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.contract import NUMBER, TEXT, Check, TableContract
from loadgate.functions.numbers import TOO_LONG, number_text_status

# --------------------------------------------------------------------------- length


def fits_column(df: DataFrame, contract: TableContract, name: str, unit: str = "chars") -> Column | None:
    """TRUE when a value fits its target column; NULL for a NULL value; None if unsized."""
    spec = contract.column(name)
    dtype = df.schema[name].dataType
    c = F.col(name)
    if spec.kind == TEXT and spec.length is not None:
        v = c if isinstance(dtype, T.StringType) else c.cast("string")
        size = F.octet_length(v) if unit == "bytes" else F.length(v)
        return size <= F.lit(spec.length)
    if spec.kind == NUMBER:
        target = spec.spark_type
        if isinstance(dtype, T.StringType):
            return F.when(c.isNotNull(), number_text_status(c, target) != F.lit(TOO_LONG))
        return F.when(c.isNotNull(), c.try_cast(target).isNotNull())
    return None


def length_predicate(df: DataFrame, contract: TableContract, nulls: str = "accept",
                     unit: str = "chars") -> Column:
    """TRUE when every sized column fits. A NULL fits unless ``nulls="reject"``."""
    preds = []
    for name in df.columns:
        if name.upper() not in {c.name.upper() for c in contract.columns}:
            continue
        fit = fits_column(df, contract, name, unit)
        if fit is None:
            continue
        preds.append(F.coalesce(fit, F.lit(nulls != "reject")))
    acc = F.lit(True)
    for p in preds:
        acc = acc & p
    return acc


def length_accept(df: DataFrame, contract: TableContract, nulls: str = "accept",
                  unit: str = "chars") -> DataFrame:
    """Rows whose sized columns all fit the target's declared sizes."""
    return df.filter(length_predicate(df, contract, nulls, unit))


def length_reject(df: DataFrame, contract: TableContract, unit: str = "chars") -> DataFrame:
    """Rows with at least one non-NULL value too long for its column; complement of accept."""
    return df.filter(~length_predicate(df, contract, "accept", unit))


# --------------------------------------------------------------------------- CHECK rules

_IDENT = r'(?:"[^"]+"|[A-Za-z_][A-Za-z0-9_$#]*)'
_LITERAL = r"(?:'(?:[^']|'')*'|[+-]?\d+(?:\.\d+)?)"
_VALUE_LIST = re.compile(
    rf"^\s*({_IDENT})\s+IN\s*\(\s*{_LITERAL}(?:\s*,\s*{_LITERAL})*\s*\)\s*$", re.IGNORECASE
)


def value_list_column(condition: str) -> str | None:
    """The column of a condition of the exact form ``COL IN (literal, ...)``, else None."""
    m = _VALUE_LIST.match(condition or "")
    if not m:
        return None
    return m.group(1).strip('"')


def domain_check(c: Column | str, values: Iterable) -> Column:
    """TRUE when the value is NULL or one of ``values`` (exact comparison); never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.coalesce(col.isin(*list(values)), F.lit(False))


# A text literal, or a name in double quotes.
_QUOTED = re.compile(r"""('(?:[^']|'')*')|"([^"]+)\"""")
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_COMPARISON = r"(?:<=|>=|<>|!=|=|<|>)"
_NAME = r"(?:`[^`]+`|\b[A-Za-z_]\w*\b)"
# A text literal, a name compared with a number, or a number compared with a name.
_WITH_NUMBER = re.compile(
    rf"('(?:[^']|'')*')"
    rf"|({_NAME})(?=\s*{_COMPARISON}\s*{_NUMBER}|\s+(?:NOT\s+)?(?:BETWEEN\s+{_NUMBER}|IN\s*\(\s*{_NUMBER}))"
    rf"|((?<![\w`.]){_NUMBER}\s*{_COMPARISON}\s*)({_NAME})(?!\s*\()", re.IGNORECASE
)


def spark_condition(condition: str, text_columns: Iterable[str] = ()) -> str:
    """A dictionary's CHECK condition as Spark reads it, whatever the session's ANSI settings.

    Names in double quotes become column names. A text column compared with a
    number is read as a number, and text that is none gives an unknown result.
    """
    texts = {c.upper() for c in text_columns}

    def as_number(name: str) -> str:
        return f"try_cast({name} AS DECIMAL(38,10))" if name.strip("`").upper() in texts else name

    quoted = _QUOTED.sub(lambda m: m[1] or f"`{m[2]}`", condition)
    return _WITH_NUMBER.sub(
        lambda m: m[1] or (as_number(m[2]) if m[2] else m[3] + as_number(m[4])), quoted)


@dataclass(frozen=True)
class CompiledCheck:
    name: str
    column: str


def attach_checks(df: DataFrame, checks: Sequence[Check], unknown: str = "reject",
                  prefix: str = "_ck") -> tuple[DataFrame, list[CompiledCheck]]:
    """Add one never-NULL boolean column per CHECK: TRUE when the row passes.

    An UNKNOWN result fails (``unknown="reject"``) except for a plain value list,
    where a NULL column passes; ``unknown="accept"`` gives the SQL rule. A
    condition Spark cannot resolve raises with the rule's name.
    """
    compiled: list[CompiledCheck] = []
    if not checks:
        return df, compiled
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    exprs: dict[str, Column] = {}
    try:
        for i, ck in enumerate(checks):
            cond = F.expr(spark_condition(ck.condition, texts))
            listed = value_list_column(ck.condition)
            if unknown == "accept":
                passed = F.coalesce(cond, F.lit(True))
            elif listed is not None:
                passed = F.coalesce(cond, F.col(listed).isNull())
            else:
                passed = F.coalesce(cond, F.lit(False))
            exprs[f"{prefix}{i}"] = passed
            compiled.append(CompiledCheck(ck.name, f"{prefix}{i}"))
        out = df.withColumns(exprs)
    except AnalysisException as err:
        for ck in checks:
            try:
                df.select(F.expr(spark_condition(ck.condition, texts)))
            except AnalysisException:
                raise ValueError(f"CHECK {ck.name} cannot be applied: {ck.condition}") from err
        raise
    return out, compiled


def check_accept(df: DataFrame, checks: Sequence[Check], unknown: str = "reject") -> DataFrame:
    """Rows that pass every CHECK."""
    tagged, compiled = attach_checks(df, checks, unknown)
    passed = F.lit(True)
    for c in compiled:
        passed = passed & F.col(c.column)
    return tagged.filter(passed).select(*df.columns)


def check_violations(df: DataFrame, checks: Sequence[Check], unknown: str = "reject") -> DataFrame:
    """Per CHECK, rows that break it and rows that keep it, each rule judged on all rows.

    One aggregation pass computes every rule's counts; the result is unpivoted to
    one row per rule.
    """
    tagged, compiled = attach_checks(df, checks, unknown)
    if not compiled:
        spark = df.sparkSession
        return spark.createDataFrame([], "constraint_name string, n_violations bigint, n_passing bigint")
    aggs = []
    for i, c in enumerate(compiled):
        aggs.append(F.count_if(~F.col(c.column)).alias(f"v{i}"))
        aggs.append(F.count_if(F.col(c.column)).alias(f"p{i}"))
    totals = tagged.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("constraint_name"),
                 F.col(f"v{i}").cast("bigint").alias("n_violations"),
                 F.col(f"p{i}").cast("bigint").alias("n_passing"))
        for i, c in enumerate(compiled)
    ])
    return totals.select(F.inline(rows))


def waiver_effect(df: DataFrame, all_checks: Sequence[Check], waived: Iterable[str],
                  unknown: str = "reject") -> DataFrame:
    """Input rows, rows passing the enforced CHECKs and rows passing all CHECKs, in one pass."""
    waived_set = {w.upper() for w in waived}
    tagged, compiled = attach_checks(df, all_checks, unknown)
    enforced = F.lit(True)
    everything = F.lit(True)
    for c in compiled:
        everything = everything & F.col(c.column)
        if c.name.upper() not in waived_set:
            enforced = enforced & F.col(c.column)
    return tagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_input"),
        F.count_if(enforced).cast("bigint").alias("n_pass_enforced"),
        F.count_if(everything).cast("bigint").alias("n_pass_all"),
    )
