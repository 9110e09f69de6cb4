"""Text helpers: blank detection, trimming and reading SQL literal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of any kind (spaces, tabs, line breaks).
_EDGE_BLANKS = r"^\s+|\s+$"


def strip_blanks(c: Column) -> Column:
    """The text without leading and trailing whitespace."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def is_blank(c: Column) -> Column:
    """True for text that is empty or only whitespace; NULL stays NULL."""
    return c.rlike(r"^\s*$")


def sql_literal_text(text: str | None) -> str | None:
    """Read a dictionary default such as "'MIGRACAO' " or "0" as its value text.

    Trailing blanks are dropped, a quoted literal loses its quotes and a doubled
    quote inside stands for one quote; anything else is returned as written.
    """
    if text is None:
        return None
    s = text.strip()
    if len(s) >= 2 and s[0] == "'" and s[-1] == "'":
        return s[1:-1].replace("''", "'")
    return s


def sql_literal_column(c: Column) -> Column:
    """Spark-side version of :func:`sql_literal_text`, for dictionary DataFrames."""
    s = strip_blanks(c)
    quoted = s.rlike(r"^'.*'$") & (F.length(s) >= 2)
    inner = F.regexp_replace(F.regexp_extract(s, r"^'(.*)'$", 1), "''", "'")
    return F.when(quoted, inner).otherwise(s)
