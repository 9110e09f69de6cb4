"""Number text to decimals, with a status saying why a value did not convert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.functions.text import is_blank

# Surrounding blanks allowed; an optional sign, digits, and optionally a point and digits.
NUMBER_TEXT = r"^\s*([+-]?\d+(?:\.\d+)?)\s*$"

OK = "ok"
MISSING = "null"
BAD_TYPE = "type"
TOO_LONG = "length"


def _number(c: Column) -> Column:
    """The number text without blanks, or '' when the text is not a number."""
    return F.regexp_extract(c, NUMBER_TEXT, 1)


def parse_number_text(c: Column, dtype: T.DecimalType) -> Column:
    """Decimal value of number text, rounded half away from zero; NULL when it is not
    a number or has more integer digits than the type allows."""
    return F.nullif(_number(c), F.lit("")).try_cast(dtype)


def number_text_status(c: Column, dtype: T.DecimalType) -> Column:
    """'null' for missing or blank text, 'type' for text that is not a number,
    'length' for a number that does not fit ``dtype``, else 'ok'."""
    n = _number(c)
    return (
        F.when(c.isNull() | is_blank(c), F.lit(MISSING))
        .when(n == F.lit(""), F.lit(BAD_TYPE))
        .when(n.try_cast(dtype).isNull(), F.lit(TOO_LONG))
        .otherwise(F.lit(OK))
    )
