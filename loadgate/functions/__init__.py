"""Column expressions shared by the operators: legacy dates, number text, blanks, defaults."""

from loadgate.functions.dates import legacy_date, legacy_timestamp
from loadgate.functions.numbers import number_text_status, parse_number_text
from loadgate.functions.text import is_blank, strip_blanks, sql_literal_text, sql_literal_column

__all__ = [
    "legacy_date",
    "legacy_timestamp",
    "number_text_status",
    "parse_number_text",
    "is_blank",
    "strip_blanks",
    "sql_literal_text",
    "sql_literal_column",
]
