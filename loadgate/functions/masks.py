"""Masks that keep the shape of a value: digits become digits, letters become letters.

The same secret gives the same mask. Each character depends on the whole value, which
takes Spark's own functions several times as long as these vectorised Python ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import shake_256

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "áàâãäéèêëíìîïóòôõöúùûüçñ", "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ")
_PLACES = {char: (alphabet, place) for alphabet in ALPHABETS for place, char in enumerate(alphabet)}
_DIGITS = re.compile("[0-9]")


def mask_number(c: Column, secret: str) -> Column:
    """``c`` with its digits 0-9 replaced; all other characters stay where they are.

    Values with equal digits get equal new digits and values with different ones
    different new digits, however they are punctuated, so links between tables
    survive. No value with a digit stays as it was. NULL stays NULL.
    """
    def mask(value: str) -> str:
        found = _DIGITS.findall(value)
        digits = iter(_other_digits(bytes(map(int, found)), secret)) if found else None
        return _DIGITS.sub(lambda _: str(next(digits)), value)

    return _each_value(mask)(c)


def mask_text(c: Column, secret: str) -> Column:
    """``c`` with every letter replaced by another letter and every digit by another digit.

    Upper and lower case stay, and accented letters become accented ones. Equal texts get equal
    masks. NULL stays NULL, and so do other characters, so a text keeps its length.
    """
    def other(char: str, n: int) -> str:
        if char not in _PLACES:
            return ALPHABETS[4 if char.isupper() else 3][n % 24] if char.isalpha() else char
        alphabet, place = _PLACES[char]
        return alphabet[(place + 1 + n % (len(alphabet) - 1)) % len(alphabet)]

    return _each_value(lambda value: "".join(map(other, value, _stream(secret, value.encode(), len(value)))))(c)


def _each_value(mask: Callable[[str], str]) -> Callable[[Column], Column]:
    @F.pandas_udf("string")
    def masked(values: pd.Series) -> pd.Series:
        return values.map(mask, na_action="ignore")

    return masked


def _stream(secret: str, seed: bytes, n: int) -> bytes:
    """``n`` bytes that follow from the secret and the seed."""
    return shake_256(secret.encode() + b"|" + seed).digest(n)


def _other_digits(digits: bytes, secret: str) -> bytes:
    """Other digits, as many: a reversible step for each length, so no two numbers meet.

    Three rounds scramble one half of the digits by a hash of the other, then every
    digit of one half moves on by the same step, and the rounds are undone. The step
    in the middle leaves no number in place, so neither does the whole.
    """
    middle = (len(digits) + 1) // 2
    changed, other = digits[middle:], digits[:middle]
    step = 1 + _stream(secret, b"step", 1)[0] % 9
    for turn, sign in ((1, 1), (2, 1), (3, 1), (0, 1), (3, -1), (2, -1), (1, -1)):
        moves = _stream(secret, bytes([turn, len(digits) % 256]) + other, len(changed)) if turn else [step] * len(changed)
        other, changed = bytes((digit + sign * move) % 10 for digit, move in zip(changed, moves)), other
    return changed + other
