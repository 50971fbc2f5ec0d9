"""Parsing of basket text lines into integer item arrays.

A line is stripped of the characters U+0000 to U+0020 at both ends and split
on single spaces.  Every token must be an optional ``+`` or ``-`` followed by
one or more decimal digits of any script (full-width digits count) whose value
lies in the 32-bit signed range; leading zeros are allowed.

All checks are JVM-side column expressions, so parsing stays inside the scan
stage and needs no Python worker.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Built from the Unicode database rather than listed, so every script's
    digits (about 650 characters) translate to ``0``-``9``.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_table()

# Reasons a line is malformed, in the order they are tested.
REASON_BLANK = "blank"
REASON_EMPTY_TOKEN = "empty_token"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"

# The characters stripped from both ends of a line: U+0000 to U+0020.
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x21))
# A stripped line whose digits are ASCII parses when it matches this pattern.
# Possessive repeats need no stack for each item, so baskets can be of any length.
_INTEGER_LINE = r"\A[+-]?[0-9]++(?: [+-]?[0-9]++)*+\z"


def strip_controls(line: Column) -> Column:
    """Remove U+0000 to U+0020 from both ends of a string."""
    return F.btrim(line, F.lit(EDGE_CHARACTERS))


def ascii_line(line: Column) -> Column:
    """The stripped line with digits of any script as ASCII digits.

    Only lines holding a non-ASCII character (more bytes than characters)
    go through the digit table.
    """
    stripped = strip_controls(line)
    return F.when(F.length(stripped) == F.octet_length(stripped), stripped).otherwise(
        F.translate(stripped, DIGITS_FROM, DIGITS_TO)
    )


def split_values(ascii: Column, dtype: str = "int") -> Column:
    """Tokens of an :func:`ascii_line` as numbers; tokens that do not parse become NULL."""
    return F.split(ascii, " ", -1).try_cast(f"array<{dtype}>")


def reason_of(ascii: Column, values: Column) -> Column:
    """Why a line does not parse, from its :func:`ascii_line` and :func:`split_values`.

    The first reason that holds wins: ``blank`` (nothing left after
    stripping), ``empty_token`` (two spaces in a row), ``not_integer`` (a
    token that is not a sign and digits), ``out_of_range`` (a value beyond
    32 bits).  NULL when the line parses.
    """
    return (
        F.when(ascii == "", F.lit(REASON_BLANK))
        .when(ascii.contains("  "), F.lit(REASON_EMPTY_TOKEN))
        .when(~ascii.rlike(_INTEGER_LINE), F.lit(REASON_NOT_INTEGER))
        .when(F.exists(values, lambda v: v.isNull()), F.lit(REASON_OUT_OF_RANGE))
    )


def tokens(line: Column) -> Column:
    """The line's tokens after stripping, with digits of any script as ASCII."""
    return F.split(ascii_line(line), " ", -1)


def malformed_reason(line: Column) -> Column:
    """Why a line does not parse, or NULL when it does (see :func:`reason_of`)."""
    ascii = ascii_line(line)
    return reason_of(ascii, split_values(ascii))


def token_values(line: Column, dtype: str = "int") -> Column:
    """Integer values of the line's tokens, in written order.

    Meant for lines whose :func:`malformed_reason` is NULL; tokens that do not
    parse become NULL instead of failing.
    """
    return split_values(ascii_line(line), dtype)


def item_set(items: Column) -> Column:
    """A basket as a set: distinct non-NULL items, ascending."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))


def value_set(values: Column) -> Column:
    """Distinct values, ascending, of an array known to hold no NULL."""
    return F.array_sort(F.array_distinct(values))
