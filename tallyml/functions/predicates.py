"""Padding-aware string tests.

Census strings are delivered with a leading space (``' Divorced'``).  Some tests look at the
value exactly as stored, others after removing the leading U+0020 spaces, and one lower-cases
the value first.  A null value fails every test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_MODES = ("exact", "trimmed", "prefix", "contains")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ltrim_spaces(c: str | Column) -> Column:
    """Remove leading U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.ltrim(_col(c))


def lower_contains(c: str | Column, needle: str) -> Column:
    """Case-insensitive substring test: the lower-cased value contains ``needle``."""
    return F.lower(_col(c)).contains(needle.lower())


def matches(c: str | Column, value: str, mode: str = "exact") -> Column:
    """String test on a column; never null.

    ``exact``     the value equals ``value``, padding included, case-sensitive.
    ``trimmed``   the value with leading spaces removed equals ``value``.
    ``prefix``    the value with leading spaces removed starts with ``value``.
    ``contains``  the lower-cased value contains ``value`` lower-cased.
    """
    col = _col(c)
    if mode == "exact":
        test = col == F.lit(value)
    elif mode == "trimmed":
        test = ltrim_spaces(col) == F.lit(value)
    elif mode == "prefix":
        test = ltrim_spaces(col).startswith(value)
    elif mode == "contains":
        test = lower_contains(col, value)
    else:
        raise ValueError(f"unknown match mode {mode!r}; expected one of {MATCH_MODES}")
    return F.coalesce(test, F.lit(False))


def indicator(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a null predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def is_unknown_marker(c: str | Column) -> Column:
    """True where the value is the unknown marker '?' once surrounding spaces are removed."""
    return F.coalesce(F.trim(_col(c)) == F.lit("?"), F.lit(False))
