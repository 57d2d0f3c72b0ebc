"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def person_name(first: str | Column, last: str | Column) -> Column:
    """``first_name``, one space, ``last_name`` as stored; a NULL part is skipped."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string, which the source database treats alike."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def too_long(c: str | Column, limit: int) -> Column:
    """True when the text has more than ``limit`` characters; NULL is never too long."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(limit), F.lit(False))


def like_contains(text: str) -> str:
    """SQL LIKE pattern matching ``text`` anywhere.

    ``%`` and ``_`` inside ``text`` stay wildcards.  Backslash must be an
    ordinary character, so it is doubled: Spark's LIKE treats a single
    backslash as its escape character.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def flag(cond: Column) -> Column:
    """A never-NULL boolean: unknown counts as false."""
    return F.coalesce(cond, F.lit(False))
