"""Column expressions over text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(body: str | Column) -> Column:
    """Binary UTF-8 text as a string, each invalid byte sequence replaced by U+FFFD.

    NULL stays NULL. Lone surrogate escapes inside JSON text are left to the JSON parser,
    which turns each into ``?``.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.make_valid_utf8(body.cast("string"))


def sanitize_text(c: str | Column) -> Column:
    """A string with invalid UTF-8 replaced by U+FFFD; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c)


def normalize_team_key(text: str | Column) -> Column:
    """Trimmed team text with ``frc`` prefixed unless present; blank becomes NULL."""
    text = F.col(text) if isinstance(text, str) else text
    t = F.trim(text)
    return F.when(t == "", F.lit(None)).when(t.startswith("frc"), t).otherwise(F.concat(F.lit("frc"), t))


def normalize_team_text(text: str | None) -> str | None:
    """The same rule for a parameter given on the driver."""
    if text is None:
        return None
    t = text.strip()
    if not t:
        return None
    return t if t.startswith("frc") else "frc" + t


def contains_literal(c: str | Column, fragment: str) -> Column:
    """Case-sensitive substring test in which ``%`` and ``_`` are plain characters."""
    c = F.col(c) if isinstance(c, str) else c
    return c.contains(F.lit(fragment))
