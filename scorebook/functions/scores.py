"""Column expressions over match scores and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def played(red: str | Column = "red_score", blue: str | Column = "blue_score",
           strict: bool = False) -> Column:
    """Both scores at least 0 (``strict``: above 0). A NULL score fails.

    Two comparisons rather than ``least``: the conjunction of two NULL-yielding
    comparisons is never true, so a NULL score can not slip through a filter.
    """
    red, blue = F.col(red) if isinstance(red, str) else red, F.col(blue) if isinstance(blue, str) else blue
    if strict:
        return (red > 0) & (blue > 0)
    return (red >= 0) & (blue >= 0)


def winning_score(red: str = "red_score", blue: str = "blue_score") -> Column:
    """The larger of the two alliance scores."""
    return F.greatest(F.col(red), F.col(blue))


def null_negative(c: str | Column) -> Column:
    """A negative value becomes NULL; 0 and above are kept (used for Unix times)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c >= 0, c)


def on_either_side(team: str, red: str = "red_teams", blue: str = "blue_teams") -> Column:
    """True when ``team`` is an element of either alliance array (exact comparison).

    ``array_contains`` yields NULL for an array holding a NULL element and no match; the
    ``coalesce`` keeps the predicate two-valued so it can also be negated or projected.
    """
    return F.coalesce(F.array_contains(red, team), F.lit(False)) | F.coalesce(
        F.array_contains(blue, team), F.lit(False)
    )
