"""Text cleaning: blanks, trimming, case-blind comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only the space character)."""
    return F.trim(col_(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or spaces only."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def has_text(c: Column | str) -> Column:
    """True when the value contains a non-space character (NULL is False)."""
    return ~is_blank(c)


def or_empty(c: Column | str) -> Column:
    """NULL as the empty string."""
    return F.coalesce(col_(c), F.lit(""))


def nonblank_or_null(c: Column | str) -> Column:
    """The trimmed value, or NULL when it is blank."""
    t = F.trim(col_(c))
    return F.when(t != F.lit(""), t)


def fold_key(c: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces; NULL stays NULL."""
    return F.lower(F.rtrim(col_(c)))


def code_key(c: Column | str) -> Column:
    """Case-blind key of a trimmed code where NULL and '' are the same value."""
    return F.lower(F.coalesce(F.trim(col_(c)), F.lit("")))


def decimal_text(c: Column | str) -> Column:
    """An integer column as decimal text; NULL stays NULL."""
    return col_(c).cast("string")
