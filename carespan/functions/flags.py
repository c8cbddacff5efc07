"""Flag encodings used by the resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespan.functions.text import col_


def true_false_text(c: Column | str) -> Column:
    """'true' when the flag is 0 or NULL (an active assignee), else 'false'."""
    return F.when(F.coalesce(col_(c), F.lit(0)) == 0, F.lit("true")).otherwise(F.lit("false"))


def one_or_blank(c: Column | str) -> Column:
    """'1' when the flag is 1, else ''."""
    return F.when(col_(c) == 1, F.lit("1")).otherwise(F.lit(""))


def zero_as_blank(c: Column | str) -> Column:
    """The value as text, with 0 and NULL shown as ''."""
    c = col_(c)
    return F.when(F.coalesce(c, F.lit(0)) == 0, F.lit("")).otherwise(c.cast("string"))


def flag_text(c: Column | str, default: str = "0") -> Column:
    """The flag as decimal text, NULL as ``default``."""
    return F.coalesce(col_(c).cast("string"), F.lit(default))
