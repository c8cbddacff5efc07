"""Text to number coercions that never fail a job on dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespan.functions.text import col_

_WHOLE = r"^[+-]?[0-9]+$"
_UNSIGNED_WHOLE = r"^[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def whole_number(c: Column | str) -> Column:
    """Optionally signed whole number within bigint range, else NULL.

    The pattern guard matters: a bare cast would also accept padded text.
    """
    c = col_(c)
    return F.when(c.rlike(_WHOLE), c.try_cast("bigint"))


def unsigned_whole_number(c: Column | str) -> Column:
    c = col_(c)
    return F.when(c.rlike(_UNSIGNED_WHOLE), c.try_cast("bigint"))


def copay_amount(c: Column | str) -> Column:
    """Copay text to an integer amount.

    Surrounding spaces are removed; a plain decimal numeral is rounded half
    away from zero to cents and then truncated toward zero, so '19.996'
    gives 20 and '19.99' gives 19.  Anything else gives NULL.
    """
    t = F.trim(col_(c))
    amount = F.round(t.try_cast("decimal(38,18)"), 2)
    return F.when(t.rlike(_DECIMAL), amount.try_cast("int"))
