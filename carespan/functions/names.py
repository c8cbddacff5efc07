"""Person name display styles used across the resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespan.functions.text import col_, has_text, or_empty


def comma_name(last: Column | str, first: Column | str) -> Column:
    """``last + ', ' + first`` with NULL parts as '' and nothing trimmed."""
    return F.concat(or_empty(last), F.lit(", "), or_empty(first))


def suffixed_name(last: Column | str, first: Column | str, suffix: Column | str) -> Column:
    """``last, first suffix`` with nothing trimmed; the blank before the suffix always stays."""
    return F.concat(comma_name(last, first), F.lit(" "), or_empty(suffix))


def joined_name(last: Column | str, first: Column | str, middle: Column | str,
                suffix: Column | str) -> Column:
    """``Last[ Suffix], First[, M]`` from trimmed parts.

    The comma before the first name always stays; suffix and middle initial
    appear only when they hold a non-space character.
    """
    last, first, middle, suffix = map(col_, (last, first, middle, suffix))
    return F.concat(
        F.trim(or_empty(last)),
        F.when(has_text(suffix), F.concat(F.lit(" "), F.trim(suffix))).otherwise(F.lit("")),
        F.lit(", "),
        F.trim(or_empty(first)),
        F.when(has_text(middle), F.concat(F.lit(", "), F.trim(middle))).otherwise(F.lit("")),
    )


def list_name(last: Column | str, first: Column | str, middle: Column | str,
              suffix: Column | str) -> Column:
    """``joined_name`` without outer spaces."""
    return F.trim(joined_name(last, first, middle, suffix))


def directory_name(last: Column | str, first: Column | str, middle: Column | str) -> Column:
    """``Last,First[ M]`` from trimmed parts; ``Last`` alone without a first
    name; NULL without a last name."""
    last, first, middle = map(col_, (last, first, middle))
    both = last.isNotNull() & first.isNotNull()
    return (F.when(both, F.concat(
                F.trim(last), F.lit(","), F.trim(first),
                F.when(has_text(middle), F.concat(F.lit(" "), F.trim(middle))).otherwise(F.lit(""))))
             .when(last.isNotNull(), F.trim(last)))


def capitalised(c: Column | str) -> Column:
    """First letter upper case, the rest lower case (not every word)."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def provider_name(last: Column | str, first: Column | str, middle: Column | str,
                  suffix: Column | str, degree: Column | str) -> Column:
    """``Last[ degree or suffix], First[, M]`` with the last name capitalised;
    NULL when there is no last name."""
    last, first, middle, suffix, degree = map(col_, (last, first, middle, suffix, degree))
    title = (F.when(or_empty(degree) != F.lit(""), F.concat(F.lit(" "), degree))
              .when(or_empty(suffix) != F.lit(""), F.concat(F.lit(" "), suffix))
              .otherwise(F.lit("")))
    return F.when(last.isNotNull(), F.concat(
        capitalised(last), title, F.lit(", "), or_empty(first),
        F.when(or_empty(middle) != F.lit(""), F.concat(F.lit(", "), middle)).otherwise(F.lit(""))))
