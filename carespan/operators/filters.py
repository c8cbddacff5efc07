"""Row selection: soft deletes, blanks, patterns, date ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespan.functions.text import has_text


def live(df: DataFrame, flag: str, null_is_live: bool = True) -> DataFrame:
    """Drop soft-deleted rows.

    ``null_is_live`` keeps rows whose flag is NULL (flag 0 or NULL is live);
    otherwise only a flag of exactly 0 is live.
    """
    c = F.col(flag)
    if null_is_live:
        # Written as a disjunction (not coalesce) so it reaches the Parquet
        # scan as a pushed filter.
        return df.filter(c.isNull() | (c == 0))
    return df.filter(c == 0)


def require_nonblank(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose columns all hold a non-space character."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_text(c)
    return df.filter(cond)


def effective_during(df: DataFrame, from_col: str, to_col: str,
                     start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose [from, to] interval overlaps [start, end]; a NULL ``to``
    is open-ended."""
    return df.filter((F.col(from_col) <= F.lit(end))
                     & (F.col(to_col).isNull() | (F.col(to_col) >= F.lit(start))))


def day_range(ts_col: str, start: dt.date, end: dt.date):
    """Predicate for a timestamp whose calendar day lies in [start, end].

    Written as a half-open timestamp range on the raw column so it reaches
    the Parquet scan as a pushed filter.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    c = F.col(ts_col)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def match_pattern(df: DataFrame, col: str, patterns: list[str], negate: bool = False) -> DataFrame:
    """Keep rows whose column matches any SQL ``LIKE`` pattern, case-blind
    (or, with ``negate``, matches none); a NULL value passes neither test."""
    c = F.col(col)
    hit = None
    for p in patterns:
        cond = c.ilike(p)
        hit = cond if hit is None else hit | cond
    keep = ~hit if negate else hit
    return df.filter(c.isNotNull() & keep)


def filter_in(df: DataFrame, col: str, values: list) -> DataFrame:
    """Keep rows whose column is one of an allow-list of values."""
    return df.filter(F.col(col).isin(*values))


def project_contract(df: DataFrame, fields: list[tuple[str, object, object]]) -> DataFrame:
    """Project onto an output contract in one ``select``.

    Each field is (name, expression or source column name or None, type):
    the value is cast to the type; ``None`` gives a typed NULL placeholder.
    """
    cols = []
    for name, source, dtype in fields:
        if source is None:
            value = F.lit(None)
        elif isinstance(source, str):
            value = F.col(source)
        else:
            value = source
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)
