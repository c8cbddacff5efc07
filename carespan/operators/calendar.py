"""Calendars and the expansion of weekly rules into dated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespan.functions.dates import iso_weekday


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of the inclusive range, with its weekday (Monday 1).

    Its size is fixed by the range, not by the data, which makes it safe to
    broadcast.  A reversed range is an error rather than a descending list.
    """
    if end < start:
        raise ValueError(f"date range is reversed: {start} > {end}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return days.withColumn("weekday", iso_weekday("day"))


def expand_weekly(rules: DataFrame, calendar: DataFrame, weekday_col: str,
                  from_col: str, to_col: str) -> DataFrame:
    """Each rule once per calendar day with its weekday inside the rule's
    effective dates (a NULL end is open).

    The weekday equality is a join key and the effective dates a residual
    condition, so this is a broadcast hash join against the calendar rather
    than a cross product.
    """
    cal = F.broadcast(calendar)
    cond = ((rules[weekday_col] == cal["weekday"])
            & (cal["day"] >= rules[from_col])
            & (rules[to_col].isNull() | (cal["day"] <= rules[to_col])))
    return rules.join(cal, cond, "inner")
