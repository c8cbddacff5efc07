"""Parsing of text dates and rendering of dates and times of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carespan.functions.text import col_

# Month/day of one or two digits and a four-digit year, nothing around it.
_US_LOOSE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Exactly MM/dd/yyyy.
_US_STRICT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# yyyy-MM-dd, optionally followed by a time of day.
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def parse_us_date(c: Column | str) -> Column:
    """Text written M/d/yyyy naming a real date, else NULL."""
    c = col_(c)
    return F.when(c.rlike(_US_LOOSE), F.try_to_date(c, "M/d/yyyy"))


def is_strict_us_date(c: Column | str) -> Column:
    """True when text is exactly MM/dd/yyyy and names a real date."""
    c = col_(c)
    return F.coalesce(
        c.rlike(_US_STRICT) & F.try_to_date(c, "MM/dd/yyyy").isNotNull(), F.lit(False))


def parse_us_or_iso_date(c: Column | str) -> Column:
    """Text written M/d/yyyy or yyyy-MM-dd naming a real date, else NULL."""
    c = col_(c)
    return (F.when(c.rlike(_US_LOOSE), F.try_to_date(c, "M/d/yyyy"))
             .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")))


def parse_policy_date(c: Column | str) -> Column:
    """Policy date text: yyyy-MM-dd (optionally with a time) or MM/dd/yyyy."""
    c = col_(c)
    return (F.when(c.rlike(_ISO_DATE_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
             .when(c.rlike(_US_STRICT), F.try_to_date(c, "MM/dd/yyyy")))


def us_date_text(c: Column | str) -> Column:
    return F.date_format(col_(c), "MM/dd/yyyy")


def iso_date_text(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd")


def time_of_day(c: Column | str) -> Column:
    """The time-of-day part of a zone-less timestamp as HH:mm:ss; NULL stays
    NULL.  Built from the hour, minute and second fields, so no time-zone
    conversion can move it."""
    c = col_(c)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.when(c.isNotNull(), F.concat_ws(":", two(F.hour(c)), two(F.minute(c)), two(F.second(c).cast("int"))))


def minute_of_day(c: Column | str) -> Column:
    c = col_(c)
    return F.hour(c) * 60 + F.minute(c)


def date_and_time(day: Column | str, tod_text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` from a date and a HH:mm:ss text; NULL with either."""
    return F.concat(F.date_format(col_(day), "yyyy-MM-dd"), F.lit(" "), col_(tod_text))


def iso_weekday(c: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(col_(c)) + 1


def sunday_first_weekday(c: Column | str) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(col_(c)) - 1


def completed_years(birth: Column | str, as_of: dt.date) -> Column:
    """Completed years at ``as_of``: year difference, less one before the
    birthday.  A 29 February birthday is reached on 1 March in other years.
    NULL when the birth date is NULL or after ``as_of``."""
    b = col_(birth)
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    years = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return F.when(b.isNotNull() & (b <= ref), years.cast("int"))


def age_text(years: Column | str) -> Column:
    """Completed years followed by ' Y'."""
    return F.concat(col_(years).cast("string"), F.lit(" Y"))


def day_or_sentinel(c: Column | str, fallback: Column) -> Column:
    """A timestamp as yyyy-MM-dd; NULL or a pre-2000 sentinel gives ``fallback``."""
    c = col_(c)
    return F.when(c.isNull() | (F.year(c) < 2000), fallback).otherwise(F.date_format(c, "yyyy-MM-dd"))
