"""Parsing of approval dates written in many forms.

Forms are tried in a fixed order and the first one giving a real calendar
date wins. Each form is recognised by a shape pattern before the strict
date parser runs, so a form never reads text meant for another. Month names
ignore case; month and day take one or two digits. A two-digit year means
2000-2068 for 00-68 and 1969-1999 for 69-99.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.text import strip

_YMD_DASH = r"^\d{4}-\d{1,2}-\d{1,2}$"
_MDY_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}$"
_D_MON_YY = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
_D_MON_YYYY = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"
_YMD_HMS = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
_YMD_SLASH = r"^\d{4}/\d{1,2}/\d{1,2}$"
_YMD_COMPACT = r"^\d{8}$"
_MONTH_D_YYYY = r"^[A-Za-z]+ \d{1,2}, \d{4}$"

# Two-digit years up to this value belong to the 2000s, later ones to the 1900s.
_PIVOT_YY = 68


def _form(s: Column, shape: str, pattern: str) -> Column:
    return F.when(s.rlike(shape), F.try_to_date(s, pattern))


def _two_digit_year(s: Column) -> Column:
    yy = F.regexp_extract(s, _D_MON_YY, 3)
    century = F.when(yy.try_cast("int") <= _PIVOT_YY, F.lit("20")).otherwise(F.lit("19"))
    expanded = F.concat(
        F.regexp_extract(s, _D_MON_YY, 1), F.lit("-"),
        F.regexp_extract(s, _D_MON_YY, 2), F.lit("-"), century, yy,
    )
    return F.when(s.rlike(_D_MON_YY), F.try_to_date(expanded, "d-MMM-yyyy"))


def parse_approval_date(c: Column) -> Column:
    s = strip(c)
    return F.coalesce(
        _form(s, _YMD_DASH, "yyyy-M-d"),
        _form(s, _MDY_SLASH, "M/d/yyyy"),
        _two_digit_year(s),
        _form(s, _D_MON_YYYY, "d-MMM-yyyy"),
        F.when(s.rlike(_YMD_HMS), F.to_date(F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s")))),
        _form(s, _YMD_SLASH, "yyyy/M/d"),
        _form(s, _YMD_COMPACT, "yyyyMMdd"),
        _form(s, _MONTH_D_YYYY, "MMMM d, yyyy"),
        _form(s, _MONTH_D_YYYY, "MMM d, yyyy"),
        _form(s, _MDY_SLASH, "d/M/yyyy"),
    )


def as_utc(moment: Column) -> Column:
    """The point in time of a timestamp without time zone, read as UTC whatever the session's time zone."""
    minutes = (F.unix_date(moment.cast("date")) * 24 + F.hour(moment)).cast("long") * 60 + F.minute(moment)
    return F.timestamp_micros(minutes * 60_000_000 + (F.extract(F.lit("SECOND"), moment) * 1_000_000).cast("long"))


def utc_hour(instant: Column) -> Column:
    """The start of the UTC hour that holds a point in time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
