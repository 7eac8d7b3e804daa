"""Cleansers of the raw extract fields, one column expression each.

Each takes the raw text column (already passed through the null-token scan)
and returns the cleansed value; none uses a Python UDF, so the whole ingest
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.dates import parse_approval_date
from lendscope.functions.text import parse_decimal, strip

UNKNOWN = "Unknown"
DEFAULT_BORROWER = "Unknown Borrower"
DEFAULT_PROGRAM = "7A"
DEFAULT_TERM_MONTHS = 60

DEFAULT = "default"
PAID = "paid-in-full"
CURRENT = "current"
RESOLVED = [DEFAULT, PAID]


def clean_amount(c: Column) -> Column:
    """Approved amount in dollars: '$' and ',' removed, stripped, parsed; else 0.0."""
    return F.coalesce(parse_decimal(strip(F.translate(c, "$,", ""))), F.lit(0.0))


def clean_sector(c: Column) -> Column:
    """Two-character industry sector from an industry code, or 'Unknown'."""
    head = F.substring_index(strip(c), ".", 1)
    return (
        F.when(c.isNull() | (F.length(head) < 2) | head.startswith("0"), F.lit(UNKNOWN))
        .otherwise(F.substring(head, 1, 2))
    )


def clean_state(c: Column) -> Column:
    """Upper-case two-letter state code, or 'Unknown'."""
    u = F.upper(strip(c))
    return F.when(F.length(u) == 2, u).otherwise(F.lit(UNKNOWN))


def clean_status(c: Column) -> Column:
    """'default', 'paid-in-full' or 'current' by case-insensitive substring match."""
    u = F.upper(strip(c))
    return (
        F.when(u.contains("CHGOFF") | u.contains("DEFAULT"), F.lit(DEFAULT))
        .when(u.contains("P I F") | u.contains("PIF") | u.contains("PAID"), F.lit(PAID))
        .otherwise(F.lit(CURRENT))
    )


def clean_term(c: Column) -> Column:
    """Term in whole months (truncated toward zero), 60 when missing or unreadable."""
    return F.coalesce(parse_decimal(strip(c)).try_cast("int"), F.lit(DEFAULT_TERM_MONTHS))


def clean_date(c: Column) -> Column:
    """Approval date from text in any of the accepted forms, else null."""
    return parse_approval_date(c)


def fill_borrower(c: Column) -> Column:
    return F.coalesce(c, F.lit(DEFAULT_BORROWER))


def fill_program(c: Column) -> Column:
    return F.coalesce(c, F.lit(DEFAULT_PROGRAM))


def is_resolved(status: Column) -> Column:
    return status.isin(RESOLVED)


def is_default(status: Column) -> Column:
    return status == F.lit(DEFAULT)
