"""Text helpers shared by the cleansers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a raw extract field may hold that mean "missing". They are matched
# exactly and case-sensitively against the whole value (the common null
# markers of spreadsheet and CSV exports).
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters stripped from both ends of a value: every character that
# Unicode-aware text stripping treats as white space (tab, line feed, vertical
# tab, form feed, carriage return, the four information separators
# 0x1C-0x1F, space, next line, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with optional point and
# fraction (or a point and fraction), optional exponent.
DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def null_tokens_to_null(c: Column) -> Column:
    """``c`` with any exact null token replaced by null."""
    return F.when(~c.isin(NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (no regular expression)."""
    return F.btrim(c, F.lit(WHITESPACE))


def parse_decimal(c: Column) -> Column:
    """Double value of text that is a plain decimal number, else null; so is a number too large for a double."""
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_RE) & (F.abs(value) < float("inf")), value)
