"""Lenient typing of raw feed strings.

Feeds arrive as strings. Silver types them with the forgiving rules of a
non-ANSI cast, written out explicitly so the result does not depend on the
session's ANSI setting:

* numbers lose leading and trailing spaces;
* integers drop a fractional part without rounding ("12.7" is 12);
* money rounds half away from zero to two places;
* anything else ("1e3", "1,250,000.00", out-of-range values) is NULL.

All functions take and return ``Column`` objects and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, optionally followed by a fraction.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A calendar date written exactly as yyyy-MM-dd.
STRICT_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-M-d, optionally followed by 'T' or a space and anything.
LENIENT_DATE_TEXT = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, dtype: str = "int") -> Column:
    """Integer from text: trim spaces, drop any fraction, NULL if unparsable or out of range.

    Text that is just how its number is written, as nearly all is, needs no pattern.
    """
    text = _col(c)
    number = text.try_cast(dtype)
    digits = F.regexp_extract(F.trim(text), INTEGER_TEXT, 1)
    return F.when(number.cast("string") == text, number).otherwise(digits.try_cast(dtype))


def to_int(c: Column | str) -> Column:
    return whole_number(c, "int")


def to_bigint(c: Column | str) -> Column:
    return whole_number(c, "bigint")


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal from text, rounded half away from zero; NULL if unparsable or too large."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def to_strict_date(c: Column | str) -> Column:
    """Date written exactly as yyyy-MM-dd and naming a real day, else NULL."""
    text = _col(c)
    return F.when(text.rlike(STRICT_DATE_TEXT), text.try_cast("date"))


def to_lenient_date(c: Column | str) -> Column:
    """Date from yyyy-M-d with an optional time part; other forms and impossible days are NULL."""
    return F.regexp_extract(_col(c), LENIENT_DATE_TEXT, 1).try_cast("date")


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def key_text(c: Column | str) -> Column:
    """A numeric key as a decimal string, as reports print it."""
    return _col(c).cast("string")
