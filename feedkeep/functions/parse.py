"""Parsing feed text into typed values.

The CSV reader types some fields itself (decimals, integers). When the same
feed arrives as a table of text lines, :func:`csv_decimal` and :func:`csv_int`
reproduce the reader's rules exactly, so both routes give the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict order time: exactly yyyy-MM-ddTHH:mm:ss, no zone, fraction or padding slack.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
STRICT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# Loose ISO time: a full date first; an optional time after 'T' or a space,
# one-digit fields, fractions and a 'Z' or offset are left to Spark's cast.
LOOSE_TIME_PATTERN = r"^\s*\d{4}-\d{1,2}-\d{1,2}([T ].*)?\s*$"
# What java.math.BigDecimal accepts once grouping commas are removed.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# What Integer.parseInt accepts.
INT_TEXT_PATTERN = r"^[+-]?\d+$"
# A whole number of days written as digits, optionally followed by '.0'.
WHOLE_DAYS_PATTERN = r"^(\d+)(\.0)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: Column | str) -> Column:
    """Timestamp from text in exactly ``yyyy-MM-ddTHH:mm:ss`` that names a real instant.

    A space for the ``T``, a fraction, a ``Z``, an unpadded field or an
    impossible date such as 30 February gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_TIME_PATTERN),
                  F.try_to_timestamp(c, F.lit(STRICT_TIME_FORMAT)))


def loose_timestamp(c: Column | str) -> Column:
    """Timestamp from loose ISO text: ``T`` or space, one-digit fields, optional
    fraction, ``Z`` or offset (applied). A bare date is midnight. Text that does
    not start with a full date (bare times, bare years, other layouts) is NULL.
    """
    c = _col(c)
    return F.when(c.rlike(LOOSE_TIME_PATTERN), c.try_cast("timestamp"))


def written_date(c: Column | str) -> Column:
    """The calendar date written at the start of the text, ignoring any offset."""
    c = _col(c)
    return F.when(c.rlike(LOOSE_TIME_PATTERN), c.try_cast("date"))


def csv_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal from text as the CSV reader types it: grouping commas dropped,
    an optional sign, digits and a fraction, rounded half up; NULL when the
    text is not a number or needs more integer digits than the type holds.
    """
    plain = F.regexp_replace(_col(c), ",", "")
    return F.when(plain.rlike(DECIMAL_TEXT_PATTERN),
                  plain.try_cast(f"decimal({precision},{scale})"))


def csv_int(c: Column | str) -> Column:
    """32-bit integer from text as the CSV reader types it; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT_PATTERN), c.try_cast("int"))


def decode_flag(c: Column | str) -> Column:
    """Boolean flag: text reading as number 1 is true, 0 is false, else NULL.

    Surrounding spaces are ignored and ``1.0`` counts as 1; a bad value never
    raises and never rejects a row.
    """
    n = F.trim(_col(c)).try_cast("decimal(18,6)")
    return F.when(n == 1, F.lit(True)).when(n == 0, F.lit(False))


def whole_days(c: Column | str) -> Column:
    """Integer days from text like ``7`` or ``7.0``; NULL for ``NaN`` or other text."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_DAYS_PATTERN),
                  F.regexp_extract(c, WHOLE_DAYS_PATTERN, 1).try_cast("int"))
