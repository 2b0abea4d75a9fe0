"""Strict parsing of numbers, dates and timestamps from feed text.

Spark's casts are more forgiving than the feed rules (``'1.5d'`` and ``'0x1p3'`` cast to double,
five-digit years cast to dates), so each parser first checks the text against a pattern and only
then calls ``try_cast``. Everything stays a JVM expression inside whole-stage codegen; bad text
yields NULL, never an error, whatever ``spark.sql.ansi.enabled`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of digits, optionally signed and surrounded by white space.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Decimal or exponent text, NaN or Infinity, optionally signed and padded.
DECIMAL_PATTERN = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"
# Exactly yyyy-MM-dd.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A four-digit year, optionally -M or -MM, optionally -d or -dd, then optionally a space or 'T'
# and anything (only after a full date).
LENIENT_DATE_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"
# A lenient date, optionally followed by a space or 'T' and H:M, H:M:S or H:M:S.fraction.
LENIENT_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]+)?)?)?)?)?\z"
)


def whole_number(c: Column) -> Column:
    """32-bit integer of digit text ('007' is 7); '1.5', junk and overflow give NULL.

    Most texts are written as the number itself, which is cheaper to tell than the pattern.
    """
    number = c.try_cast("int")
    return F.when((number.cast("string") == c) | c.rlike(WHOLE_NUMBER_PATTERN), number)


def decimal_number(c: Column) -> Column:
    """Double of decimal/exponent text, 'NaN' or 'Infinity'; '$12.50' or 'free' give NULL."""
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def strict_date(c: Column) -> Column:
    """Date of text that is exactly yyyy-MM-dd and a real day; else NULL."""
    return F.when(c.rlike(STRICT_DATE_PATTERN), c.try_cast("date"))


def lenient_date(c: Column) -> Column:
    """Date of 'yyyy[-M[-d]]' optionally followed by a space or 'T' and anything.

    A bare year or year-month gives its first day; '03/07/2024' or 'bad' give NULL. Once the
    pattern has checked the text, Spark's date cast reads exactly these forms.
    """
    return F.when(c.rlike(LENIENT_DATE_PATTERN), c.try_cast("date"))


def lenient_timestamp(c: Column) -> Column:
    """UTC timestamp of a lenient date optionally followed by ' ' or 'T' and H:M[:S[.f]].

    A date alone is midnight. After the pattern check the text is completed to
    '<date> H:M:S[.f]Z' (seconds added when missing) and cast, so the result is UTC whatever the
    session time zone. Only date-only texts take the slower path through a date.
    """
    colons = F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit("")))
    with_time = F.concat(c, F.when(colons == 1, F.lit(":00")).otherwise(F.lit("")), F.lit("Z"))
    date_only = F.concat(F.date_format(c.try_cast("date"), "yyyy-MM-dd"), F.lit(" 00:00:00Z"))
    text = F.when(colons > 0, with_time).otherwise(date_only)
    return F.when(c.rlike(LENIENT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def timestamp_day(c: Column) -> Column:
    """The calendar day (UTC) of :func:`lenient_timestamp`'s result, independent of session zone."""
    return F.when(lenient_timestamp(c).isNotNull(), c.try_cast("date"))
