"""Text normalization.

Trimming removes leading and trailing U+0020 spaces only: tabs and no-break spaces are data and
stay. Spark's ``trim`` has exactly that behaviour, and ``lower``/``upper`` are Unicode aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only)."""
    return F.trim(c)


def lower_trim(c: Column) -> Column:
    """Unicode lower case, then trimmed."""
    return F.trim(F.lower(c))


def upper_trim(c: Column) -> Column:
    """Unicode upper case, then trimmed."""
    return F.trim(F.upper(c))


def title_case(c: Column) -> Column:
    """Each space-separated word gets an upper-case first character and a lower-case rest."""
    return F.initcap(c)


def title_trim(c: Column) -> Column:
    """Title case, then trimmed."""
    return F.trim(F.initcap(c))
