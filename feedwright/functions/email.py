"""E-mail validation and masking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level domains the feeds accept as a valid address ending.
VALID_EMAIL_SUFFIXES = (".com", ".in", ".net")


def email_flag(c: Column, suffixes: Sequence[str] = VALID_EMAIL_SUFFIXES) -> Column:
    """'valid' if the address contains '@' and ends with one of ``suffixes``, else 'invalid'.

    NULL is 'invalid'. The test is deliberately shallow: '@.com' passes and '.org' fails.
    """
    ends = reduce(lambda a, b: a | b, [c.endswith(s) for s in suffixes])
    return F.when(c.contains("@") & ends, F.lit("valid")).otherwise(F.lit("invalid"))


def mask_email(c: Column) -> Column:
    """Keep the first character and everything from the first '@'; hide the rest as '***'.

    'bob@x.com' -> 'b***@x.com'; 'x.com' and '@.com' -> '***'; 'a@@b.net' -> 'a***@@b.net';
    NULL stays NULL. Positions count Unicode code points.
    """
    at = F.instr(c, "@")
    kept = F.concat(c.substr(F.lit(1), F.lit(1)), F.lit("***"), c.substr(at, F.length(c)))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(at > 1, kept).otherwise(F.lit("***"))


# The same rule as :func:`mask_email`, as a Spark SQL expression over a parameter ``email``.
MASK_EMAIL_SQL = (
    "CASE WHEN email IS NULL THEN NULL WHEN instr(email, '@') > 1 "
    "THEN concat(substring(email, 1, 1), '***', substring(email, instr(email, '@'))) ELSE '***' END"
)


def register_sql_functions(spark) -> None:
    """Make ``mask_email(email)`` callable from Spark SQL in this session.

    It is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``), which Spark inlines into
    the plan like any built-in expression, so no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION mask_email(email STRING) RETURNS STRING RETURN {MASK_EMAIL_SQL}"
    )
