"""Viewer-dependent masking of personal data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def viewer_column(viewer: str | None) -> Column:
    """The viewer as a column: the given name, or the session user when ``viewer`` is None."""
    return F.expr("current_user()") if viewer is None else F.lit(viewer)


def access_allowed(access: DataFrame, viewer: str | None = None, identity: str = "email") -> Column:
    """True when some access row's ``identity`` equals the viewer exactly; never NULL.

    Planned as an uncorrelated scalar subquery that stops at the first match, so the access list
    is never joined to the data it protects. NULL identities match nothing.
    """
    return access.where(F.col(identity) == viewer_column(viewer)).exists()


def access_check(access: DataFrame, viewer: str | None = None, identity: str = "email") -> DataFrame:
    """One row (viewer, allowed): may the viewer see unmasked values?"""
    matched = F.coalesce(F.bool_or(F.col(identity) == viewer_column(viewer)), F.lit(False))
    return access.agg(matched.alias("allowed")).select(viewer_column(viewer).alias("viewer"), "allowed")


def mask_unless(df: DataFrame, column: str, allowed: Column, mask: Callable[[Column], Column]) -> DataFrame:
    """Show ``column`` as is when ``allowed``, else replaced by ``mask(column)``."""
    return df.withColumn(column, F.when(allowed, F.col(column)).otherwise(mask(F.col(column))))
