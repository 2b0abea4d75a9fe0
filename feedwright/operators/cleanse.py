"""Typing, defaults and projection helpers for prepared feed rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Columns a landing step adds to every bronze row; cleansing drops them.
LANDING_COLUMNS = ("file_name", "file_path", "file_timestamp", "_rescued_data")


def ensure_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add each declared column that the input lacks, as a typed NULL.

    A feed whose files gain a column later (schema evolution) then yields the same prepared
    schema before and after the column first appears.
    """
    missing = {name: F.lit(None).cast(dtype) for name, dtype in columns.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def drop_columns(df: DataFrame, columns: Iterable[str] = LANDING_COLUMNS) -> DataFrame:
    """Drop the given columns; absent ones are ignored."""
    return df.drop(*columns)


def order_columns(df: DataFrame, first: Iterable[str], last: Iterable[str] = ()) -> DataFrame:
    """Put ``first`` columns first and ``last`` columns last; any other column keeps its place between."""
    first, last = list(first), list(last)
    middle = [c for c in df.columns if c not in first and c not in last]
    return df.select(*first, *middle, *last)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and, for floating-point columns, NaN) by a default per column."""
    types: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    filled: dict[str, Column] = {}
    for name, value in defaults.items():
        c = F.col(name)
        missing = c.isNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        filled[name] = F.when(missing, F.lit(value)).otherwise(c)
    return df.withColumns(filled)


def positive_flag(c: Column) -> Column:
    """'valid' if the value is above 0 (NaN counts as above every number), else 'invalid'."""
    return F.when(c > 0, F.lit("valid")).otherwise(F.lit("invalid"))


def cast_columns(df: DataFrame, casts: Mapping[str, object]) -> DataFrame:
    """Type columns in place and keep every other column.

    Each value is a Spark type name (cast with ``try_cast``: bad text becomes NULL, never an
    error) or a function from Column to Column, such as the strict parsers in
    :mod:`feedwright.functions`.
    """
    typed = {}
    for name, how in casts.items():
        typed[name] = how(F.col(name)) if callable(how) else F.col(name).try_cast(how)
    return df.withColumns(typed)
