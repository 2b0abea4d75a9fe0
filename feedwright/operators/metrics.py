"""KPI building blocks: global and grouped sums, conditional rates and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def global_sum(df: DataFrame, measure: Column, name: str) -> DataFrame:
    """One row: the sum of ``measure`` (NULL on empty input)."""
    return df.agg(F.sum(measure).alias(name))


def grouped_sum(df: DataFrame, key: Column | str, measure: Column, name: str) -> DataFrame:
    """One row per key value: the sum of ``measure``; partial sums are combined map-side."""
    return df.groupBy(key).agg(F.sum(measure).alias(name))


def conditional_rate(df: DataFrame, predicate: Column, total: str, hits: str, rate: str, digits: int = 2) -> DataFrame:
    """One row: row count, count of rows meeting ``predicate`` and their share, rounded half up.

    ``sum(when(p, 1) else 0)`` is NULL on empty input (unlike ``count_if``), and ``try_divide``
    keeps the share NULL there instead of failing.
    """
    return (
        df.agg(
            F.count(F.lit(1)).alias(total),
            F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(hits),
        )
        .withColumn(rate, F.round(F.try_divide(F.col(hits), F.col(total)), digits))
    )


def top_k(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``measure``; ties broken by ascending ``key``.

    ``orderBy(...).limit(k)`` is planned as TakeOrderedAndProject: each task keeps its own top k
    and only those reach the final merge, so no full sort happens.
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
