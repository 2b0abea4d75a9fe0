"""Slowly changing dimension, type 1: one current row per key, the highest sequence value wins.

The latest row per key is taken with ``max`` over a struct ``(sequence is not NULL, sequence, row)``.
That is an ordinary aggregate with a map-side partial step, so a key with very many versions is
combined before the shuffle and never gathered into a single task. NULL sequences lose to any
value, and ties are broken by comparing the remaining columns, which makes the result
deterministic, idempotent and independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | Sequence[str], sequence: str) -> DataFrame:
    """Keep one row per key: the greatest ``sequence``; NULLs last; ties by the other columns."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    ranked_fields = [c for c in others if c != sequence]
    best = F.max(
        F.struct(
            F.col(sequence).isNotNull().alias("_has_seq"),
            F.col(sequence).alias("_seq"),
            *[F.col(c).alias(f"_v{i}") for i, c in enumerate(ranked_fields)],
        )
    ).alias("_best")
    out = df.groupBy(*keys).agg(best)
    projections = []
    for c in df.columns:
        if c in keys:
            projections.append(F.col(c))
        elif c == sequence:
            projections.append(F.col("_best._seq").alias(c))
        else:
            projections.append(F.col(f"_best._v{ranked_fields.index(c)}").alias(c))
    return out.select(*projections)


def scd1_merge(current: DataFrame, changes: DataFrame, keys: str | Sequence[str], sequence: str) -> DataFrame:
    """Apply a batch of changes to the current state; a late, older change never wins."""
    return latest_per_key(current.unionByName(changes, allowMissingColumns=True), keys, sequence)


def history_merge(history: DataFrame, changes: DataFrame, key: str, sequence: str, tie: str) -> DataFrame:
    """Every state of each key with its period of validity (SCD type 2), after applying ``changes``.

    A state is a key and a value of ``sequence``; NULL is one value, before all others. ``valid_to`` is the
    key's next later value, NULL for the last state, which alone has ``is_current``. A state that arrives
    late takes its place and ends the one before it. Of different rows for one state, the one with the
    greatest ``tie`` and then other columns stays, so neither order nor repeats of changes matter.
    ``history`` is an earlier result or an empty table. Periods are set per key after rows of the same
    state are combined, so a task holds at most one row per value of ``sequence`` for a key.
    """
    known = history.drop("valid_to", "is_current")
    states = latest_per_key(known.unionByName(changes, allowMissingColumns=True), [key, sequence], tie)
    following = F.lead(sequence).over(Window.partitionBy(key).orderBy(F.asc_nulls_first(sequence)))
    return states.withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
