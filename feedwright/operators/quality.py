"""Data-quality operators: repeated keys, key membership and the classify-once clean/reject split.

Instead of scanning the prepared rows once per branch (invalid, repeated, orphaned) and unioning the
branches, each row is classified once: it is left-joined to small distinct key sets, an array of
failure reasons is computed, and both outputs are filters of that one classified frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_key_texts(raw: DataFrame, key: str) -> DataFrame:
    """Raw key texts that occur in more than one row, with their row counts.

    Keys are compared as written (no trim, case change or cast); NULL counts as one value. The
    count is a hash aggregate with map-side partial counts, so a hot key costs one row per map
    task in the shuffle.
    """
    return (
        raw.groupBy(F.col(key).alias("id_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def repeated_key_values(dup_texts: DataFrame, parse: Callable[[Column], Column], key: str) -> DataFrame:
    """Distinct parsed values of repeated key texts, as a one-column key set named ``key``.

    Every prepared row whose parsed key equals one of these values counts as repeated, however
    its own text was spelled ('7' repeated also marks '07').
    """
    return dup_texts.select(parse(F.col("id_text")).alias(key)).where(F.col(key).isNotNull()).distinct()


def membership_flag(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    flag: str,
    keys_key: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add boolean ``flag``: does the row's ``key`` equal some key of ``keys``? NULL matches nothing.

    ``keys`` is reduced to distinct values first, so the left join never multiplies rows. The join
    is an equi-join that Catalyst plans as a shuffle join, or a broadcast when the key set is
    measured small (statically or by adaptive execution); a hot probe key is split by adaptive
    skew-join handling. Given ``hot`` keys (see :mod:`feedwright.operators.joins`), rows of hot
    keys are flagged by a broadcast join instead and never shuffled.
    """
    from feedwright.operators.joins import default_salts, salted_join

    keys_key = keys_key or key
    marks = keys.select(F.col(keys_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    marks = marks.withColumn(flag, F.lit(True))
    if hot is None:
        joined = df.join(marks, df[key] == marks["_k"], "left")
    else:
        joined = salted_join(df, marks, key, "_k", "left", hot, default_salts(df.sparkSession))
    joined = joined.drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def key_multiplicity(df: DataFrame, key: str, name: str = "_matches") -> DataFrame:
    """Number of rows per non-NULL key, as (key, name)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def reasons_column(reasons: Mapping[str, Column]) -> Column:
    """Sorted array of the names whose condition is true (NULL counts as false).

    The names are put in order here, so that no row needs a sort.
    """
    none = F.array().cast("array<string>")
    return F.concat(*(F.when(cond, F.array(F.lit(name))).otherwise(none) for name, cond in sorted(reasons.items())))
