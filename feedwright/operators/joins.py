"""Joins that stay balanced when a few keys hold a large share of the rows.

A key such as one customer placing a third of all orders would put a third of a shuffle join
into one task. ``hot_keys`` finds keys with at least ``min_rows`` rows using a partially
aggregated count, so at most ``rows / min_rows`` keys come back: a size bound that makes them
safe to broadcast. ``salted_join`` then makes one pass over the left side:

1. a broadcast join with the hot slice of the right side (bounded: the right side holds few
   rows per key) gives rows of hot keys their matches without any shuffle;
2. the shuffle join with the whole right side uses the key plus a salt that is 0 for ordinary
   rows and 1..S for hot rows, so hot rows spread over S partitions and match nothing there;
3. each row takes its match from the side that served it.

The left side is computed once; nothing is split into separately computed branches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with this many rows is hot on any cluster; at most rows / HOT_KEY_ROWS keys qualify.
HOT_KEY_ROWS = 1_000_000
#: A key set or dimension of up to so many rows, about 130 MB, is sent to every executor.
BROADCAST_ROWS = 2_000_000


def broadcast_if_few(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has so many ``rows``, marked for broadcast joins if they are few.

    Rows that look their key up in it then stay where they are, and hot keys don't matter.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Non-NULL keys of ``df`` with at least ``min_rows`` rows, as a one-column ``_hot`` frame."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= min_rows).select("_hot")


def has_hot_keys(df: DataFrame, keys: Sequence[str], rows: int, min_rows: int = HOT_KEY_ROWS) -> bool:
    """Whether a value in one of the columns ``keys`` has at least ``min_rows`` of the ``rows`` of ``df``.

    Most tables have none and get by with plain joins. Nothing is counted if there are fewer rows than that.
    """
    return rows >= min_rows and len(keys) > 0 and not reduce(DataFrame.unionByName, [hot_keys(df, key, min_rows) for key in keys]).isEmpty()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    hot: DataFrame,
    salts: int,
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)`` for 'inner' or 'left'.

    ``right`` must hold a bounded number of rows per key (a key set or a small dimension per
    id) and share no column name with ``left``. Output: left columns, then right columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"salted_join supports inner and left joins, got {how!r}")
    right_cols = right.columns
    hot_b = F.broadcast(hot.select(F.col("_hot")))
    hot_right = right.join(hot_b, right[right_key] == hot_b["_hot"], "left_semi").select(
        *[F.col(c).alias(f"_h_{c}") for c in right_cols], F.lit(True).alias("_h_match")
    )
    hot = hot.select("_hot")
    served = hot.join(hot_right, hot["_hot"] == hot_right[f"_h_{right_key}"], "left")
    tagged = left.join(F.broadcast(served), left[left_key] == served["_hot"], "left")
    is_hot = F.col("_hot").isNotNull()
    salt = F.when(is_hot, F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))).otherwise(F.lit(0))
    tagged = tagged.withColumn("_l_salt", salt.cast("long"))
    marked = right.withColumn("_r_salt", F.lit(0).cast("long")).withColumn("_r_match", F.lit(True))
    joined = tagged.join(
        marked, (tagged[left_key] == marked[right_key]) & (tagged["_l_salt"] == marked["_r_salt"]), "left"
    )
    matched = F.when(is_hot, F.col("_h_match").isNotNull()).otherwise(F.col("_r_match").isNotNull())
    if how == "inner":
        joined = joined.where(matched)
    values = [F.when(is_hot, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) for c in right_cols]
    return joined.select(*[F.col(c) for c in left.columns], *values)


def default_salts(spark) -> int:
    """Salt buckets for hot rows: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
