"""Mixes sources to target shares by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed, join_dimension
from feedwright.llm.text import free_name, set_aside


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, smoothing: float = 0.5, size: float = 1.0) -> DataFrame:
    """How often each source's documents repeat on average: ``source``, ``documents``, ``rate``.

    A source's target share is its share of the characters to the power ``smoothing`` (1 keeps the
    shares, 0 makes them equal), and the mix has ``size`` times the characters of the input. Sources
    without any character keep a rate of ``size``.
    """
    chars = F.coalesce(F.length("text"), F.lit(0))
    totals = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum(chars).alias("chars"))
    totals = checkpointed(totals)
    whole = totals.agg(
        F.sum("chars").alias("all_chars"), F.sum(F.pow("chars", F.lit(smoothing))).alias("all_weight")
    )
    target = size * F.col("all_chars") * F.pow("chars", F.lit(smoothing)) / F.col("all_weight")
    return totals.crossJoin(F.broadcast(whole)).select(  # ``whole`` is one row
        "source", "documents", F.when(F.col("chars") > 0, target / F.col("chars")).otherwise(size).alias("rate")
    )


def poisson_cumulative(rate: Column) -> Column:
    """The distribution's cumulative probabilities from 0 up, until no double lies between them and 1."""
    # Terms in logarithms, so that a large rate's first ones don't vanish together.
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    logs = F.aggregate(
        F.sequence(F.lit(1), last),
        F.array(-rate),
        lambda terms, k: F.array_append(terms, F.element_at(terms, -1) + F.log(rate) - F.log(k)),
    )
    sums = F.aggregate(
        logs,
        F.array().cast("array<double>"),
        lambda sums, term: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + F.exp(term)),
    )
    return F.when(rate > 0, sums).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Each document as many times as its hash draws from its source's Poisson distribution, shuffled.

    ``rates`` has one ``rate`` for each ``source``; null is a source too, and one without a rate drops
    out. The draw inverts the distribution at a number hashed from seed, ``doc_id`` and text, so a rerun
    gives the same copies. ``copy`` (with an underscore added if ``docs`` has such a column) counts a
    document's copies from 0. The result lies in hashed order
    across all partitions, so any run of rows is a fair sample of the mix. Rows that repeat a document
    share its draw. Other columns pass through.
    """
    known = rates.select("source", poisson_cumulative(F.col("rate")).alias("_sums"))
    draw = uniform(seed, F.col("doc_id"), F.xxhash64("text"))
    held, columns = set_aside(docs, "doc_id", "text", "source")
    return (
        join_dimension(held, known, ["source"], spread="doc_id")
        .withColumn("_copies", F.size(F.filter("_sums", lambda below: below <= draw)))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy"))
        .repartition("_order")
        .sortWithinPartitions("_order")
        .select(*columns, F.col("_copy").alias(free_name("copy", docs.columns)))
    )
