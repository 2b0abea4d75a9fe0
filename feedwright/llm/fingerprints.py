"""Document fingerprints by consistent weighted sampling.

A text is a multiset of words. For each of a fixed number of samples, every word draws from gamma and
uniform distributions seeded by the word and the sample alone, and the word with the smallest resulting
value is the sample, along with the level its count reaches. Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity: the sum of the smaller over the sum of the
larger of each word's counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.text import whole_text, words

SAMPLES = 64
_ID_BITS = 24  # of each sample, written as six hexadecimal digits


def _part(hashed: Column, shift: int, bits: int) -> Column:
    """A number in (0, 1) from some bits of a hash."""
    part = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-bits)


def _offer(sample: int) -> Column:
    """What a word (``word``, its hash, and ``log_count``) offers for a sample; a text takes the smallest offer.

    The upper bits order the offers, the lowest ``_ID_BITS`` identify the word and its level.
    """
    one, two = F.xxhash64(F.lit(2 * sample), "word"), F.xxhash64(F.lit(2 * sample + 1), "word")
    rate = -F.log(_part(one, 0, 21) * _part(one, 21, 21))
    shift = _part(one, 42, 21)
    level = F.floor(F.col("log_count") / rate + shift)
    value = F.log(-F.log(_part(two, 0, 32) * _part(two, 32, 32))) - rate * (level - shift + 1)
    order = ((value + 1024) * F.lit(2.0**28)).cast("long")
    name = F.col("word").bitwiseXOR(level * 0x9E3779).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    return F.shiftleft(order, _ID_BITS).bitwiseOR(name)


def fingerprints(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the ``samples`` of each text as an array of whole numbers; null for texts without words.

    ``keys`` must tell the rows of ``texts`` apart. If ``texts`` is partitioned by one of them, nothing
    is exchanged; else each text's samples are, not its words.
    """
    # Equal words lie side by side in the sorted hashes; a run's length is the word's count.
    ends = F.filter(
        F.sequence(F.lit(1), F.size("_hashes")),
        lambda i: F.coalesce(F.get("_hashes", i) != F.get("_hashes", i - 1), F.lit(True)),
    )
    counted = F.transform(
        "_ends",
        lambda end, i: F.struct(
            F.get("_hashes", end - 1).alias("word"),
            F.log((end - F.coalesce(F.get("_ends", i - 1), F.lit(0))).cast("double")).alias("log_count"),
        ),
    )
    each = (
        texts.select(*keys, words(F.col("text")).alias("_words"))
        .select(*keys, F.sort_array(F.transform("_words", lambda word: F.xxhash64(word))).alias("_hashes"))
        .select(*keys, "_hashes", F.when(F.size("_hashes") > 0, ends).alias("_ends"))
        .select(*keys, counted.alias("_counted"))
        .select(*keys, F.inline_outer("_counted"))
    )
    offers = [F.min(_offer(i)).alias(f"_{i}") for i in range(samples)]
    smallest = F.array(*(F.col(f"_{i}").bitwiseAND(F.lit((1 << _ID_BITS) - 1)) for i in range(samples)))
    return each.groupBy(*keys).agg(*offers).select(*keys, F.when(F.col("_0").isNotNull(), smallest).alias("samples"))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two texts agree; texts without words agree with each other only."""
    same = sum((F.get(one, i) == F.get(other, i)).cast("int") for i in range(samples))
    return (
        F.when(one.isNull() & other.isNull(), 1.0).when(one.isNull() | other.isNull(), 0.0).otherwise(same / F.lit(float(samples)))
    )


def written(samples: Column) -> Column:
    """A fingerprint as text; equal texts have equal ones. Texts without words have a dash."""
    return F.coalesce(F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 6, "0")), ""), F.lit("-"))


def neighbour_fingerprints(docs: DataFrame, blocks: int | None = None, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of a blend with its successor, and how alike the texts are.

    Documents are taken in ascending order of ``doc_id`` (null first, equal ids by text), and the first
    follows the last. The blend replaces the last ``floor(n_chars / 2)`` characters by as many from the
    start of the next text, or all it has. Null texts count as empty. Columns: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.

    The order is cut at quantiles of ``doc_id`` into ``blocks``, each of which also gets the first document
    of the next. So texts are exchanged once, and no task sees more than a block.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts = docs.agg(F.min(place), F.percentile_approx(place, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()
    cuts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    # Binary search for the last cut at or below the document.
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    block = F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step) <= F.col("_place"), at + step).otherwise(at),
    )
    first = F.get(bounds, F.col("_block")) == F.col("_place")
    before = F.pmod(F.col("_block") - 1, F.lit(max(len(cuts), 1)))
    dealt = (
        docs.select(F.col("doc_id").cast("long"), whole_text(F.col("text")).alias("text"), place.alias("_place"))
        .withColumn("_block", block)
        .withColumn(
            "_in",
            F.explode_outer(
                F.when(first, F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest")), F.struct(before.alias("block"), F.lit(True).alias("guest"))))
                .otherwise(F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))))
            ),
        )
        .select("doc_id", "text", "_in.block", "_in.guest")
    )
    order = Window.partitionBy("block").orderBy("guest", "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    placed = (
        dealt.select("*", F.row_number().over(order).alias("row"), F.lead("text").over(order).alias("_next"))
        .withColumn("edited", F.when(~F.col("guest"), F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))"), F.substring("_next", F.lit(1), half))))
        .select("block", "row", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.unhex(F.sha2("edited", 256)).alias("sha"),
                F.explode_outer(F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))).alias("_version"))
        .select("block", "row", "guest", "doc_id", "n_chars", "sha", "_version.*")
    )
    keys = ["block", "row", "guest", "doc_id", "n_chars", "sha"]
    both = fingerprints(placed, [*keys, "version"], samples).groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("samples"))).alias("own"),
        F.max(F.when(F.col("version") == 1, F.col("samples"))).alias("edited"),
    )
    following = F.lead("own").over(Window.partitionBy("block").orderBy("row"))
    return (
        both.withColumn("_next", following)
        .where("not guest")
        .select(
            "doc_id",
            "n_chars",
            F.lower(F.hex("sha")).alias("edited_sha256"),
            written(F.col("own")).alias("fingerprint"),
            written(F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("edited"), samples).alias("near_edited"),
            likeness(F.col("own"), F.col("_next"), samples).alias("near_next"),
        )
    )
