"""Rules on text statistics whose limits follow each language and source.

Fixed limits suit one kind of text. Here every group of language and source gets its own, from
quantile sketches of its documents. Sketches merge, so a small group takes the limits of its language,
and a small language those of the whole corpus, without another pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import checkpointed, join_dimension
from feedwright.llm.text import WHITE_SPACE, whole_text, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: The judged ratios, each with the least spread its limits assume.
MEASURES = {"word_length": 0.4, "symbol_ratio": 0.05, "dup_line_ratio": 0.1, "repeat_ratio": 0.04}


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text; a null text counts as empty.

    ``n_words``: runs of other characters than white space; ``word_chars``: their characters;
    ``n_symbols``: characters of ``SYMBOLS``; ``n_lines``: lines with a word; ``n_dup_lines``: those that
    equal an earlier one; ``n_repeat_words``: words in five-word windows that occur twice or more, the first included.
    """
    text = whole_text(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    no_windows = F.array().cast("array<bigint>")
    last = F.size("_hashes") - WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get("_hashes", i + step) for step in range(WINDOW))),
    )
    # A window's place replaces the lowest bits of its hash; sorting then brings equal windows together.
    bits = F.ceil(F.log2(F.size("_windows") + 1.0)).cast("int")

    def group(placed: Column) -> Column:
        return F.call_function("shiftright", placed, F.col("_bits"))

    placed = F.transform(
        "_windows", lambda w, i: F.call_function("shiftleft", group(w), F.col("_bits")).bitwiseOR(i.cast("long"))
    )
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1

    def same(placed: Column, other: Column) -> Column:
        """Whether two windows are equal: by the bits at hand and, in long texts few, by their whole hashes."""
        whole = [F.get("_windows", x.bitwiseAND(place).cast("int")) for x in (placed, other)]
        return F.coalesce((group(placed) == group(other)) & (whole[0] == whole[1]), F.lit(False))

    repeats = F.filter("_placed", lambda x, i: same(x, F.get("_placed", i - 1)) | same(x, F.get("_placed", i + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform("_repeats", lambda x: x.bitwiseAND(place))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("stop")),
        lambda done, start: F.struct(
            (done["words"] + start + WINDOW - F.greatest(start, done["stop"])).alias("words"),
            (start + WINDOW).alias("stop"),
        ),
        lambda done: done["words"],
    )
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_windows": F.when(last >= 0, windows).otherwise(no_windows),
            }
        )
        .withColumns(
            {
                "_bits": bits,
                "_windows": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")).otherwise(
                    no_windows
                ),
            }
        )
        .withColumn("_placed", F.sort_array(placed))
        .withColumn("_repeats", repeats)
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("_words", "_hashes", "_lines", "_windows", "_bits", "_placed", "_repeats")
    )


def _ratios() -> dict[str, Column]:
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_ratio": F.col("n_repeat_words") / per_word,
    }


def group_limits(counts: DataFrame, min_documents: int = 200, reach: float = 3.0) -> DataFrame:
    """The highest regular value of each measure for every ``lang`` and ``source``.

    A limit is the upper quartile plus ``reach`` times the spread between median and upper quartile,
    and at least the measure's least spread. Groups of fewer than ``min_documents`` documents take their
    language's limits, such languages the corpus's. Null languages and sources are groups too.

    Where junk fills more than a quarter of a group, its upper quartile is junk too. So no limit exceeds both
    the median of the groups' limits, which one group can't lift, and what the group's lower quartile allows,
    which stays high where all texts of a group differ from others, as in languages without spaces.
    """
    sketches = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("documents"),
        *(F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in _ratios().items()),
    )
    sketches = checkpointed(sketches)

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("documents").alias("documents"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)
        )

    def limits(frame: DataFrame, *keys: str) -> DataFrame:
        ranks = F.array(*map(F.lit, (0.1, 0.25, 0.5, 0.75)))
        quantiles = {name: F.kll_sketch_get_quantile_double(name, ranks) for name in MEASURES}
        return frame.select(
            *keys,
            "documents",
            *(
                F.struct(
                    (q[3] + reach * F.greatest(q[3] - q[2], F.lit(MEASURES[name]))).alias("upper"),
                    # By factors, as ratios tail off upwards: the lower quantiles lie closer together than the upper ones.
                    (
                        (q[1] + MEASURES[name]) * F.pow((q[1] + MEASURES[name]) / (q[0] + MEASURES[name]), F.lit(reach + 1))
                        + (reach - 1) * MEASURES[name]
                    ).alias("lower"),
                ).alias(name)
                for name, q in quantiles.items()
            ),
        )

    groups = checkpointed(limits(sketches, "lang", "source"))
    # Of an even number of groups, the lower middle one counts. Small groups' quantiles scatter, so they count only among themselves.
    large = F.col("documents") >= min_documents
    usual = groups.agg(*(
        F.coalesce(F.percentile_approx(F.when(large, F.col(name)["upper"]), 0.5), F.percentile_approx(F.col(name)["upper"], 0.5)).alias(f"_usual_{name}")
        for name in MEASURES
    ))

    def bounded(frame: DataFrame, limits_name: str) -> DataFrame:
        bounds = (F.least(F.col(name)["upper"], F.greatest(F.col(name)["lower"], F.col(f"_usual_{name}"))).alias(name) for name in MEASURES)
        return frame.join(F.broadcast(usual)).withColumn(limits_name, F.struct(*bounds)).drop(*MEASURES, *usual.columns)  # one row

    language = bounded(limits(merged("lang"), "lang"), "_lang_limits").withColumnRenamed("documents", "_lang_documents")
    corpus = bounded(limits(merged()), "_all_limits").select("_all_limits")
    return (
        join_dimension(bounded(groups, "limits"), language, ["lang"], spread="source")
        .join(F.broadcast(corpus))  # one row
        .select(
            "lang",
            "source",
            F.when(F.col("documents") >= min_documents, F.col("limits"))
            .when(F.col("_lang_documents") >= min_documents, F.col("_lang_limits"))
            .otherwise(F.col("_all_limits"))
            .alias("limits"),
        )
    )


def judge_by_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the counts and a verdict for each document.

    ``base_failed``: fewer than ten words, or more than a fifth of them in repeated windows. ``kept`` is
    false for those and for documents above a limit of their language and source. Short texts get some
    room, as their averages scatter: a limit rises by its measure's least spread times ``10 / sqrt(n_words)``,
    that of repeated lines by ``10 / sqrt(n_lines)``.
    Null texts count as empty and fail. An empty table gives an empty one.
    """
    counts = checkpointed(text_counts(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    regular = F.lit(True)
    for name, ratio in _ratios().items():
        size = F.col("n_lines" if name == "dup_line_ratio" else "n_words")
        room = MEASURES[name] * 10 / F.sqrt(F.greatest(size, F.lit(1)))
        regular = regular & (ratio <= F.col("limits")[name] + room)
    return (
        join_dimension(counts, group_limits(counts), ["lang", "source"], spread="doc_id")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & regular)
        .drop("limits")
    )
