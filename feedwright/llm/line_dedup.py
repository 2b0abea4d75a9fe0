"""Drops lines that many documents share, keeping them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.text import WHITE_SPACE, ascii_lower, free_name, set_aside, whole_text


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are the parts between line feeds; a null or empty text is one empty line. Two lines are the
    same if they agree after stripping white space at both ends and lower-casing A-Z. A line of at
    least ``min_chars`` such characters that at least ``min_documents`` documents hold goes from all of
    them but the one with the smallest ``doc_id``, where every copy stays. Rows that repeat a ``doc_id``
    count as one document, and each loses its own lines; lines of rows with a null id always stay. Other
    columns pass through; where one is called like a count, the count's name gets an underscore.

    Lines are exchanged as two 64-bit hashes. The texts themselves move once, to meet the list of their
    dropped lines.
    """
    held, columns = set_aside(docs, "doc_id", "text")
    held = held.withColumn("text", whole_text(F.col("text")))
    # Tells rows with one id apart; shares a number with the line's place, so that lines stay as short.
    version = F.shiftleft(F.xxhash64("text"), 32)
    lines = F.split("text", "\n")
    keys = F.transform(F.split(ascii_lower(F.col("text")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    hashed = F.transform(
        keys,
        lambda key, place: F.when(
            F.length(key) >= min_chars,
            F.struct(place.alias("place"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")),
        ),
    )
    found = (
        held.where("doc_id is not null")
        .select("doc_id", version.alias("version"), F.explode(F.filter(hashed, lambda x: x.isNotNull())).alias("line"))
        .select("doc_id", F.col("version").bitwiseOR(F.col("line.place").cast("long")).alias("place"), "line.a", "line.b")
    )
    # Counted by document first, so that a line's repeats within one don't add up.
    shared = (
        found.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
        if min_documents > 2
        else found.select("a", "b", "doc_id", F.lit(1).alias("one"))
    )
    shared = shared.groupBy("a", "b").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.sum("one").alias("documents")
    )
    shared = shared.where(F.col("keeper") < F.col("last"))
    if min_documents > 2:
        shared = shared.where(F.col("documents") >= min_documents)
    dropped = (
        found.join(shared.select("a", "b", "keeper"), ["a", "b"])
        .where("doc_id > keeper")
        .groupBy(F.col("doc_id").alias("id"), F.col("place").bitwiseAND(F.lit(-1 << 32)).alias("version"))
        .agg(F.array_sort(F.collect_set(F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))).alias("places"))
    )
    # The kept lines are the runs between one dropped place and the next.
    joined = held.join(dropped, (F.col("doc_id") == F.col("id")) & (version == F.col("version")), "left").select(
        *(c for c in held.columns if c != "text"),
        lines.alias("lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.concat(F.array(F.lit(-1)), F.coalesce("places", F.array().cast("array<int>")), F.array(F.size(lines))).alias("cuts"),
    )
    runs = F.transform(
        F.sequence(F.lit(1), F.size("cuts") - 1),
        lambda i: F.slice("lines", F.get("cuts", i - 1) + 2, F.get("cuts", i) - F.get("cuts", i - 1) - 1),
    )
    text = F.array_join(F.when(F.col("n_dropped") == 0, F.col("lines")).otherwise(F.flatten(runs)), "\n")
    return joined.withColumn("text", text).select(
        *columns,
        F.size("lines").cast("long").alias(free_name("n_lines", docs.columns)),
        F.col("n_dropped").alias(free_name("n_dropped", docs.columns)),
    )
