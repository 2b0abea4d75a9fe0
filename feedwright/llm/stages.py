"""Pipeline stages: each takes ``(spark, docs, folder)`` and returns the documents it keeps.

``docs`` has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; others pass through.
Where a stage changes a text, ``n_chars`` follows. Empty input gives empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.jobs import default_tokenizer
from feedwright.llm.line_dedup import drop_shared_lines
from feedwright.llm.mixing import mix_sources, source_rates
from feedwright.llm.near_copies import near_copy_groups
from feedwright.llm.packing import pack_pieces, token_pieces
from feedwright.llm.quality_classifier import keep_good_documents
from feedwright.llm.storage import checkpointed
from feedwright.llm.text import WHITE_SPACE, free_name, set_aside


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, taught by the folder's ``labels``, holds for good."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that one with a smaller id holds too; those left blank by that go."""
    dropped = F.col(free_name("n_dropped", docs.columns))
    kept = drop_shared_lines(docs).where((dropped == 0) | (F.length(F.btrim("text", F.lit(WHITE_SPACE))) > 0))
    return kept.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; null comes last.

    Rows are told apart by id and text, so ids may repeat or be null. Of equal rows one stays; texts without
    words are nobody's copies and all stay.
    """
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    groups = near_copy_groups(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    groups = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("rows"))
    ids = docs.groupBy(row.alias("row")).agg(F.min("doc_id").alias("id"))
    groups = checkpointed(groups.join(ids, "row"))
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row", "rows")).alias("first"))
    first = checkpointed(first.select("first.row", "first.rows"))
    copies = groups.join(first, "row", "left_anti").select("row")
    repeated = first.where("rows > 1").select("row")
    held, columns = set_aside(docs, "doc_id", "text")
    held = held.withColumn("row", row)
    kept = held.join(copies.unionByName(repeated), "row", "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(held.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return kept.select(*columns)


def mix_to_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned so that sources approach the square root of their size, shuffled."""
    return mix_sources(docs, source_rates(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in sequences of 2,048 tokens."""
    return pack_pieces(token_pieces(docs, default_tokenizer()))
