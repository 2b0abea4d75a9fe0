"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.collocations import collocations
from feedwright.llm.fingerprints import neighbour_fingerprints
from feedwright.llm.language_model import score_texts
from feedwright.llm.lexical_search import build_index, search
from feedwright.llm.line_dedup import drop_shared_lines
from feedwright.llm.mixing import mix_sources, source_rates
from feedwright.llm.near_copies import near_copy_groups
from feedwright.llm.packing import pack_pieces, token_pieces
from feedwright.llm.quality_classifier import judge_quality
from feedwright.llm.quality_rules import judge_by_rules
from feedwright.llm.secret_scan import find_secrets, span_list
from feedwright.llm.storage import new_shared_dir
from feedwright.llm.token_shards import read_token_shards, write_token_shards
from feedwright.llm.url_filter import filter_urls

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many lines it had and lost to smaller ids, and the SHA-256 of what is left."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row for each piece and its place."""
    return pack_pieces(token_pieces(_table(spark, folder, "documents"), default_tokenizer()))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as binary token shards and reads every document's place and checksum back."""
    docs, path = _table(spark, folder, "documents"), new_shared_dir(spark, "token-shards")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return read_token_shards(spark, write_token_shards(docs, path, default_tokenizer(), end_id=2, shards=shards), path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with large sources thinned and small ones repeated, towards the square root of their size."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether rules and its group's own limits keep it."""
    return judge_by_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by address rules, or else by what its host links to and is linked from."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to be of good quality, from its text, its source and the source's section."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct five-word shingles and the group of near copies it belongs to."""
    return near_copy_groups(_table(spark, folder, "documents"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced version, and their likeness to each other and the next."""
    return neighbour_fingerprints(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a byte model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(_table(spark, folder, "documents"), held_out)


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's terms best, to find leaked or related texts."""
    return search(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), top=20)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where they are."""
    found = find_secrets(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    formatted = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list(formatted), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that keep together most."""
    return collocations(_table(spark, folder, "documents"))
