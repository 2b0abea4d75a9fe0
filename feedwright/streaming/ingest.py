"""Incremental CSV landing into bronze tables with Structured Streaming.

File discovery is a ``binaryFile`` stream that selects only ``path`` (file contents are never
loaded by it); its checkpoint records which files were processed, so each file is read exactly
once across runs, and an ``availableNow`` trigger processes what has arrived and stops. Each
micro-batch checks its files and stores what it found in a table of its own, then reads the sound
ones by header name (see :mod:`feedwright.sources.csv_feed`), widens the learned schema and appends one
write-once partition to the bronze table.

A file that can't be read stays listed with its error and is tried again in every later run, until a
sound version under the same name has landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from feedwright.sources.csv_feed import CsvOptions, LearnedSchema, bronze_schema, check_files, read_by_header
from feedwright.sources.store import BATCH_COLUMN, TableStore


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class CsvFeed:
    """One landing feed: its folder, its bronze table and its declared (known) columns."""

    name: str
    input_dir: str
    table: str
    declared: tuple[str, ...] = ()


def learned_schema(store: TableStore, feed: CsvFeed) -> LearnedSchema:
    return LearnedSchema(store.files, store.state_path("schemas", feed.name), feed.declared)


def read_bronze(store: TableStore, feed: CsvFeed, keep_batch: bool = False) -> DataFrame:
    """The bronze table as stored now, with the learned schema (old rows NULL in new columns)."""
    columns = learned_schema(store, feed).columns()
    return store.read_appended("bronze", feed.table, bronze_schema(columns), keep_batch=keep_batch)


#: A file counts as new whatever its date, so late and copied files land too.
KEEP_ALL_FILES = "36500d"


#: Endings of landing files, in any case, with or without a compression's.
FILE_NAMES = r"(?i)\.csv(\.(gz|bz2|zst))?$"

#: Partitions of files tried again are numbered from here on, above those of the stream.
FIRST_RETRY = 1_000_000_000

FILES_SCHEMA = (
    StructType().add("path", "string").add("header", ArrayType(StringType())).add("error", "string").add("checked_at", "timestamp")
)


def _files_table(feed: CsvFeed) -> str:
    return f"{feed.table}_files"


def landing_files(store: TableStore, feed: CsvFeed) -> DataFrame:
    """Every file found so far as last checked: ``path``, ``header``, ``error`` (NULL once landed), ``checked_at``."""
    checks = store.read_appended("bronze", _files_table(feed), FILES_SCHEMA, keep_batch=True)
    latest = F.row_number().over(Window.partitionBy("path").orderBy(F.desc(BATCH_COLUMN)))
    return checks.withColumn("_latest", latest).where("_latest = 1").drop("_latest", BATCH_COLUMN)


def _land(store: TableStore, feed: CsvFeed, options: CsvOptions, paths: DataFrame, batch_id: int) -> None:
    """Check these files, store the outcome, and append the rows of the sound ones.

    The stored outcome decides, so a replay lands the same files.
    """
    # A stream can list a file several times if another one's name reads like a pattern.
    checked = check_files(paths.distinct(), options).withColumn("checked_at", F.current_timestamp())
    store.append(checked, "bronze", _files_table(feed), batch_id)
    sound = store.read_batch("bronze", _files_table(feed), FILES_SCHEMA, batch_id).where("error IS NULL")
    files = sorted((r["path"], r["header"]) for r in sound.select("path", "header").collect())
    columns = learned_schema(store, feed).widen(header for _, header in files)
    store.append(read_by_header(store.spark, files, columns, options), "bronze", feed.table, batch_id)


def _retry(store: TableStore, feed: CsvFeed, options: CsvOptions) -> None:
    """Land the files that couldn't be read before and now can."""
    listed = [b for b in store.batches("bronze", _files_table(feed)) if b >= FIRST_RETRY]
    if listed and listed[-1] not in store.batches("bronze", feed.table):  # stopped between the two
        _land(store, feed, options, store.spark.createDataFrame([], "path string"), listed[-1])
    failed = landing_files(store, feed).where("error IS NOT NULL").select("path")
    repaired = check_files(failed, options).where("error IS NULL").select("path").collect()
    if repaired:
        number = listed[-1] + 1 if listed else FIRST_RETRY
        _land(store, feed, options, store.spark.createDataFrame(repaired, "path string"), number)


def ingest_feed(
    spark: SparkSession,
    store: TableStore,
    feed: CsvFeed,
    options: CsvOptions = CsvOptions(),
    max_files_per_trigger: int = 1000,
) -> None:
    """Land every new file of ``feed`` into ``bronze.<feed.table>`` and stop."""
    store.files.mkdirs(feed.input_dir)
    if store.batches("bronze", _files_table(feed)):
        _retry(store, feed, options)
    paths = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFileAge", KEEP_ALL_FILES)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(feed.input_dir)
        .select("path")
        .where(F.col("path").rlike(FILE_NAMES))
    )
    query = (
        paths.writeStream.foreachBatch(lambda batch, epoch_id: _land(store, feed, options, batch, epoch_id))
        .option("checkpointLocation", store.state_path("checkpoints", "bronze", feed.table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
