"""Reports over landed bronze rows: per-file lineage and rescued input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.sources.store import TableStore
from feedwright.streaming.ingest import CsvFeed, landing_files, read_bronze


def file_lineage(bronze: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and landed file with data rows: its path, row count and ingestion time."""
    frames = [
        df.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("file_path").alias("file_path"),
            F.min("file_timestamp").alias("ingested_at"),
        )
        .select(F.lit(feed).alias("feed"), "file_name", "rows", "file_path", "ingested_at")
        for feed, df in bronze.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def rescued_rows(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every bronze row whose line did not fit its file's header, with the raw text kept."""
    frames = [
        df.where(F.col("_rescued_data").isNotNull()).select(
            F.lit(feed).alias("feed"), "file_name", "file_path", "_rescued_data"
        )
        for feed, df in bronze.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def landing_outcomes(store: TableStore, feed: CsvFeed) -> DataFrame:
    """Each file found for ``feed``: its name, whether it has ``landed`` or is ``unreadable``, and its rows in bronze."""
    landed = read_bronze(store, feed).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    # Both paths without their scheme, which the listing and the reader write in different ways.
    place = lambda path: F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:/*", "/")
    files = landing_files(store, feed).select(
        place("path").alias("place"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.when(F.col("error").isNull(), "landed").otherwise("unreadable").alias("outcome"),
    )
    joined = files.join(landed.select(place("file_path").alias("place"), "rows"), "place", "left")
    return joined.select("file_name", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"))
