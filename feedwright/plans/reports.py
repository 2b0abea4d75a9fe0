"""Quality and schema reports over the retail feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions import lenient_date, lenient_timestamp, lower_trim, strict_date, title_trim, upper_trim, whole_number
from feedwright.functions.parsing import timestamp_day
from feedwright.operators.quality import duplicate_key_texts
from feedwright.plans.retail import FEED_KEYS, OUTCOME, RawFeeds, RetailModel

# Landing calendar of the retail feeds: files arrive in numbered batches 1..12.
LANDING_BATCHES = 12

# Free-text columns of each feed that go through case normalization.
TEXT_COLUMNS = {
    "customers": ("customer_name", "email", "region"),
    "products": ("product_name", "category"),
    "orders": ("status",),
    "payments": ("payment_status", "payment_method"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _feed(feeds: RawFeeds, name: str) -> DataFrame:
    return getattr(feeds, name)


def duplicate_keys(feeds: RawFeeds) -> DataFrame:
    """Raw id texts occurring in more than one row of each feed, with their parsed value."""
    frames = []
    for feed, key in FEED_KEYS.items():
        dup = duplicate_key_texts(_feed(feeds, feed), key)
        frames.append(
            dup.select(
                F.lit(feed).alias("feed"),
                "id_text",
                F.col("rows").cast("bigint").alias("rows"),
                whole_number(F.col("id_text")).alias("id_value"),
            )
        )
    return _union(frames)


def normalize_text(feeds: RawFeeds) -> DataFrame:
    """Every distinct non-NULL free-text value with its lower, upper and title normalizations."""
    values = _union(
        [
            _feed(feeds, feed).select(F.col(col).alias("text"))
            for feed, cols in TEXT_COLUMNS.items()
            for col in cols
        ]
    )
    distinct = values.where(F.col("text").isNotNull()).distinct()
    return distinct.select(
        "text",
        lower_trim(F.col("text")).alias("lower_trim"),
        upper_trim(F.col("text")).alias("upper_trim"),
        title_trim(F.col("text")).alias("title_trim"),
    )


def parse_dates(feeds: RawFeeds) -> DataFrame:
    """Each distinct date/time text per source column, parsed by that column's rule."""
    def texts(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("text")).where(F.col("text").isNotNull()).distinct()

    signup = texts(feeds.customers, "signup_date").select(
        F.lit("signup_date").alias("source"), "text", strict_date(F.col("text")).alias("day"),
        F.lit(None).cast("timestamp").alias("moment"),
    )
    ordered = texts(feeds.orders, "order_date").select(
        F.lit("order_date").alias("source"), "text", lenient_date(F.col("text")).alias("day"),
        F.lit(None).cast("timestamp").alias("moment"),
    )
    paid = texts(feeds.payments, "payment_date").select(
        F.lit("payment_date").alias("source"), "text", timestamp_day(F.col("text")).alias("day"),
        lenient_timestamp(F.col("text")).alias("moment"),
    )
    return _union([signup, ordered, paid])


def schema_history(feed_files: DataFrame, batches: int = LANDING_BATCHES) -> DataFrame:
    """Per feed and landing batch: the accumulated sorted header columns and the ones it added.

    Each column's first batch is found with one aggregate; the per-feed list of (first batch,
    column) is as wide as the headers, so the per-batch views are array filters, not joins.
    """
    firsts = (
        feed_files.select("feed", "batch", F.explode("columns").alias("column"))
        .groupBy("feed", "column")
        .agg(F.min("batch").alias("first_batch"))
    )
    per_feed = firsts.groupBy("feed").agg(F.collect_list(F.struct("first_batch", "column")).alias("_cols"))
    per_batch = per_feed.select("feed", "_cols", F.explode(F.sequence(F.lit(1), F.lit(batches))).alias("batch"))
    seen = F.filter(F.col("_cols"), lambda x: x["first_batch"] <= F.col("batch"))
    added = F.filter(F.col("_cols"), lambda x: x["first_batch"] == F.col("batch"))
    return per_batch.select(
        "feed",
        F.col("batch").cast("bigint").alias("batch"),
        F.array_sort(F.transform(seen, lambda x: x["column"])).alias("columns"),
        F.array_sort(F.transform(added, lambda x: x["column"])).alias("added"),
    )


def quality_split_summary(model: RetailModel) -> DataFrame:
    """Per feed: raw rows, distinct prepared rows, clean, rejected and lost ('neither') rows.

    Rows are counted per outcome twice, over all rows and over distinct rows (one deduplicating
    shuffle, combined map-side); the two small per-outcome results are then folded into one row.
    """
    specs = [
        ("customers", model.customers_classified, model.customers_prepared.columns, None),
        ("products", model.products_classified, model.products_prepared.columns, None),
        ("orders", model.orders_classified, model.orders_prepared.columns, None),
        ("payments", model.payments_classified, model.payments_prepared.columns, "_order_rows"),
    ]
    frames = []
    for feed, classified, cols, multiplicity in specs:
        copies = F.lit(1) if multiplicity is None else F.coalesce(F.col(multiplicity), F.lit(0))
        every = classified.groupBy(OUTCOME).agg(
            F.count(F.lit(1)).alias("_all"), F.sum(copies).alias("_copies"), F.lit(0).cast("bigint").alias("_distinct")
        )
        distinct = (
            classified.select(*cols, OUTCOME)
            .dropDuplicates(cols)
            .groupBy(OUTCOME)
            .agg(F.lit(0).cast("bigint").alias("_all"), F.lit(0).cast("bigint").alias("_copies"), F.count(F.lit(1)).alias("_distinct"))
        )
        outcome = F.col(OUTCOME)

        def total(value, when=None):
            picked = F.col(value) if when is None else F.when(outcome == when, F.col(value))
            return F.coalesce(F.sum(picked), F.lit(0)).cast("bigint")

        frames.append(
            every.unionByName(distinct).agg(
                F.lit(feed).alias("feed"),
                total("_all").alias("raw_rows"),
                total("_distinct").alias("prepared_distinct"),
                total("_copies", "clean").alias("clean_rows"),
                total("_distinct", "rejected").alias("rejected_rows"),
                total("_distinct", "neither").alias("neither_rows"),
            )
        )
    return _union(frames)


def reject_reason_counts(model: RetailModel) -> DataFrame:
    """Per feed and failure reason: prepared rows with it (repeats kept) and distinct such rows.

    A row with several reasons counts under each; reasons are those of the classify-once split.
    """
    from feedwright.plans.retail import REASONS

    specs = [
        ("customers", model.customers_classified, model.customers_prepared.columns),
        ("products", model.products_classified, model.products_prepared.columns),
        ("orders", model.orders_classified, model.orders_prepared.columns),
        ("payments", model.payments_classified, model.payments_prepared.columns),
    ]
    frames = []
    for feed, classified, cols in specs:
        exploded = classified.select(F.struct(*[F.col(c) for c in cols]).alias("_row"), F.explode(REASONS).alias("reason"))
        frames.append(
            exploded.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("distinct_rows"))
            .select(F.lit(feed).alias("feed"), "reason", "rows", F.col("distinct_rows").cast("bigint"))
        )
    return _union(frames)
