"""Batch jobs of the retail pipeline: each takes a session and the folder of the feed tables.

A feed folder holds one Parquet table per feed (``customer_feed``, ``product_feed``,
``order_feed``, ``payment_feed``, ``feed_files``, ``viewer_access``) whose columns are the raw text
as landed. Each job returns a lazy DataFrame equal to that dataset after a full refresh over the
whole feeds; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.plans import reports, retail
from feedwright.plans.retail import RawFeeds, RetailModel

FEED_TABLES = {
    "customers": "customer_feed",
    "products": "product_feed",
    "orders": "order_feed",
    "payments": "payment_feed",
}


def read_table(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin a scan that yields fewer than ``min_partitions`` splits (e.g. one row group).

    Parsing and normalizing raw text is the costliest per-row work; a feed stored as a single
    large row group would otherwise run it in one task. Large inputs already split into many
    more partitions and are left untouched, so no extra shuffle happens at scale.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    # Hash on a per-row id: an even spread without the sort a round-robin repartition needs.
    return df.withColumn("_spread", F.monotonically_increasing_id()).repartition(min_partitions, "_spread").drop("_spread")


def read_feeds(spark: SparkSession, feed_dir: str, min_partitions: int | None = None) -> RawFeeds:
    """The four raw feeds of a feed folder, each spread over at least ``min_partitions`` tasks."""
    n = min_partitions or spark.sparkContext.defaultParallelism
    return RawFeeds(**{feed: spread(read_table(spark, feed_dir, table), n) for feed, table in FEED_TABLES.items()})


def model(spark: SparkSession, feed_dir: str, orphans: str = "all") -> RetailModel:
    return RetailModel(read_feeds(spark, feed_dir), orphans=orphans)


# -- preparation ---------------------------------------------------------------------------------
def customers_prepare(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).customers_prepared


def products_prepare(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).products_prepared


def orders_prepare(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).orders_prepared


def payments_prepare(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).payments_prepared


# -- silver --------------------------------------------------------------------------------------
def customers_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).customers_clean


def customers_rejected(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).customers_rejected


def products_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).products_clean


def products_rejected(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).products_rejected


def orders_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).orders_clean


def orders_rejected(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).orders_rejected


def orders_rejected_any_orphan(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir, orphans="any").orders_rejected


def payments_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).payments_clean


def payment_rejected(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).payment_rejected


def customer_scd1(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).customer_scd1


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.cohort_retention(model(spark, feed_dir).fact_orders)


def customer_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Valid customer rows as a feed of changes: repeated ids are later states of the same customer."""
    from pyspark.sql import functions as F

    return model(spark, feed_dir).customers_prepared.where(
        (F.col("email_valid") == "valid") & F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()
    )


def scd1_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest state per customer from the valid change feed: repeated ids act as updates."""
    from feedwright.operators.scd import latest_per_key

    return latest_per_key(customer_changes(spark, feed_dir), "customer_id", "signup_date")


def duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.duplicate_keys(read_feeds(spark, feed_dir))


def find_orphans(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).find_orphans


def find_orphans_all_parents(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).find_orphans_all_parents


def vanished_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).vanished_orders


def order_reject_reasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).order_reject_reasons


def payment_reject_reasons(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).payment_reject_reasons


def quality_split_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.quality_split_summary(model(spark, feed_dir))


# -- gold ----------------------------------------------------------------------------------------
def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).dim_customer


def dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).dim_products


def dim_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).dim_payments


def fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).fact_orders


def revenue_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    return model(spark, feed_dir).revenue_lines


def total_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.total_revenue(model(spark, feed_dir).revenue_lines)


def total_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.total_orders(model(spark, feed_dir).fact_orders)


def total_quantity_sold(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.total_quantity_sold(model(spark, feed_dir).fact_orders)


def total_revenue_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.total_revenue_by_month(model(spark, feed_dir).revenue_lines)


def total_revenue_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return retail.total_revenue_by_product(m.revenue_lines, m.dim_products)


def top_10_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.top_10_customers(model(spark, feed_dir).revenue_lines)


def top_10_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return retail.top_10_products(m.revenue_lines, m.dim_products)


def payment_success_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.payment_success_rate(model(spark, feed_dir).dim_payments)


def payment_success_rate_ignore_case(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.payment_success_rate(model(spark, feed_dir).dim_payments, ignore_case=True)


def successful_revenue_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.successful_revenue_by_month(model(spark, feed_dir).revenue_lines)


def revenue_by_payment_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.revenue_by_payment_status(model(spark, feed_dir).revenue_lines)


def total_billed_amount(spark: SparkSession, feed_dir: str) -> DataFrame:
    return retail.total_billed_amount(model(spark, feed_dir).fact_orders)


def order_payment_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return retail.order_payment_gap(m.fact_orders, m.dim_payments)


def multi_payment_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return retail.multi_payment_orders(m.fact_orders, m.dim_payments)


# -- privacy -------------------------------------------------------------------------------------
def masked_customers(spark: SparkSession, feed_dir: str, viewer: str | None = None) -> DataFrame:
    """Customer dimension with e-mails masked for viewers not on the access list (default: session user)."""
    access = read_table(spark, feed_dir, "viewer_access")
    return model(spark, feed_dir).masked_customers(access, viewer)


def access_check(spark: SparkSession, feed_dir: str, viewer: str | None = None) -> DataFrame:
    from feedwright.operators.privacy import access_check as check

    return check(read_table(spark, feed_dir, "viewer_access"), viewer)


def mask_email(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct prepared customer e-mail (NULL included) with its masked form."""
    from pyspark.sql import functions as F

    from feedwright.functions import mask_email as mask

    emails = model(spark, feed_dir).customers_prepared.select("email").distinct()
    return emails.select("email", mask(F.col("email")).alias("masked"))


# -- text and schema reports ---------------------------------------------------------------------
def normalize_text(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.normalize_text(read_feeds(spark, feed_dir))


def parse_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.parse_dates(read_feeds(spark, feed_dir))


def schema_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.schema_history(read_table(spark, feed_dir, "feed_files"))


def revenue_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = model(spark, feed_dir)
    return retail.revenue_by_channel(m.orders_clean, m.products_clean, m.dim_payments)


def reject_reason_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.reject_reason_counts(model(spark, feed_dir))
