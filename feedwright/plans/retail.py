"""The retail pipeline: customers, products, orders and payments from raw text to a star schema.

Raw rows (bronze) are text exactly as landed. Each feed is *prepared* (typed and normalized),
then *classified once* against the keys it depends on: repeated raw ids, and, for orders and
payments, the clean parent tables. Clean and rejected tables are filters of the classified rows.
Gold tables are projections, joins and aggregates over the clean tables.

Every function here maps DataFrames to DataFrames; none collects data to the driver. The same
functions serve a full refresh (whole feeds) and each micro-batch of the incremental jobs in
``feedwright.streaming``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.functions import (
    decimal_number,
    email_flag,
    lenient_date,
    lenient_timestamp,
    lower_trim,
    mask_email,
    strict_date,
    title_trim,
    upper_trim,
    whole_number,
)
from feedwright.functions.text import title_case
from feedwright.operators import metrics, privacy
from feedwright.operators.cleanse import drop_columns, ensure_columns, fill_defaults, order_columns, positive_flag
from feedwright.operators.quality import (
    duplicate_key_texts,
    key_multiplicity,
    membership_flag,
    reasons_column,
    repeated_key_values,
)
from feedwright.operators.joins import HOT_KEY_ROWS, default_salts, hot_keys, salted_join
from feedwright.operators.scd import latest_per_key

# Raw feed columns the pipeline knows about, all text. Files may carry them in any order and may
# lack the later additions (loyalty_tier, channel); unknown extra columns pass through.
CUSTOMER_FEED_COLUMNS = ("customer_id", "customer_name", "email", "region", "signup_date", "loyalty_tier")
PRODUCT_FEED_COLUMNS = ("product_id", "product_name", "category", "price")
ORDER_FEED_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "status", "channel")
PAYMENT_FEED_COLUMNS = ("payment_id", "payment_date", "amount", "order_id", "payment_status", "payment_method")

# Key column of each feed, by feed name.
FEED_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "payments": "payment_id"}

ORPHAN_MODES = ("all", "any")


def _text_columns(names: tuple[str, ...]) -> dict[str, str]:
    return {n: "string" for n in names}


# ---------------------------------------------------------------------------------------------
# Preparation: type and normalize, in the order that defines the results.
# ---------------------------------------------------------------------------------------------


def customers_prepare(raw: DataFrame) -> DataFrame:
    """Typed, normalized customers with an ``email_valid`` flag; one row per raw row.

    Steps: id to int; strict yyyy-MM-dd signup date; name and e-mail lower case, region upper
    case, all trimmed; flag the e-mail; NULL region to 'unknown'; drop the landing columns.
    """
    df = ensure_columns(drop_columns(raw), _text_columns(CUSTOMER_FEED_COLUMNS))
    df = df.withColumns(
        {
            "customer_id": whole_number(F.col("customer_id")),
            "signup_date": strict_date(F.col("signup_date")),
            "customer_name": lower_trim(F.col("customer_name")),
            "email": lower_trim(F.col("email")),
            "region": upper_trim(F.col("region")),
        }
    )
    df = df.withColumn("email_valid", email_flag(F.col("email")))
    df = fill_defaults(df, {"region": "unknown"})
    return order_columns(df, CUSTOMER_FEED_COLUMNS, ["email_valid"])


def products_prepare(raw: DataFrame) -> DataFrame:
    """Typed, normalized products with a ``price_valid`` flag; one row per raw row.

    The price is flagged before NULL/NaN prices are filled with 0.0, so a missing price is
    rejected but shown as 0.0, and NaN (above every number) is valid with 0.0.
    """
    df = ensure_columns(drop_columns(raw), _text_columns(PRODUCT_FEED_COLUMNS))
    df = df.withColumns(
        {
            "product_id": whole_number(F.col("product_id")),
            "price": decimal_number(F.col("price")),
            "product_name": lower_trim(F.col("product_name")),
            "category": lower_trim(F.col("category")),
        }
    )
    df = df.withColumn("price_valid", positive_flag(F.col("price")))
    df = fill_defaults(df, {"category": "unknown", "price": 0.0})
    return order_columns(df, PRODUCT_FEED_COLUMNS, ["price_valid"])


def orders_prepare(raw: DataFrame) -> DataFrame:
    """Typed, normalized orders; one row per raw row.

    Status: title case per space-separated word, NULL to 'unknown', then trimmed. Quantity: NULL
    or NaN to 0.0, negatives kept. Dates are parsed leniently ('2024-1-5', '2024-01-05 10:00').
    """
    df = ensure_columns(drop_columns(raw), _text_columns(ORDER_FEED_COLUMNS))
    df = df.withColumns(
        {
            "order_id": whole_number(F.col("order_id")),
            "order_date": lenient_date(F.col("order_date")),
            "customer_id": whole_number(F.col("customer_id")),
            "product_id": whole_number(F.col("product_id")),
            "quantity": decimal_number(F.col("quantity")),
            "status": title_case(F.col("status")),
        }
    )
    df = fill_defaults(df, {"quantity": 0.0, "status": "unknown"})
    df = df.withColumn("status", F.trim(F.col("status")))
    return order_columns(df, ORDER_FEED_COLUMNS)


def payments_prepare(raw: DataFrame) -> DataFrame:
    """The six typed payment columns; one row per raw row, any other column dropped."""
    df = ensure_columns(raw, _text_columns(PAYMENT_FEED_COLUMNS))
    df = df.select(
        whole_number(F.col("payment_id")).alias("payment_id"),
        lenient_timestamp(F.col("payment_date")).alias("payment_date"),
        decimal_number(F.col("amount")).alias("amount"),
        whole_number(F.col("order_id")).alias("order_id"),
        upper_trim(F.col("payment_status")).alias("payment_status"),
        upper_trim(F.col("payment_method")).alias("payment_method"),
    )
    return fill_defaults(df, {"amount": 0.0, "payment_status": "unknown", "payment_method": "unknown"})


# ---------------------------------------------------------------------------------------------
# Classification: one pass per feed; clean and rejected tables are filters of it.
# ---------------------------------------------------------------------------------------------

REASONS = "_reasons"
OUTCOME = "_outcome"


def repeated_ids(raw: DataFrame, key: str) -> DataFrame:
    """Parsed values of the raw key texts that occur more than once in ``raw``."""
    return repeated_key_values(duplicate_key_texts(raw, key), whole_number, key)


def classify_customers(prepared: DataFrame, repeated: DataFrame) -> DataFrame:
    """Prepared customers plus ``_reasons`` (sorted failure reasons) and ``_outcome``."""
    df = membership_flag(prepared, repeated, "customer_id", "_repeated")
    reasons = reasons_column(
        {
            "invalid_email": F.col("email_valid") != F.lit("valid"),
            "missing_field": F.col("customer_id").isNull() | F.col("customer_name").isNull(),
            "repeated_id": F.col("_repeated"),
        }
    )
    return _with_outcome(df.withColumn(REASONS, reasons), prepared.columns)


def classify_products(prepared: DataFrame, repeated: DataFrame) -> DataFrame:
    """Prepared products plus ``_reasons`` and ``_outcome``."""
    df = membership_flag(prepared, repeated, "product_id", "_repeated")
    reasons = reasons_column(
        {
            "invalid_price": F.col("price_valid") != F.lit("valid"),
            "missing_field": F.col("product_id").isNull() | F.col("product_name").isNull(),
            "repeated_id": F.col("_repeated"),
        }
    )
    return _with_outcome(df.withColumn(REASONS, reasons), prepared.columns)


def classify_orders(
    prepared: DataFrame,
    repeated: DataFrame,
    clean_customers: DataFrame,
    clean_products: DataFrame,
    orphans: str = "all",
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Prepared orders plus ``_reasons`` and ``_outcome`` ('clean', 'rejected' or 'neither').

    With ``orphans='all'`` an order is rejected for unknown parents only when *both* are unknown,
    so an order missing exactly one parent is in neither table; ``orphans='any'`` rejects it.
    Customers and products with at least ``hot_key_rows`` orders are checked by broadcast
    instead of a shuffle (``None`` turns the split off).
    """
    if orphans not in ORPHAN_MODES:
        raise ValueError(f"orphans must be one of {ORPHAN_MODES}, got {orphans!r}")
    hot_customers = hot_products = None
    if hot_key_rows is not None:
        hot_customers = hot_keys(prepared, "customer_id", hot_key_rows)
        hot_products = hot_keys(prepared, "product_id", hot_key_rows)
    df = membership_flag(prepared, repeated, "order_id", "_repeated")
    df = membership_flag(df, clean_customers, "customer_id", "_customer_known", hot=hot_customers)
    df = membership_flag(df, clean_products, "product_id", "_product_known", hot=hot_products)
    missing = (
        F.col("order_id").isNull()
        | F.col("order_date").isNull()
        | F.col("customer_id").isNull()
        | F.col("product_id").isNull()
    )
    reasons = reasons_column(
        {
            "missing_field": missing,
            "repeated_id": F.col("_repeated"),
            "unknown_customer": ~F.col("_customer_known"),
            "unknown_product": ~F.col("_product_known"),
        }
    )
    df = df.withColumn(REASONS, reasons)
    if orphans == "all":
        rejected = (
            F.array_contains(F.col(REASONS), "missing_field")
            | F.array_contains(F.col(REASONS), "repeated_id")
            | (F.array_contains(F.col(REASONS), "unknown_customer") & F.array_contains(F.col(REASONS), "unknown_product"))
        )
    else:
        rejected = F.size(F.col(REASONS)) > 0
    outcome = (
        F.when(F.size(F.col(REASONS)) == 0, F.lit("clean")).when(rejected, F.lit("rejected")).otherwise(F.lit("neither"))
    )
    missing_parent = F.when(
        F.col(OUTCOME) == "neither",
        F.when(~F.col("_customer_known"), F.lit("customer")).otherwise(F.lit("product")),
    )
    df = df.withColumn(OUTCOME, outcome).withColumn("_missing_parent", missing_parent)
    return df.select(*prepared.columns, REASONS, OUTCOME, "_missing_parent")


def classify_payments(prepared: DataFrame, repeated: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Prepared payments plus ``_reasons``, ``_outcome`` and ``_order_rows``.

    ``_order_rows`` is the number of clean order rows with the payment's order id (NULL when
    none). The clean orders are pre-aggregated to one row per id before the join, so the join
    never fans out; clean payments are then repeated once per clean order row.
    """
    df = membership_flag(prepared, repeated, "payment_id", "_repeated")
    counts = key_multiplicity(clean_orders, "order_id", "_order_rows").withColumnRenamed("order_id", "_oid")
    df = df.join(counts, df["order_id"] == counts["_oid"], "left").drop("_oid")
    missing = F.col("payment_id").isNull() | F.col("payment_date").isNull() | F.col("order_id").isNull()
    reasons = reasons_column(
        {
            "missing_field": missing,
            "repeated_id": F.col("_repeated"),
            "unknown_order": F.col("_order_rows").isNull(),
        }
    )
    df = df.withColumn(REASONS, reasons)
    df = df.withColumn(OUTCOME, F.when(F.size(F.col(REASONS)) == 0, F.lit("clean")).otherwise(F.lit("rejected")))
    return df.select(*prepared.columns, REASONS, OUTCOME, "_order_rows")


def _with_outcome(df: DataFrame, columns: list[str]) -> DataFrame:
    outcome = F.when(F.size(F.col(REASONS)) == 0, F.lit("clean")).otherwise(F.lit("rejected"))
    return df.withColumn(OUTCOME, outcome).select(*columns, REASONS, OUTCOME)


def clean_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that passed every check, repeats kept."""
    return classified.where(F.col(OUTCOME) == "clean").select(*columns)


def rejected_rows(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rejected rows (all columns compared, NULLs equal)."""
    return classified.where(F.col(OUTCOME) == "rejected").select(*columns).dropDuplicates()


def expand_clean_payments(classified: DataFrame, columns: list[str]) -> DataFrame:
    """Clean payments, one copy per clean order row of their order id."""
    clean = classified.where(F.col(OUTCOME) == "clean")
    return clean.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_order_rows")))).select(*columns)


# ---------------------------------------------------------------------------------------------
# The model: every silver and gold dataset of one refresh, built lazily from four raw feeds.
# ---------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class RawFeeds:
    """Raw (bronze) rows of the four feeds: text columns, landing columns optional."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    payments: DataFrame


class RetailModel:
    """All silver and gold datasets over a set of raw feeds.

    Properties build DataFrames lazily and memoize the *plans*, so datasets that share an input
    share one definition of it. ``orphans`` selects how orders with unknown parents are
    rejected (see :func:`classify_orders`).
    """

    def __init__(self, feeds: RawFeeds, orphans: str = "all", hot_key_rows: int | None = HOT_KEY_ROWS) -> None:
        self.feeds = feeds
        self.orphans = orphans
        self.hot_key_rows = hot_key_rows

    # -- preparation ---------------------------------------------------------------------------
    @cached_property
    def customers_prepared(self) -> DataFrame:
        return customers_prepare(self.feeds.customers)

    @cached_property
    def products_prepared(self) -> DataFrame:
        return products_prepare(self.feeds.products)

    @cached_property
    def orders_prepared(self) -> DataFrame:
        return orders_prepare(self.feeds.orders)

    @cached_property
    def payments_prepared(self) -> DataFrame:
        return payments_prepare(self.feeds.payments)

    # -- classification ------------------------------------------------------------------------
    @cached_property
    def customers_classified(self) -> DataFrame:
        return classify_customers(self.customers_prepared, repeated_ids(self.feeds.customers, "customer_id"))

    @cached_property
    def products_classified(self) -> DataFrame:
        return classify_products(self.products_prepared, repeated_ids(self.feeds.products, "product_id"))

    @cached_property
    def orders_classified(self) -> DataFrame:
        return classify_orders(
            self.orders_prepared,
            repeated_ids(self.feeds.orders, "order_id"),
            self.customers_clean,
            self.products_clean,
            self.orphans,
            self.hot_key_rows,
        )

    @cached_property
    def payments_classified(self) -> DataFrame:
        return classify_payments(
            self.payments_prepared, repeated_ids(self.feeds.payments, "payment_id"), self.orders_clean
        )

    # -- silver --------------------------------------------------------------------------------
    @cached_property
    def customers_clean(self) -> DataFrame:
        return clean_rows(self.customers_classified, self.customers_prepared.columns)

    @cached_property
    def customers_rejected(self) -> DataFrame:
        return rejected_rows(self.customers_classified, self.customers_prepared.columns)

    @cached_property
    def products_clean(self) -> DataFrame:
        return clean_rows(self.products_classified, self.products_prepared.columns)

    @cached_property
    def products_rejected(self) -> DataFrame:
        return rejected_rows(self.products_classified, self.products_prepared.columns)

    @cached_property
    def orders_clean(self) -> DataFrame:
        return clean_rows(self.orders_classified, self.orders_prepared.columns)

    @cached_property
    def orders_rejected(self) -> DataFrame:
        return rejected_rows(self.orders_classified, self.orders_prepared.columns)

    @cached_property
    def payments_clean(self) -> DataFrame:
        return expand_clean_payments(self.payments_classified, self.payments_prepared.columns)

    @cached_property
    def payment_rejected(self) -> DataFrame:
        return rejected_rows(self.payments_classified, self.payments_prepared.columns)

    @cached_property
    def customer_scd1(self) -> DataFrame:
        return latest_per_key(self.customers_clean, "customer_id", "signup_date")

    # -- quality reports -------------------------------------------------------------------------
    @cached_property
    def order_reject_reasons(self) -> DataFrame:
        cols = self.orders_prepared.columns
        return (
            self.orders_classified.select(*cols, REASONS, OUTCOME)
            .dropDuplicates(cols)
            .withColumnRenamed(REASONS, "reasons")
            .withColumnRenamed(OUTCOME, "outcome")
        )

    @cached_property
    def payment_reject_reasons(self) -> DataFrame:
        cols = self.payments_prepared.columns
        return (
            self.payments_classified.select(*cols, REASONS, OUTCOME)
            .dropDuplicates(cols)
            .withColumnRenamed(REASONS, "reasons")
            .withColumnRenamed(OUTCOME, "outcome")
        )

    @cached_property
    def vanished_orders(self) -> DataFrame:
        cols = self.orders_prepared.columns
        neither = self.orders_classified.where(F.col(OUTCOME) == "neither")
        return neither.select(*cols, F.col("_missing_parent").alias("missing_parent")).dropDuplicates(cols)

    @cached_property
    def find_orphans(self) -> DataFrame:
        """Payment rows (repeats kept) whose order id is no clean order id, NULL included."""
        return self.payments_classified.where(F.col("_order_rows").isNull()).select(*self.payments_prepared.columns)

    @cached_property
    def find_orphans_all_parents(self) -> DataFrame:
        """Order rows (repeats kept) with neither a clean customer nor a clean product."""
        reasons = F.col(REASONS)
        both = F.array_contains(reasons, "unknown_customer") & F.array_contains(reasons, "unknown_product")
        return self.orders_classified.where(both).select(*self.orders_prepared.columns)

    # -- gold: star schema ---------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.customer_scd1.select("customer_id", "customer_name", "email", "region", "signup_date")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.products_clean.select("product_id", "product_name", "category", "price")

    @cached_property
    def dim_payments(self) -> DataFrame:
        return self.payments_clean.select(
            "payment_id", "payment_date", "amount", "order_id", "payment_status", "payment_method"
        )

    @cached_property
    def hot_products(self) -> DataFrame | None:
        """Products with at least ``hot_key_rows`` prepared orders (a superset of the clean ones)."""
        return None if self.hot_key_rows is None else hot_keys(self.orders_prepared, "product_id", self.hot_key_rows)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return build_fact_orders(self.orders_clean, self.products_clean, self.hot_products)

    @cached_property
    def revenue_lines(self) -> DataFrame:
        return build_revenue_lines(self.fact_orders, self.dim_payments)

    def masked_customers(self, access: DataFrame, viewer: str | None = None) -> DataFrame:
        return build_masked_customers(self.dim_customer, access, viewer)


def build_fact_orders(orders_clean: DataFrame, products_clean: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Order fact: each clean order with each clean product row of its product id.

    With ``hot_products`` (see :func:`feedwright.operators.joins.hot_keys`), orders of those
    products are joined by broadcast and the rest by a salted shuffle join.
    """
    prices = products_clean.select(F.col("product_id").alias("_pid"), F.col("price").alias("unit_price"))
    if hot_products is None:
        joined = orders_clean.join(prices, orders_clean["product_id"] == prices["_pid"], "inner")
    else:
        joined = salted_join(
            orders_clean, prices, "product_id", "_pid", "inner", hot_products, default_salts(orders_clean.sparkSession)
        )
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("total_amount"),
        "status",
    )


def build_revenue_lines(fact_orders: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Each fact order with each of its clean payments; revenue = amount x quantity."""
    pays = dim_payments.select(F.col("order_id").alias("_oid"), "payment_id", "amount", "payment_status")
    joined = fact_orders.join(pays, fact_orders["order_id"] == pays["_oid"], "inner")
    return joined.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "payment_id",
        "amount",
        "payment_status",
        (F.col("amount") * F.col("quantity")).alias("revenue"),
    )


def build_masked_customers(dim_customer: DataFrame, access: DataFrame, viewer: str | None = None) -> DataFrame:
    """Customer dimension with e-mails masked unless the viewer is on the access list."""
    allowed = privacy.access_allowed(access, viewer)
    masked = privacy.mask_unless(dim_customer, "email", allowed, mask_email)
    return masked.select("customer_id", "customer_name", "region", "signup_date", "email")


# ---------------------------------------------------------------------------------------------
# Gold: KPIs over the revenue lines and the fact table.
# ---------------------------------------------------------------------------------------------

MONTH_FORMAT = "yyyy-MM"


def month_label(c: Column) -> Column:
    return F.date_format(c, MONTH_FORMAT)


def total_revenue(lines: DataFrame) -> DataFrame:
    return metrics.global_sum(lines, F.col("revenue"), "total_revenue")


def total_orders(fact: DataFrame) -> DataFrame:
    return metrics.global_count(fact, "total_orders")


def total_quantity_sold(fact: DataFrame) -> DataFrame:
    return metrics.global_sum(fact, F.col("quantity"), "total_quantity_sold")


def total_revenue_by_month(lines: DataFrame) -> DataFrame:
    return metrics.grouped_sum(lines, month_label(F.col("order_date")).alias("month"), F.col("revenue"), "total_revenue")


def successful_revenue_by_month(lines: DataFrame) -> DataFrame:
    return total_revenue_by_month(lines.where(F.col("payment_status") == "SUCCESS"))


def _revenue_per_product(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per (product_id, dimension row): summed per product before joining the dimension."""
    per_product = lines.groupBy("product_id").agg(F.sum("revenue").alias("_rev"))
    dims = dim_products.select(F.col("product_id").alias("_pid"), "category")
    return per_product.join(dims, per_product["product_id"] == dims["_pid"], "inner").drop("_pid")


def total_revenue_by_product(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue per product category (each dimension row of a product id counts)."""
    per = _revenue_per_product(lines, dim_products)
    return per.groupBy("category").agg(F.sum("_rev").alias("total_revenue"))


def top_10_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    per = lines.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))
    return metrics.top_k(per, "customer_id", "total_revenue", k)


def top_10_products(lines: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    per = _revenue_per_product(lines, dim_products).groupBy("product_id").agg(F.sum("_rev").alias("total_revenue"))
    return metrics.top_k(per, "product_id", "total_revenue", k)


def payment_success_rate(dim_payments: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Payments, payments with status 'Success' and their share.

    Compared exactly, the prepared (upper-case) status never equals 'Success', so the rate is 0;
    ``ignore_case=True`` compares without regard to case.
    """
    status = F.col("payment_status")
    hit = (F.lower(status) == F.lit("success")) if ignore_case else (status == F.lit("Success"))
    return metrics.conditional_rate(dim_payments, hit, "total_orders", "total_success", "success_rate")


def revenue_by_payment_status(lines: DataFrame) -> DataFrame:
    return lines.groupBy("payment_status").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("revenue").alias("total_revenue")
    )


def total_billed_amount(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("total_amount").alias("total_billed"), F.count(F.lit(1)).alias("orders"))


def order_payment_gap(fact: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Per fact order: billed amount, its clean payments, their sum and the gap.

    Both sides are aggregated to one row per order id before the join.
    """
    billed = fact.groupBy("order_id").agg(F.sum("total_amount").alias("billed"))
    paid = dim_payments.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")
    )
    joined = billed.join(paid, billed["order_id"] == paid["_oid"], "left")
    return joined.select(
        "order_id",
        "billed",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid"),
        (F.col("billed") - F.coalesce(F.col("paid"), F.lit(0.0))).alias("gap"),
    )


def multi_payment_orders(fact: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Fact orders with two or more clean payments, their total and their distinct statuses."""
    per_order = (
        dim_payments.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("paid"),
            F.array_sort(F.collect_set("payment_status")).alias("statuses"),
        )
        .where(F.col("payments") >= 2)
    )
    fact_ids = fact.select(F.col("order_id").alias("_oid")).distinct()
    return per_order.join(fact_ids, per_order["order_id"] == fact_ids["_oid"], "left_semi")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again, by months since then.

    Orders are first counted per customer and month, so a customer with very many orders is a few rows
    by the time customers are told apart. Every customer of a cohort orders in its first month, so that
    month's customers are the cohort's size.
    """
    month = F.trunc("order_date", "month")
    active = fact.groupBy("customer_id", month.alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    months = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"))
    first = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers")))
    months = months.withColumn("cohort_size", first.over(Window.partitionBy("cohort")))
    return months.select(
        month_label(F.col("cohort")).alias("cohort"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        "customers",
        "orders",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def revenue_by_channel(orders_clean: DataFrame, products_clean: DataFrame, dim_payments: DataFrame) -> DataFrame:
    """Revenue per order channel, the column orders gained in later files ('unknown' before it).

    Lines are those of the revenue KPIs (each fact row with each clean payment); the channel is
    taken from the clean order, since the fact table's fixed projection does not carry it.
    """
    products = products_clean.select(F.col("product_id").alias("_pid"))
    orders = orders_clean.select("order_id", "product_id", "quantity", F.coalesce(F.lower(F.trim("channel")), F.lit("unknown")).alias("channel"))
    fact = orders.join(products, orders["product_id"] == products["_pid"], "inner")
    pays = dim_payments.select(F.col("order_id").alias("_oid"), "amount")
    lines = fact.join(pays, fact["order_id"] == pays["_oid"], "inner")
    return lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("amount") * F.col("quantity")).alias("total_revenue")
    )
