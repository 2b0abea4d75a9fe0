"""The retail refresh: land bronze, refresh silver in dependency order, apply SCD1, rebuild gold.

One :meth:`RetailRefresh.update` is one triggered update: every stream processes what has
arrived and stops (``availableNow``), and progress lives in checkpoints and stored tables, so the
next update -- in the same process or after a restart -- resumes where this one stopped. Gold
tables are batch-defined: each update writes a new version computed from the stored silver
tables, and readers see the newest one.

Databases are named ``<environment>_<layer>`` when an environment is given (``dev_bronze``,
``uat_silver``, ...); checkpoints and learned schemas are kept per environment and feed, so
environments never share state.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.operators.joins import BROADCAST_ROWS, has_hot_keys, hot_keys
from feedwright.plans import retail
from feedwright.sources.csv_feed import CsvOptions
from feedwright.sources.store import TableStore
from feedwright.streaming.ingest import CsvFeed, ingest_feed, read_bronze
from feedwright.streaming.silver import SilverJobs

# Landing folder and bronze table of each feed.
FEED_FOLDERS = {"customers": "customers", "products": "products", "orders": "orders", "payments": "payments"}
BRONZE_TABLES = {
    "customers": "customers_raw",
    "products": "products_raw",
    "orders": "orders_raw",
    "payments": "payments_raw",
}
DECLARED_COLUMNS = {
    "customers": retail.CUSTOMER_FEED_COLUMNS,
    "products": retail.PRODUCT_FEED_COLUMNS,
    "orders": retail.ORDER_FEED_COLUMNS,
    "payments": retail.PAYMENT_FEED_COLUMNS,
}

SILVER_TABLES = (
    "customers_clean",
    "customers_rejected",
    "products_clean",
    "products_rejected",
    "orders_clean",
    "orders_rejected",
    "payments_clean",
    "payment_rejected",
    "customer_scd1",
)
GOLD_TABLES = (
    "dim_customer",
    "dim_products",
    "dim_payments",
    "fact_orders",
    "total_revenue",
    "total_orders",
    "total_quantity_sold",
    "total_revenue_by_month",
    "total_revenue_by_product",
    "top_10_customers",
    "top_10_products",
    "payment_success_rate",
    "masked_customers",
)
ENVIRONMENTS = ("dev", "uat", "prod")


#: What each dataset is computed from, in an order in which all can be refreshed.
UPSTREAM = {
    "customers_raw": (),
    "products_raw": (),
    "orders_raw": (),
    "payments_raw": (),
    "customers_verdicts": ("customers_raw",),
    "customers_clean": ("customers_verdicts",),
    "products_verdicts": ("products_raw",),
    "products_clean": ("products_verdicts",),
    "orders_verdicts": ("orders_raw", "customers_clean", "products_clean"),
    "orders_clean": ("orders_verdicts",),
    "payments_verdicts": ("payments_raw", "orders_clean"),
    "payments_clean": ("payments_verdicts",),
    "customers_rejected": ("customers_verdicts",),
    "products_rejected": ("products_verdicts",),
    "orders_rejected": ("orders_verdicts",),
    "payment_rejected": ("payments_verdicts",),
    "customer_scd1": ("customers_clean",),
    "dim_customer": ("customer_scd1",),
    "dim_products": ("products_clean",),
    "dim_payments": ("payments_clean",),
    "fact_orders": ("orders_clean", "products_clean"),
    "revenue_lines": ("fact_orders", "dim_payments"),
    "total_revenue": ("revenue_lines",),
    "total_orders": ("fact_orders",),
    "total_quantity_sold": ("fact_orders",),
    "total_revenue_by_month": ("revenue_lines",),
    "total_revenue_by_product": ("revenue_lines", "dim_products"),
    "top_10_customers": ("revenue_lines",),
    "top_10_products": ("revenue_lines", "dim_products"),
    "payment_success_rate": ("dim_payments",),
    "masked_customers": ("dim_customer",),
}
#: Stored steps between datasets. They are refreshed with whatever is computed from them.
BETWEEN = ("customers_verdicts", "products_verdicts", "orders_verdicts", "payments_verdicts", "revenue_lines")


def with_upstream(*datasets: str) -> set[str]:
    """These datasets and all that they are computed from."""
    found = set(datasets)
    for name in reversed(UPSTREAM):
        if name in found:
            found.update(UPSTREAM[name])
    return found


def retail_feeds(landing_dir: str) -> dict[str, CsvFeed]:
    root = landing_dir.rstrip("/")
    return {
        name: CsvFeed(name, f"{root}/{folder}", BRONZE_TABLES[name], DECLARED_COLUMNS[name])
        for name, folder in FEED_FOLDERS.items()
    }


class RetailRefresh:
    """The whole retail pipeline over one landing folder and one table store."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        store: TableStore,
        access: DataFrame | None = None,
        viewer: str | None = None,
        orphans: str = "all",
        csv: CsvOptions = CsvOptions(),
    ) -> None:
        self.spark = spark
        self.store = store
        self.feeds = retail_feeds(landing_dir)
        self.access = access
        self.viewer = viewer
        self.csv = csv
        self.silver = SilverJobs(spark, store, self.feeds, orphans)

    # -- steps -------------------------------------------------------------------------------------
    def land(self) -> None:
        """Land new files of all four feeds."""
        self.update(datasets=BRONZE_TABLES.values())

    def _gold(self, name: str) -> DataFrame:
        """A gold table's rows, computed from the tables below it as stored now."""
        silver, stored = self.silver, lambda table: self.store.read_latest("gold", table)
        match name:
            case "dim_customer":
                return silver.scd1().select("customer_id", "customer_name", "email", "region", "signup_date")
            case "dim_products":
                return silver.clean("products").select("product_id", "product_name", "category", "price")
            case "dim_payments":
                return silver.clean("payments")
            case "fact_orders":
                orders, products = silver.clean("orders"), silver.clean("products")
                if self.store.row_count("silver", "products_clean") <= BROADCAST_ROWS:
                    return retail.build_fact_orders(orders, F.broadcast(products))
                crowded = has_hot_keys(orders, ["product_id"], self.store.row_count("silver", "orders_clean"))
                return retail.build_fact_orders(orders, products, hot_keys(orders, "product_id") if crowded else None)
            case "revenue_lines":
                return retail.build_revenue_lines(stored("fact_orders"), stored("dim_payments"))
            case "total_orders" | "total_quantity_sold":
                return getattr(retail, name)(stored("fact_orders"))
            case "total_revenue_by_product" | "top_10_products":
                return getattr(retail, name)(stored("revenue_lines"), stored("dim_products"))
            case "payment_success_rate":
                return retail.payment_success_rate(stored("dim_payments"))
            case "masked_customers":
                return retail.build_masked_customers(stored("dim_customer"), self.access, self.viewer)
            case _:
                return getattr(retail, name)(stored("revenue_lines"))

    def _refresh(self, name: str, update_id: int, version: int) -> None:
        feed = next((f for f in self.feeds if name.startswith(f[:-1])), None)
        if name in BRONZE_TABLES.values():
            ingest_feed(self.spark, self.store, self.feeds[feed], self.csv)
        elif name.endswith("_verdicts"):
            self.silver.judge(feed, update_id)
        elif name == "customer_scd1":
            self.silver.refresh_scd1()
        elif name.endswith("_clean"):
            self.silver.refresh_clean(feed)
        elif name.endswith("_rejected"):
            self.silver.refresh_rejected(feed)
        else:
            self.store.replace(self._gold(name), "gold", name, version)
            self.store.register("gold", name, self.store.read_latest("gold", name))

    def update(self, update_id: int = 0, datasets: Iterable[str] | None = None) -> None:
        """One triggered update of ``datasets`` (default: all), each from the others as stored.

        Each dataset starts as soon as those it is computed from are done, so independent ones run side by
        side. Datasets that aren't chosen stay as they are; as progress is kept for each table, a later
        update goes on where each of them stopped. The catalog names of gold tables show the new rows
        afterwards.
        """
        chosen = set(UPSTREAM if datasets is None else datasets)
        if unknown := chosen - set(UPSTREAM):
            raise ValueError(f"unknown datasets: {sorted(unknown)}")
        if self.access is None:
            chosen.discard("masked_customers")
        chosen |= {step for step in BETWEEN for name in chosen if step in UPSTREAM[name]}
        gold = [name for name in UPSTREAM if name in (*GOLD_TABLES, "revenue_lines")]
        version = max(self.store.next_version("gold", name) for name in gold)
        if chosen & set(gold):
            self.store.create_databases()

        def refresh(name: str, before: list[Future]) -> None:
            for step in before:
                step.result()
            self._refresh(name, update_id, version)

        running: dict[str, Future] = {}
        with ThreadPoolExecutor(max_workers=len(UPSTREAM)) as pool:
            for name in UPSTREAM:
                if name in chosen:
                    running[name] = pool.submit(refresh, name, [running[u] for u in UPSTREAM[name] if u in running])
        for step in running.values():
            step.result()

    # -- reading the stored datasets -------------------------------------------------------------
    def bronze(self, feed: str) -> DataFrame:
        return read_bronze(self.store, self.feeds[feed])

    def table(self, layer: str, name: str) -> DataFrame:
        if layer == "bronze":
            feed = next(f for f, t in BRONZE_TABLES.items() if t == name)
            return self.bronze(feed)
        if layer == "silver":
            if name == "customer_scd1":
                return self.silver.scd1()
            feed, kind = _silver_feed(name)
            return self.silver.clean(feed) if kind == "clean" else self.silver.rejected(feed)
        df = self.store.read_latest("gold", name)
        if df is None:
            raise LookupError(f"gold table {name} has not been built yet")
        return df

    def datasets(self) -> list[tuple[str, str]]:
        names = [("bronze", t) for t in BRONZE_TABLES.values()]
        names += [("silver", t) for t in SILVER_TABLES]
        names += [("gold", t) for t in GOLD_TABLES if t != "masked_customers" or self.access is not None]
        return names

    def counts(self) -> DataFrame:
        """(layer, table_name, rows) for every stored dataset."""
        rows = [
            # Only this table has rows that a later version replaces in part.
            (layer, name, self.silver.scd1().count() if name == "customer_scd1" else self.store.row_count(layer, name))
            for layer, name in self.datasets()
        ]
        return self.spark.createDataFrame(rows, "layer string, table_name string, rows long")

    def register_all(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> list[str]:
        """Register every stored dataset of ``layers`` in the catalog as ``<database>.<table>``."""
        self.store.create_databases()
        names = []
        for layer, name in self.datasets():
            if layer not in layers:
                continue
            paths = None
            if (layer, name) == ("silver", "customer_scd1"):
                paths = list(self.silver._scd_bucket_paths(name).values())
            names.append(self.store.register(layer, name, self.table(layer, name), paths))
        return names


def _silver_feed(table: str) -> tuple[str, str]:
    for feed in ("customers", "products", "orders", "payments"):
        if table.startswith(feed[:-1]):
            return feed, ("clean" if table.endswith("_clean") else "rejected")
    raise LookupError(table)
