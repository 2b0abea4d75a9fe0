"""Incremental silver tables: each update judges only its new bronze rows; past verdicts stand.

Each feed is a stream over its bronze table (checkpointed, ``availableNow``). A micro-batch:

1. prepares its new rows;
2. finds repeated ids against the *whole* bronze table as stored at this update; for a small batch,
   only among rows whose parsed id occurs in it (a semi join before the count);
3. checks parents against the clean tables as stored at this update (orders against clean
   customers and products, payments against clean orders);
4. writes one *verdict* partition (every new row with its reasons and outcome) and appends the
   clean rows from that stored partition.

The rejected table follows the stored verdicts partition by partition. Each distinct rejected row is
appended once: new rejects are compared with all rows that the table holds, across updates and restarts.

Writes are write-once partitions keyed by the micro-batch id, so a replayed micro-batch changes
nothing. Because verdicts are stored first and both outputs are read back from them, the joins
run once per micro-batch and the outputs never recompute that lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedwright.functions import whole_number
from feedwright.operators.cleanse import drop_columns
from feedwright.operators.joins import BROADCAST_ROWS, HOT_KEY_ROWS, broadcast_if_few, has_hot_keys
from feedwright.operators.quality import duplicate_key_texts, repeated_key_values
from feedwright.operators.scd import scd1_merge
from feedwright.plans import retail
from feedwright.sources.store import BATCH_COLUMN, TableStore
from feedwright.streaming.ingest import KEEP_ALL_FILES, CsvFeed, read_bronze

UPDATE_COLUMN = "update_id"
ROW_HASH = "_row_hash"
#: From so many rows on, a batch has too many ids to broadcast: narrowing the history down to them would shuffle all of it.
LARGE_BATCH_ROWS = 500_000


def repeated_ids_at(bronze_now: DataFrame, batch_raw: DataFrame, key: str) -> DataFrame:
    """Parsed ids of the batch whose raw text occurs more than once in the stored bronze table.

    Only bronze rows whose parsed id occurs in the batch can matter, so bronze is semi-joined
    with the batch's distinct parsed ids before the count.
    """
    ids = batch_raw.select(whole_number(F.col(key)).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    candidates = bronze_now.withColumn("_v", whole_number(F.col(key))).join(ids, "_v", "left_semi")
    return repeated_key_values(duplicate_key_texts(candidates, key), whole_number, key)


@dataclass(frozen=True)
class SilverSpec:
    """How one feed's silver tables are maintained."""

    feed: CsvFeed
    clean_table: str
    rejected_table: str
    verdict_table: str
    key: str
    prepare: Callable[[DataFrame], DataFrame]
    classify: Callable[[DataFrame, DataFrame, int], DataFrame]
    expand: bool = False


def _schema_with(schema: StructType, *extra: StructField) -> StructType:
    return StructType(list(schema.fields) + list(extra))


class SilverJobs:
    """Maintains the silver tables of the retail feeds in one table store."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        feeds: dict[str, CsvFeed],
        orphans: str = "all",
        scd_buckets: int = 64,
    ) -> None:
        self.spark = spark
        self.store = store
        self.feeds = feeds
        self.orphans = orphans
        self.scd_buckets = scd_buckets

    # -- stored tables -----------------------------------------------------------------------------
    def prepared_schema(self, spec: SilverSpec) -> StructType:
        bronze = read_bronze(self.store, spec.feed)
        return spec.prepare(bronze).schema

    def verdict_schema(self, spec: SilverSpec) -> StructType:
        prepared = self.prepared_schema(spec)
        sample = self._classified_empty(spec)
        extra = [f for f in sample.schema.fields if f.name not in prepared.fieldNames()]
        return _schema_with(prepared, *extra)

    def _classified_empty(self, spec: SilverSpec) -> DataFrame:
        empty = self.spark.createDataFrame([], read_bronze(self.store, spec.feed).schema)
        return self._verdicts(spec, empty, empty, update_id=0)

    def clean(self, name: str) -> DataFrame:
        spec = self.specs()[name]
        return self.store.read_appended("silver", spec.clean_table, self.prepared_schema(spec))

    def rejected(self, name: str) -> DataFrame:
        spec = self.specs()[name]
        return self.store.read_appended("silver", spec.rejected_table, self.prepared_schema(spec))

    def verdicts(self, name: str) -> DataFrame:
        spec = self.specs()[name]
        return self.store.read_appended("silver", spec.verdict_table, self.verdict_schema(spec))

    # -- per-feed rules --------------------------------------------------------------------------
    def specs(self) -> dict[str, SilverSpec]:
        f = self.feeds
        return {
            "customers": SilverSpec(
                f["customers"], "customers_clean", "customers_rejected", "customers_verdicts", "customer_id",
                retail.customers_prepare, lambda p, r, _rows: retail.classify_customers(p, r),
            ),
            "products": SilverSpec(
                f["products"], "products_clean", "products_rejected", "products_verdicts", "product_id",
                retail.products_prepare, lambda p, r, _rows: retail.classify_products(p, r),
            ),
            "orders": SilverSpec(
                f["orders"], "orders_clean", "orders_rejected", "orders_verdicts", "order_id",
                retail.orders_prepare,
                lambda p, r, rows: retail.classify_orders(
                    p, r, self._parents("customers", p, rows), self._parents("products", p, rows), self.orphans,
                    HOT_KEY_ROWS if has_hot_keys(p, self._shuffled_keys("customers", "products"), rows) else None,
                ),
            ),
            "payments": SilverSpec(
                f["payments"], "payments_clean", "payment_rejected", "payments_verdicts", "payment_id",
                retail.payments_prepare,
                lambda p, r, rows: retail.classify_payments(p, r, self._parents("orders", p, rows)),
                expand=True,
            ),
        }

    def _shuffled_keys(self, *names: str) -> list[str]:
        """Keys of those parents that have too many clean rows to broadcast."""
        specs = self.specs()
        return [specs[name].key for name in names if self.store.row_count("silver", specs[name].clean_table) > BROADCAST_ROWS]

    def _parents(self, name: str, batch: DataFrame, rows: int) -> DataFrame:
        """Clean rows of ``name`` in which a ``batch`` of so many ``rows`` finds its parents.

        Few are broadcast. Of many, only those that the batch refers to are shuffled, or all if the batch is large.
        """
        if not self._shuffled_keys(name):
            return F.broadcast(self.clean(name))
        key = self.specs()[name].key
        if rows >= LARGE_BATCH_ROWS:
            return self.clean(name)
        return self.clean(name).join(batch.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")

    def _repeated(self, spec: SilverSpec, raw: DataFrame, bronze_now: DataFrame, rows: int) -> DataFrame:
        """Repeated ids that matter to a batch ``raw`` of so many ``rows``."""
        return retail.repeated_ids(bronze_now, spec.key) if rows >= LARGE_BATCH_ROWS else repeated_ids_at(bronze_now, raw, spec.key)

    def _verdicts(
        self, spec: SilverSpec, raw: DataFrame, bronze_now: DataFrame, update_id: int, rows: int = 0, repeated: DataFrame | None = None
    ) -> DataFrame:
        if repeated is None:
            repeated = self._repeated(spec, raw, bronze_now, rows)
        classified = spec.classify(spec.prepare(raw), repeated, rows)
        renamed = classified.withColumnRenamed(retail.REASONS, "reasons").withColumnRenamed(retail.OUTCOME, "outcome")
        renamed = renamed.withColumnsRenamed({c: c[1:] for c in renamed.columns if c in ("_order_rows", "_missing_parent")})
        return renamed.withColumn(UPDATE_COLUMN, F.lit(update_id).cast(IntegerType()))

    # -- the micro-batch -------------------------------------------------------------------------
    def refresh(self, name: str, update_id: int = 0) -> None:
        """Judge every bronze row of ``name`` not judged yet and append its clean rows, then stop."""
        self.judge(name, update_id)
        self.refresh_clean(name)

    def refresh_clean(self, name: str) -> None:
        """Append the clean rows of all verdicts that have none in the clean table yet."""
        spec, store = self.specs()[name], self.store
        columns = self.prepared_schema(spec).fieldNames()
        for batch_id in sorted(set(store.batches("silver", spec.verdict_table)) - set(store.batches("silver", spec.clean_table))):
            judged = self.spark.read.parquet(f"{store.path('silver', spec.verdict_table)}/{BATCH_COLUMN}={batch_id}")
            clean = judged.where(F.col("outcome") == "clean")
            if spec.expand:
                clean = clean.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("order_rows"))))
            store.append(clean.select(*(c for c in columns if c in judged.columns)), "silver", spec.clean_table, batch_id)

    def judge(self, name: str, update_id: int = 0) -> None:
        """Store a verdict on every bronze row of ``name`` not judged yet, then stop.

        The clean and rejected tables follow from the stored verdicts, each at its own pace.
        """
        spec = self.specs()[name]
        store = self.store
        bronze_path = store.path("bronze", spec.feed.table)
        store.files.mkdirs(bronze_path)
        source_schema = _schema_with(read_bronze(store, spec.feed).schema, StructField(BATCH_COLUMN, IntegerType()))

        def judge(batch: DataFrame, epoch_id: int) -> None:
            # Every stored row has one verdict or is new. The number only decides how tables are joined.
            rows = store.row_count("bronze", spec.feed.table) - store.row_count("silver", spec.verdict_table)
            bronze_now = read_bronze(store, spec.feed)
            # Found first, as their number decides how the batch is joined with them.
            repeated = self._repeated(spec, batch, bronze_now, rows).persist()
            try:
                few = broadcast_if_few(repeated, repeated.count())
                verdicts = self._verdicts(spec, batch, bronze_now, update_id, rows, few)
                store.append(verdicts, "silver", spec.verdict_table, epoch_id)
            finally:
                repeated.unpersist()

        stream = self.spark.readStream.option("maxFileAge", KEEP_ALL_FILES).schema(source_schema).parquet(bronze_path)
        # Dropped here, these columns are never read; a micro-batch always holds all that its stream has.
        stream = drop_columns(stream).drop(BATCH_COLUMN)
        query = (
            stream.writeStream.foreachBatch(judge)
            .option("checkpointLocation", store.state_path("checkpoints", "silver", spec.clean_table))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def refresh_rejected(self, name: str) -> None:
        """Append each distinct rejected row once, across all updates and restarts.

        Takes the verdict partitions that have none in the rejected table yet. A row is known by a hash of its
        non-NULL fields and their names, so a row stays known when the feed gains a column.
        """
        spec, store = self.specs()[name], self.store
        columns = self.prepared_schema(spec).fieldNames()
        row_hash = F.sha2(F.to_json(F.struct(*columns)), 256).alias(ROW_HASH)
        for batch_id in sorted(set(store.batches("silver", spec.verdict_table)) - set(store.batches("silver", spec.rejected_table))):
            judged = store.read_batch("silver", spec.verdict_table, self.verdict_schema(spec), batch_id)
            rejects = judged.where(F.col("outcome") == "rejected").select(*columns, row_hash).dropDuplicates([ROW_HASH])
            if store.batches("silver", spec.rejected_table):
                rejects = rejects.join(self.rejected(name).select(row_hash), ROW_HASH, "left_anti")
            store.append(rejects.drop(ROW_HASH), "silver", spec.rejected_table, batch_id)

    def refresh_scd1(self, table: str = "customer_scd1") -> None:
        """Apply newly kept clean customers to the keyed latest-state table, then stop.

        The table is split into ``scd_buckets`` hash buckets of ``customer_id``. A micro-batch
        rewrites only the buckets its rows fall in: it merges them with those buckets' newest
        stored rows and writes them as version ``micro-batch id + 1``. Readers take each bucket
        from its newest committed version. The merge is idempotent, so a replay is harmless.
        """
        spec = self.specs()["customers"]
        store = self.store
        clean_path = store.path("silver", spec.clean_table)
        store.files.mkdirs(clean_path)
        schema = self.prepared_schema(spec)
        source_schema = _schema_with(schema, StructField(BATCH_COLUMN, IntegerType()))
        buckets = self.scd_buckets

        def upsert(batch: DataFrame, epoch_id: int) -> None:
            version = epoch_id + 1
            changes = batch.drop(BATCH_COLUMN).withColumn(SCD_BUCKET, _bucket_of(F.col("customer_id"), buckets))
            touched = sorted(r[0] for r in changes.select(SCD_BUCKET).distinct().collect())
            current = self._read_scd_buckets(table, schema, touched, before=version)
            merged = scd1_merge(current, changes.drop(SCD_BUCKET), "customer_id", "signup_date")
            out = merged.select(*schema.fieldNames()).withColumn(SCD_BUCKET, _bucket_of(F.col("customer_id"), buckets))
            store.write_once(out, f"{store.path('silver', table)}/version={version}", SCD_BUCKET)

        stream = self.spark.readStream.option("maxFileAge", KEEP_ALL_FILES).schema(source_schema).parquet(clean_path)
        query = (
            stream.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", store.state_path("checkpoints", "silver", table))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _scd_bucket_paths(self, table: str, before: int | None = None) -> dict[int, str]:
        """Newest committed folder of each bucket (versions older than ``before`` only, when given)."""
        root = self.store.path("silver", table)
        latest: dict[int, str] = {}
        for version in self.store.versions("silver", table):
            if before is not None and version >= before:
                continue
            for d in self.store.files.list_dirs(f"{root}/version={version}"):
                if d.startswith(f"{SCD_BUCKET}="):
                    latest[int(d.split("=", 1)[1])] = f"{root}/version={version}/{d}"
        return latest

    def _read_scd_buckets(self, table: str, schema: StructType, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        paths = self._scd_bucket_paths(table, before)
        chosen = [p for b, p in sorted(paths.items()) if buckets is None or b in buckets]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*chosen)

    def scd1(self, table: str = "customer_scd1") -> DataFrame:
        schema = self.prepared_schema(self.specs()["customers"])
        return self._read_scd_buckets(table, schema)


SCD_BUCKET = "bucket"


def _bucket_of(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
