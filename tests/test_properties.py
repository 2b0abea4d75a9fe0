"""Properties of the quality split and SCD1 over generated feeds (hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.operators.scd import latest_per_key
from feedwright.plans import retail
from feedwright.plans.retail import RawFeeds, RetailModel

ids = st.sampled_from(["1", "2", "3", "01", "x", None])
texts = st.sampled_from(["a", " A ", "b", None, "   "])
emails = st.sampled_from(["a@x.com", "a@x.org", None, " B@Y.NET "])
dates = st.sampled_from(["2024-01-01", "2024-02-01", "bad", None])
prices = st.sampled_from(["1", "0", "NaN", None, "2.5"])
customer_rows = st.lists(st.tuples(ids, texts, emails, texts, dates), max_size=12)
product_rows = st.lists(st.tuples(ids, texts, texts, prices), max_size=8)
order_rows = st.lists(st.tuples(ids, dates, ids, ids, prices, texts), max_size=12)

C = "customer_id string, customer_name string, email string, region string, signup_date string"
P = "product_id string, product_name string, category string, price string"
O = "order_id string, order_date string, customer_id string, product_id string, quantity string, status string"
Y = "payment_id string, payment_date string, amount string, order_id string, payment_status string, payment_method string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(customer_rows, product_rows, order_rows)
def test_split_is_disjoint_and_complete(spark, customers, products, orders):
    feeds = RawFeeds(
        spark.createDataFrame(customers, C),
        spark.createDataFrame(products, P),
        spark.createDataFrame(orders, O),
        spark.createDataFrame([], Y),
    )
    m = RetailModel(feeds, orphans="any")
    for clean, rejected, prepared in (
        (m.customers_clean, m.customers_rejected, m.customers_prepared),
        (m.products_clean, m.products_rejected, m.products_prepared),
        (m.orders_clean, m.orders_rejected, m.orders_prepared),
    ):
        assert clean.distinct().intersect(rejected).count() == 0
        assert _rows(clean.unionByName(rejected).distinct()) == _rows(prepared.distinct())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from(["a", "b", None]), dates), min_size=1, max_size=10), st.randoms())
def test_scd1_ignores_arrival_order_and_is_idempotent(spark, rows, rnd):
    schema = "k int, v string, d string"
    df = spark.createDataFrame(rows, schema).withColumn("d", F.col("d").try_cast("date"))
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    other = spark.createDataFrame(shuffled, schema).withColumn("d", F.col("d").try_cast("date"))
    once = latest_per_key(df, "k", "d")
    assert _rows(once) == _rows(latest_per_key(other, "k", "d"))
    assert _rows(latest_per_key(once.unionByName(df), "k", "d")) == _rows(once)


def test_month_and_category_revenue_sum_to_total(spark, data_dir):
    from feedwright.plans import jobs

    m = jobs.model(spark, f"{data_dir}/sf0.001")
    total = retail.total_revenue(m.revenue_lines).first()[0]
    by_month = retail.total_revenue_by_month(m.revenue_lines).agg(F.sum("total_revenue")).first()[0]
    status = retail.revenue_by_payment_status(m.revenue_lines).agg(F.sum("total_revenue")).first()[0]
    assert abs(total - by_month) < 1e-6 * abs(total) and abs(total - status) < 1e-6 * abs(total)
