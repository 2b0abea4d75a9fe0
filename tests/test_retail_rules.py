"""Hand-derived outcomes of the retail cleansing and quality rules on small, odd feeds.

All names, e-mails and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwright.plans import retail
from feedwright.plans.retail import RawFeeds, RetailModel

C_COLS = "customer_id string, customer_name string, email string, region string, signup_date string, loyalty_tier string, file_name string"
P_COLS = "product_id string, product_name string, category string, price string, file_name string"
O_COLS = "order_id string, order_date string, customer_id string, product_id string, quantity string, status string, channel string, file_name string"
Y_COLS = "payment_id string, payment_date string, amount string, order_id string, payment_status string, payment_method string, file_name string"


def _feeds(spark, customers=(), products=(), orders=(), payments=()):
    def rows(data, n):
        return [tuple(list(r) + [None] * (n - 1 - len(r)) + ["f.csv"]) for r in data]

    return RawFeeds(
        spark.createDataFrame(rows(customers, 7), C_COLS),
        spark.createDataFrame(rows(products, 5), P_COLS),
        spark.createDataFrame(rows(orders, 8), O_COLS),
        spark.createDataFrame(rows(payments, 7), Y_COLS),
    )


def _ids(df, key):
    return sorted(r[key] for r in df.collect())


def test_customer_cleansing_and_flags(spark):
    feeds = _feeds(
        spark,
        customers=[
            ("1", "Ann", " Ann@X.COM ", None, "2024-01-05"),
            ("2", "Bo", "bo@x.com", "unknown", "2024-1-5"),
            ("3", "   ", "c@x.net", "north", "2024-01-05"),
            ("4", "Di", "@.com", " west ", None),
            ("5", "Ed", "a@b.org", "east", None),
            ("6", "Fa", None, "east", None),
        ],
    )
    m = RetailModel(feeds)
    clean = {r["customer_id"]: r for r in m.customers_clean.collect()}
    assert sorted(clean) == [1, 2, 3, 4]
    assert (clean[1]["email"], clean[1]["region"]) == ("ann@x.com", "unknown")
    assert clean[2]["region"] == "UNKNOWN" and clean[2]["signup_date"] is None
    assert clean[3]["customer_name"] == ""
    assert clean[4]["region"] == "WEST"
    rejected = {r["customer_id"]: r["email_valid"] for r in m.customers_rejected.collect()}
    assert rejected == {5: "invalid", 6: "invalid"}


def test_repeated_customer_ids(spark):
    feeds = _feeds(
        spark,
        customers=[
            ("10", "Same", "s@x.com", "n", "2024-01-01"),
            ("10", "Same", "s@x.com", "n", "2024-01-01"),
            ("11", "Good", "g@x.com", "n", None),
            ("11", "Bad", "bad.org", "n", None),
            ("7", "Seven", "seven@x.com", "n", "2024-01-01"),
            ("07", "Seven", "seven@x.com", "n", "2024-03-01"),
            ("abc", "X", "x@x.com", "n", None),
            ("abc", "Y", "y@x.com", "n", None),
        ],
    )
    m = RetailModel(feeds)
    assert _ids(m.customers_clean, "customer_id") == [7, 7]
    rejected = m.customers_rejected.collect()
    assert sorted((r["customer_id"] or -1) for r in rejected) == [-1, -1, 10, 11, 11]
    scd = m.customer_scd1.collect()
    assert len(scd) == 1 and scd[0]["signup_date"] == dt.date(2024, 3, 1)


def test_products_price_rules(spark):
    feeds = _feeds(
        spark,
        products=[("1", "A", "x", None), ("2", "B", "x", "0"), ("3", "C", "x", "-1"), ("4", "D", "x", "NaN"), ("5", "E", None, "$12.50"), ("6", " F ", "Toys ", "12.50")],
    )
    m = RetailModel(feeds)
    clean = {r["product_id"]: r for r in m.products_clean.collect()}
    assert sorted(clean) == [4, 6]
    assert clean[4]["price"] == 0.0 and clean[6]["product_name"] == "f" and clean[6]["category"] == "toys"
    rejected = {r["product_id"]: (r["price"], r["category"]) for r in m.products_rejected.collect()}
    assert rejected == {1: (0.0, "x"), 2: (0.0, "x"), 3: (-1.0, "x"), 5: (0.0, "unknown")}


def _star(spark):
    return _feeds(
        spark,
        customers=[("1", "Ann", "a@x.com", "n", "2024-01-01"), ("2", "Bo", "b@x.com", "n", "2024-01-01")],
        products=[("10", "Pen", "office", "10")],
        orders=[
            ("100", "2024-1-5", "1", "10", "3", " in-TRANSIT now "),
            ("101", "2024-02-01 10:00:00", "2", "10", None, None),
            ("102", "2024-02-02", "1", "10", "-2", "delivered"),
            ("103", "2024-02-03", "99", "10", "1", "x"),
            ("104", "2024-02-03", "1", "77", "1", "x"),
            ("105", "2024-02-03", "99", "77", "1", "x"),
            ("106", "bad", "1", "10", "1", "x"),
        ],
        payments=[
            ("1000", "2024-01-06 10:00:00", "30", "100", "Success"),
            ("1001", "2024-01-06 11:00:00", "30", "100", "FAILED"),
            ("1002", "2024-01-06", "5", "103", "Success"),
            ("1003", "2024-01-06", "5", None, "Success"),
        ],
    )


def test_orders_and_orphans(spark):
    m = RetailModel(_star(spark))
    clean = {r["order_id"]: r for r in m.orders_clean.collect()}
    assert sorted(clean) == [100, 101, 102]
    assert clean[100]["order_date"] == dt.date(2024, 1, 5) and clean[100]["status"] == "In-transit Now"
    assert (clean[101]["quantity"], clean[101]["status"]) == (0.0, "unknown")
    assert clean[102]["quantity"] == -2.0
    assert _ids(m.orders_rejected, "order_id") == [105, 106]
    assert {r["order_id"]: r["missing_parent"] for r in m.vanished_orders.collect()} == {103: "customer", 104: "product"}
    assert _ids(RetailModel(_star(spark), orphans="any").orders_rejected, "order_id") == [103, 104, 105, 106]
    assert _ids(m.find_orphans_all_parents, "order_id") == [105]
    assert sorted(r["payment_id"] for r in m.find_orphans.collect()) == [1002, 1003]
    assert sorted(r["payment_id"] for r in m.payment_rejected.collect()) == [1002, 1003]


def test_revenue_counts_every_payment(spark):
    m = RetailModel(_star(spark))
    fact = {r["order_id"]: r for r in m.fact_orders.collect()}
    assert fact[100]["total_amount"] == 30.0
    assert retail.total_revenue(m.revenue_lines).first()[0] == 180.0
    rate = retail.payment_success_rate(m.dim_payments).first()
    assert tuple(rate) == (2, 0, 0.0)
    fixed = retail.payment_success_rate(m.dim_payments, ignore_case=True).first()
    assert tuple(fixed) == (2, 1, 0.5)
    months = {r["month"]: r["total_revenue"] for r in retail.total_revenue_by_month(m.revenue_lines).collect()}
    assert months == {"2024-01": 180.0}
    assert retail.total_quantity_sold(m.fact_orders).first()[0] == 1.0
    gap = {r["order_id"]: tuple(r)[1:] for r in retail.order_payment_gap(m.fact_orders, m.dim_payments).collect()}
    assert gap[100] == (30.0, 2, 60.0, -30.0) and gap[101] == (0.0, 0, 0.0, 0.0)


def test_empty_feeds(spark):
    m = RetailModel(_feeds(spark))
    assert tuple(retail.total_orders(m.fact_orders).first()) == (0,)
    assert tuple(retail.total_revenue(m.revenue_lines).first()) == (None,)
    assert tuple(retail.payment_success_rate(m.dim_payments).first()) == (0, None, None)
    assert retail.total_revenue_by_month(m.revenue_lines).count() == 0


def test_top_10_ties_keep_lowest_ids(spark):
    customers = [(str(i), f"c{i}", f"c{i}@x.com", "n", "2024-01-01") for i in range(1, 12)]
    orders = [(str(100 + i), "2024-01-01", str(i), "10", "1", "x") for i in range(1, 12)]
    payments = [(str(1000 + i), "2024-01-02", "5", str(100 + i), "Success") for i in range(1, 12)]
    m = RetailModel(_feeds(spark, customers, [("10", "Pen", "office", "10")], orders, payments))
    assert _ids(retail.top_10_customers(m.revenue_lines), "customer_id") == list(range(1, 11))


@pytest.mark.parametrize("viewer,expected", [("a@x.com", "a@x.com"), ("nobody", "a***@x.com"), (" A@X.com", "a***@x.com")])
def test_masked_customers(spark, viewer, expected):
    m = RetailModel(_feeds(spark, customers=[("1", "Ann", "a@x.com", "n", "2024-01-01")]))
    # Access list with a NULL identity and a repeated row, made up for the test.
    access = spark.createDataFrame([("a@x.com", "auditor"), ("a@x.com", "auditor"), (None, "placeholder")], "email string, role string")
    row = m.masked_customers(access, viewer).first()
    assert row["email"] == expected and row["customer_name"] == "ann"


def test_access_check_never_null(spark):
    from feedwright.operators.privacy import access_check

    access = spark.createDataFrame([(None,), ("x@y.com",)], "email string")
    assert tuple(access_check(access, "x@y.com").first()) == ("x@y.com", True)
    assert tuple(access_check(access, "other").first()) == ("other", False)
    empty = spark.createDataFrame([], "email string")
    assert tuple(access_check(empty, "x@y.com").first()) == ("x@y.com", False)


def test_hot_key_split_gives_the_same_orders(spark):
    from feedwright.operators.joins import hot_keys, salted_join

    feeds = _star(spark)
    plain = RetailModel(feeds)
    split = retail.classify_orders(
        plain.orders_prepared, retail.repeated_ids(feeds.orders, "order_id"), plain.customers_clean, plain.products_clean,
        hot_key_rows=2,
    )
    unsplit = retail.classify_orders(
        plain.orders_prepared, retail.repeated_ids(feeds.orders, "order_id"), plain.customers_clean, plain.products_clean,
        hot_key_rows=None,
    )
    assert sorted(map(repr, split.collect())) == sorted(map(repr, unsplit.collect()))
    fact_split = retail.build_fact_orders(plain.orders_clean, plain.products_clean, hot_keys(plain.orders_clean, "product_id", 1))
    fact_plain = retail.build_fact_orders(plain.orders_clean, plain.products_clean, None)
    assert sorted(map(repr, fact_split.collect())) == sorted(map(repr, fact_plain.collect()))
    assert [r["_hot"] for r in hot_keys(plain.orders_prepared, "customer_id", 4).collect()] == [1]
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k2 int, w string")
    out = salted_join(left, right, "k", "k2", "left", hot_keys(left, "k", 2), 4)
    inner = salted_join(left, right, "k", "k2", "inner", hot_keys(left, "k", 2), 4)
    assert sorted(map(repr, inner.select("k", "v", "w").collect())) == sorted(
        map(repr, left.join(right, left["k"] == right["k2"], "inner").select("k", "v", "w").collect())
    )
    assert sorted(map(repr, out.select("k", "v", "w").collect())) == sorted(
        map(repr, left.join(right, left["k"] == right["k2"], "left").select("k", "v", "w").collect())
    )
