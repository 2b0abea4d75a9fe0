"""Physical plans: no Python on the row path, no Cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from feedwright.plans import jobs

BATCH_QUERIES = [
    "customers_clean", "orders_rejected", "payments_clean", "customer_scd1", "fact_orders", "total_revenue_by_month",
    "total_revenue_by_product", "top_10_customers", "top_10_products", "payment_success_rate", "masked_customers",
    "order_reject_reasons", "quality_split_summary", "multi_payment_orders", "schema_history",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, data_dir, query):
    plan = _plan(getattr(jobs, query)(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas"):
        assert banned not in plan, f"{query}: {banned} in plan"


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.total_quantity_sold(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_feed" in line]
    assert scans and all("file_name" not in s for s in scans)


def test_top_k_without_full_sort(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.top_10_customers(spark, f"{data_dir}/sf0.001"))


def test_access_check_is_a_subquery_not_a_join(spark, data_dir):
    plan = _plan(jobs.masked_customers(spark, f"{data_dir}/sf0.001", viewer="someone"))
    assert "Subquery" in plan and "viewer_access" in plan
