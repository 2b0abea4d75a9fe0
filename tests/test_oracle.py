"""Every batch dataset equals its independent DuckDB statement, on small and on odd feeds."""

from __future__ import annotations

import pytest

from feedwright.plans import jobs, retail_sql
from oracle import compare

QUERIES = sorted(name[: -len("_SQL")].lower() for name in dir(retail_sql) if name.endswith("_SQL") and name.isupper())
QUERIES = [q for q in QUERIES if hasattr(jobs, q)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(spark, data_dir, folder, query):
    feed_dir = f"{data_dir}/{folder}"
    ok, message = compare(getattr(jobs, query)(spark, feed_dir), feed_dir, getattr(retail_sql, f"{query.upper()}_SQL"))
    assert ok, message
