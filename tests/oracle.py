"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("customer_feed", "product_feed", "order_feed", "payment_feed", "feed_files", "viewer_access")


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (everything but finite floats) and float part of a normalized row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality; floats equal within a relative 1e-9 (sums of doubles depend on order)."""
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in enumerate((left, right)):
        for r in rows:
            exact, floats = _split(tuple(_norm(v, 12) for v in r))
            groups.setdefault(exact, [[], []])[side].append(floats)
    bad = []
    for exact, (a, b) in groups.items():
        a.sort()
        b.sort()
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((exact, a[:3], b[:3]))
    if not bad:
        return True, f"{len(left)} rows equal"
    return False, f"left {len(left)} rows, right {len(right)} rows; first differences: {bad[:5]}"


def compare(df, feed_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides have the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(feed_dir, sql)
    if s_cols != d_cols:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    return same_rows(s_rows, d_rows)
