"""CSV landing and update-by-update refresh on small hand-written files.

All rows below are made up for the tests; one file deliberately holds a malformed line.
"""

from __future__ import annotations

import bz2
import gzip
import os
from itertools import permutations
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedwright.operators.joins import broadcast_if_few
from feedwright.operators.scd import scd1_merge
from feedwright.plans.refresh import RetailRefresh
from feedwright.sources.csv_feed import read_by_header
from feedwright.sources.store import TableStore
from feedwright.streaming.ingest import CsvFeed, ingest_feed, landing_files, learned_schema, read_bronze


def _local(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "w", encoding="utf-8") as f:
        f.write(text)


def _rows(df, *cols):
    """Rows as tuples, sorted with NULLs last."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, v if v is not None else 0) for v in t])


def test_columns_bind_by_header_name_and_schema_widens(spark, scratch):
    feed = CsvFeed("things", f"{scratch}/landing/things", "things_raw", ("k",))
    store = TableStore(spark, f"{scratch}/tables")
    _write(feed.input_dir, "a.csv", 'k,v\n"1","one"\n"2",\n')
    ingest_feed(spark, store, feed)
    _write(feed.input_dir, "b.csv", 'v,k,w\n"three","3","x"\n')
    ingest_feed(spark, store, feed)
    bronze = read_bronze(store, feed)
    assert bronze.columns[:3] == ["k", "v", "w"]
    assert _rows(bronze, "k", "v", "w", "file_name") == [
        ("1", "one", None, "a.csv"), ("2", None, None, "a.csv"), ("3", "three", "x", "b.csv")
    ]
    assert learned_schema(store, feed).columns() == ["k", "v", "w"]
    assert all(r["file_path"].endswith("/" + r["file_name"]) for r in bronze.collect())


def test_rerun_adds_nothing_and_resume_reads_new_files_once(spark, scratch):
    feed = CsvFeed("things", f"{scratch}/landing/things", "things_raw", ("k",))
    store = TableStore(spark, f"{scratch}/tables")
    _write(feed.input_dir, "a.csv", "k\n1\n2\n")
    ingest_feed(spark, store, feed)
    ingest_feed(spark, store, feed)
    assert read_bronze(store, feed).count() == 2
    _write(feed.input_dir, "b.csv", "k\n3\n")
    _write(feed.input_dir, "empty.csv", "k\n")
    ingest_feed(spark, store, feed)
    assert _rows(read_bronze(store, feed), "k") == [("1",), ("2",), ("3",)]


def test_old_files_and_names_with_spaces_land(spark, scratch):
    feed = CsvFeed("things", f"{scratch}/landing/things", "things_raw", ("k",))
    store = TableStore(spark, f"{scratch}/tables")
    _write(feed.input_dir, "new.csv", "k\n1\n")
    ingest_feed(spark, store, feed)
    _write(feed.input_dir, "a b+c.CSV", "k\n2\n")
    old = os.path.getmtime(os.path.join(_local(feed.input_dir), "new.csv")) - 30 * 86_400
    os.utime(os.path.join(_local(feed.input_dir), "a b+c.CSV"), (old, old))
    ingest_feed(spark, store, feed)
    assert _rows(read_bronze(store, feed), "k", "file_name") == [("1", "new.csv"), ("2", "a b+c.CSV")]


def test_a_table_and_a_view_register_again(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables", environment="again")
    rows = spark.range(3)
    store.replace(rows, "gold", "numbers", 1)
    for _ in range(2):
        assert spark.table(store.register("gold", "numbers", rows)).count() == 3
        paths = [f"{store.path('gold', 'numbers')}/version=1"]
        assert spark.table(store.register("gold", "listed", rows, paths)).count() == 3


def test_quoting_spaces_and_rescued_lines(spark, scratch):
    feed = CsvFeed("names", f"{scratch}/landing/names", "names_raw", ("id", "name"))
    store = TableStore(spark, f"{scratch}/tables")
    _write(
        feed.input_dir,
        "n.csv",
        'id,name\n"1","  Padded, with comma "\n"2","Say ""hi"""\n"3",""\n"4",\n"5","x","extra"\n',
    )
    ingest_feed(spark, store, feed)
    bronze = read_bronze(store, feed)
    got = {r["id"]: (r["name"], r["_rescued_data"]) for r in bronze.collect()}
    assert got["1"] == ("  Padded, with comma ", None)
    assert got["2"] == ('Say "hi"', None)
    assert got["3"] == ("", None)
    assert got["4"] == (None, None)
    assert got["5"][1] == '"5","x","extra"'


CUSTOMER_HEADER = "customer_id,customer_name,email,region,signup_date\n"
PRODUCT_HEADER = "product_id,product_name,category,price\n"
ORDER_HEADER = "order_id,order_date,customer_id,product_id,quantity,status\n"
PAYMENT_HEADER = "payment_id,payment_date,amount,order_id,payment_status,payment_method\n"


def _refresh(spark, scratch):
    return RetailRefresh(spark, f"{scratch}/landing", TableStore(spark, f"{scratch}/tables"))


def test_past_verdicts_stand_across_updates(spark, scratch):
    land = f"{scratch}/landing"
    _write(f"{land}/customers", "c1.csv", CUSTOMER_HEADER + '"1","Ann","a@x.com","n","2024-03-01"\n"9","Bad","bad.org","n",\n')
    _write(f"{land}/products", "p1.csv", PRODUCT_HEADER + '"10","Pen","office","2.50"\n')
    _write(f"{land}/orders", "o1.csv", ORDER_HEADER + '"100","2024-01-01","1","10","1","x"\n"101","2024-01-01","2","10","1","x"\n')
    _write(f"{land}/payments", "y1.csv", PAYMENT_HEADER + '"1000","2024-01-02","5","100","Success","card"\n')
    _refresh(spark, scratch).update(update_id=1)

    _write(f"{land}/customers", "c2.csv", CUSTOMER_HEADER + '"1","Ann B","b@x.com","s","2024-01-01"\n"2","Bo","bo@x.com","n",\n"9","Bad","bad.org","n",\n')
    second = _refresh(spark, scratch)
    second.update(update_id=2)

    clean = second.silver.clean("customers")
    assert _rows(clean, "customer_id", "customer_name") == [(1, "ann"), (2, "bo")]
    rejected = second.silver.rejected("customers")
    assert _rows(rejected, "customer_id", "customer_name") == [(1, "ann b"), (9, "bad")]
    assert _rows(second.silver.scd1(), "customer_id", "customer_name") == [(1, "ann"), (2, "bo")]
    # Order 101's customer arrived later: it stays out until a full refresh.
    assert _rows(second.silver.clean("orders"), "order_id") == [(100,)]
    assert _rows(second.silver.clean("payments"), "payment_id") == [(1000,)]
    third = _refresh(spark, scratch)
    third.update(update_id=3)
    assert third.silver.clean("customers").count() == 2
    assert third.table("gold", "total_revenue").first()[0] == 5.0


def test_batches_of_any_size_get_the_same_verdicts(spark, scratch):
    land = f"{scratch}/landing"
    _write(f"{land}/customers", "c1.csv", CUSTOMER_HEADER + '"1","Ann","a@x.com","n","2024-03-01"\n')
    _write(f"{land}/products", "p1.csv", PRODUCT_HEADER + '"10","Pen","office","2.50"\n')
    orders = '"100","2024-01-01","1","10","1","x"\n"07","2024-01-01","1","10","1","x"\n"07","2024-01-01","1","10","1","x"\n'
    _write(f"{land}/orders", "o1.csv", ORDER_HEADER + orders + '"7","2024-01-01","1","10","1","x"\n"101","2024-01-01","2","10","1","x"\n')
    refresh = _refresh(spark, scratch)
    refresh.update(datasets=["customers_raw", "products_raw", "orders_raw", "customers_clean", "products_clean"])
    silver, bronze = refresh.silver, refresh.bronze("orders")
    judged = {rows: silver._verdicts(silver.specs()["orders"], bronze, bronze, 1, rows) for rows in (5, 5_000_000)}
    expected = [(7, "rejected"), (7, "rejected"), (7, "rejected"), (100, "clean"), (101, "neither")]
    for verdicts in judged.values():
        assert _rows(verdicts, "order_id", "outcome") == expected
        # No customer or product has many orders, so none is joined apart from the others.
        assert "_hot" not in verdicts._jdf.queryExecution().analyzed().toString()


def test_rows_stay_in_place_while_their_keys_are_looked_up_in_small_tables(spark, scratch):
    land = f"{scratch}/landing"
    _write(f"{land}/customers", "c1.csv", CUSTOMER_HEADER + '"1","Ann","a@x.com","n","2024-03-01"\n')
    _write(f"{land}/products", "p1.csv", PRODUCT_HEADER + '"10","Pen","office","2.50"\n')
    _write(f"{land}/orders", "o1.csv", ORDER_HEADER + '"100","2024-01-01","1","10","1","x"\n"101","2024-01-01","2","10","1","x"\n')
    refresh = _refresh(spark, scratch)
    refresh.update(datasets=["customers_raw", "products_raw", "orders_raw", "customers_clean", "products_clean"])
    silver, bronze = refresh.silver, refresh.bronze("orders")
    few = broadcast_if_few(spark.createDataFrame([(101,)], "order_id int"), 1)
    verdicts = silver._verdicts(silver.specs()["orders"], bronze, bronze, 1, 5_000_000, few)
    plan = verdicts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == plan.count("rightHint=(strategy=broadcast)") == 3
    assert [tuple(r) for r in verdicts.orderBy("order_id").select("order_id", "reasons").collect()] == [
        (100, []), (101, ["repeated_id", "unknown_customer"])
    ]


def test_a_new_column_reaches_silver_and_rejects_stay_distinct(spark, scratch):
    """The second update's customers have a column that nothing announced."""
    store = TableStore(spark, f"{scratch}/tables")
    landing = f"{scratch}/landing"
    header = "customer_id,customer_name,email,region,signup_date"
    _write(f"{landing}/customers", "c1.csv", f"{header}\n1,Ann,a@x.com,eu,2023-01-01\n,Bo,b@x.com,eu,2023-01-01\n")

    def update():
        silver = RetailRefresh(spark, landing, store).silver
        ingest_feed(spark, store, silver.feeds["customers"])
        silver.refresh("customers")
        silver.refresh_rejected("customers")
        return silver

    update()
    _write(
        f"{landing}/customers", "c2.csv",
        f"{header},phone\n2,Cy,c@x.com,eu,2023-01-01, 12 \n,Bo,b@x.com,eu,2023-01-01,\n,Bo,b@x.com,eu,2023-01-01,34\n",
    )
    silver = update()
    assert _rows(silver.clean("customers"), "customer_id", "phone") == [(1, None), (2, " 12 ")]
    assert _rows(silver.rejected("customers"), "customer_name", "phone") == [("bo", "34"), ("bo", None)]


def test_rejects_are_remembered_by_their_table_alone(spark, scratch):
    """No streaming state, whose many small stores cost more than the comparison of few rows."""
    store, landing = TableStore(spark, f"{scratch}/tables"), f"{scratch}/landing"
    rejected = []
    for number, rows in enumerate((",Bo,b@x.com,n,\n,Bo,b@x.com,n,\n", ",Bo,b@x.com,n,\n,Cy,c@x.com,n,\n", ",Cy,c@x.com,n,\n")):
        _write(f"{landing}/customers", f"c{number}.csv", CUSTOMER_HEADER + rows)
        refresh = RetailRefresh(spark, landing, store)
        refresh.update(datasets=["customers_raw", "customers_rejected"])
        refresh.silver.refresh_rejected("customers")
        rejected.append(_rows(refresh.silver.rejected("customers"), "customer_name"))
    assert rejected == [[("bo",)], [("bo",), ("cy",)], [("bo",), ("cy",)]]
    assert not store.files.exists(store.state_path("checkpoints", "silver", "customers_rejected"))


def test_scd1_late_older_change_never_wins(spark):
    schema = "customer_id int, name string, signup_date date"
    march = spark.createDataFrame([(1, "march", None)], schema).withColumn("signup_date", F.lit("2024-03-01").cast("date"))
    january = spark.createDataFrame([(1, "january", None)], schema).withColumn("signup_date", F.lit("2024-01-01").cast("date"))
    undated = spark.createDataFrame([(1, "undated", None)], schema)
    state = scd1_merge(march, january, "customer_id", "signup_date")
    state = scd1_merge(state, undated, "customer_id", "signup_date")
    assert [r["name"] for r in state.collect()] == ["march"]


UPDATE_SCRIPT = """
import sys
from feedwright.session import build_session
from feedwright.plans.refresh import RetailRefresh
from feedwright.sources.store import TableStore
spark = build_session("local[2]", conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"})
root, update_id = sys.argv[1], int(sys.argv[2])
RetailRefresh(spark, root + "/landing", TableStore(spark, root + "/tables")).update(update_id=update_id)
spark.stop()
"""


def test_updates_resume_in_a_new_process(spark, scratch):
    import subprocess
    import sys

    land = f"{scratch}/landing"

    def run_update(u: int) -> None:
        subprocess.run([sys.executable, "-c", UPDATE_SCRIPT, scratch, str(u)], check=True, env=os.environ, timeout=900)

    _write(f"{land}/customers", "c1.csv", CUSTOMER_HEADER + '"1","Ann","a@x.com","n","2024-03-01"\n"8","Bad","bad.org","n",\n')
    _write(f"{land}/products", "p1.csv", PRODUCT_HEADER + '"10","Pen","office","2.50"\n')
    _write(f"{land}/orders", "o1.csv", ORDER_HEADER + '"100","2024-01-01","1","10","2","x"\n')
    _write(f"{land}/payments", "y1.csv", PAYMENT_HEADER + '"1000","2024-01-02","5","100","Success","card"\n')
    run_update(1)
    _write(f"{land}/customers", "c2.csv", "email,customer_id,customer_name,region,signup_date,loyalty_tier\n" + '"b@x.com","1","Ann B","s","2024-01-01","gold"\n"bad.org","8","Bad","n",,\n')
    _write(f"{land}/payments", "y2.csv", PAYMENT_HEADER + '"1001","2024-01-03","7","100","FAILED","cash"\n')
    run_update(2)
    run_update(3)

    refresh = _refresh(spark, scratch)
    bronze = refresh.bronze("customers")
    assert bronze.count() == 4 and "loyalty_tier" in bronze.columns
    assert _rows(bronze, "customer_id", "loyalty_tier") == [("1", "gold"), ("1", None), ("8", None), ("8", None)]
    assert _rows(refresh.silver.clean("customers"), "customer_id", "customer_name") == [(1, "ann")]
    assert refresh.silver.rejected("customers").count() == 2
    assert _rows(refresh.silver.clean("payments"), "payment_id") == [(1000,), (1001,)]
    assert refresh.table("gold", "total_revenue").first()[0] == 24.0


def _landed(spark, scratch, name="things"):
    feed = CsvFeed(name, f"{scratch}/landing/{name}", f"{name}_raw", ("k", "v"))
    store = TableStore(spark, f"{scratch}/tables")
    ingest_feed(spark, store, feed)
    return read_bronze(store, feed)


def test_files_of_any_name_and_compression_land_once(spark, scratch):
    folder = f"{scratch}/landing/things"
    names = ["copy #1 of a.csv", "what?.csv", "a[1]{2}*.csv", "100%25 + more.csv", "UPPER.CSV", "Mixed.Csv", "back\\slash.csv"]
    for number, name in enumerate(names):
        _write(folder, name, f"k,v\n{number},x\n")
    for name, opened in (("packed.csv.gz", gzip.open), ("packed.csv.bz2", bz2.open)):
        with opened(os.path.join(_local(folder), name), "wt") as file:
            file.write(f"v,k\nx,{len(names)}\n")
        names.append(name)
    _write(folder, "notes.txt", "no feed")
    for _ in range(2):
        assert _rows(_landed(spark, scratch), "k", "v", "file_name") == [(str(i), "x", name) for i, name in enumerate(names)]


def test_headers_bind_whatever_their_case_and_lose_no_value(spark, scratch):
    folder = f"{scratch}/landing/things"
    _write(folder, "a.csv", "k,v\n1,one\n")
    _landed(spark, scratch)
    _write(folder, "b.csv", "V,K,New\ntwo,2,n\n")
    _write(folder, "c.csv", "K,v,V,,file_name,new\n3,three,again,unnamed,own,m\n4,four,,,,\n5,five\n")
    bronze = _landed(spark, scratch)
    assert bronze.columns == ["k", "v", "New", "file_name", "file_path", "file_timestamp", "_rescued_data"]
    assert _rows(bronze, "k", "v", "New", "file_name") == [
        ("1", "one", None, "a.csv"), ("2", "two", "n", "b.csv"), ("3", "three", "m", "c.csv"), ("4", "four", None, "c.csv"), ("5", "five", None, "c.csv")
    ]
    rescued = {r.k: r["_rescued_data"] for r in bronze.collect()}
    assert rescued == {"1": None, "2": None, "3": '{"V [3]":"again"," [4]":"unnamed","file_name [5]":"own"}', "4": None, "5": "5,five"}


def test_any_number_of_headers_is_read_in_one_scan(spark, scratch):
    landing = _local(f"{scratch}/orders-of-columns")
    files = []
    for i, header in enumerate(permutations(("a", "b", "c", "x"))):
        _write(landing, f"f {i}.csv", f"{','.join(header)}\n{','.join(f'{c}{i}' for c in header)}\n")
        files.append((f"file:{landing}/f {i}.csv", list(header)))
    rows = read_by_header(spark, files, ["c", "a", "b", "d"])
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    found = {r["file_name"]: tuple(r[c] for c in ("a", "b", "c", "d")) for r in rows.collect()}
    assert found == {f"f {i}.csv": (f"a{i}", f"b{i}", f"c{i}", None) for i in range(len(files))}
    assert all(f'"x{r["a"][1:]}"' in r["_rescued_data"] for r in rows.collect())


def test_damaged_files_are_listed_and_land_once_repaired(spark, scratch):
    """Half of a compressed file, and text under a compression's ending, both cut or named so for the test."""
    folder = f"{scratch}/landing/things"
    whole = gzip.compress("".join(["k,v\n", *(f"{i},{i * i}\n" for i in range(5000))]).encode())
    _write(folder, "sound.csv", "k,v\n-1,x\n")
    _write(folder, "text.csv.gz", "k,v\n-2,x\n")
    with open(os.path.join(_local(folder), "cut.csv.gz"), "wb") as file:
        file.write(whole[: len(whole) // 2])
    feed, store = CsvFeed("things", folder, "things_raw"), TableStore(spark, f"{scratch}/tables")
    assert _landed(spark, scratch).count() == 1
    errors = {r.path.rsplit("/", 1)[1]: r.error for r in landing_files(store, feed).collect()}
    assert errors["sound.csv"] is None and errors["cut.csv.gz"] and "ending .gz" in errors["text.csv.gz"]
    assert _landed(spark, scratch).count() == 1
    with open(os.path.join(_local(folder), "cut.csv.gz"), "wb") as file:
        file.write(whole)
    for _ in range(2):
        assert _landed(spark, scratch).count() == 5001
    assert [r.path.rsplit("/", 1)[1] for r in landing_files(store, feed).where("error IS NOT NULL").collect()] == ["text.csv.gz"]


def test_a_stopped_write_leaves_no_rows_behind(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")
    spark.range(3).coalesce(1).write.parquet(f"{store.path('bronze', 'numbers')}/batch_id=0")
    os.remove(f"{_local(store.path('bronze', 'numbers'))}/batch_id=0/_SUCCESS")  # as if stopped while committing
    for _ in range(2):
        store.append(spark.range(3), "bronze", "numbers", 0)
        assert spark.read.parquet(store.path("bronze", "numbers")).count() == 3


def test_only_chosen_datasets_are_refreshed_and_none_misses_rows(spark, scratch):
    land = f"{scratch}/landing"
    _write(f"{land}/customers", "c1.csv", CUSTOMER_HEADER + '"1","Ann","a@x.com","n","2024-03-01"\n')
    _write(f"{land}/products", "p1.csv", PRODUCT_HEADER + '"10","Pen","office","2.50"\n')
    _write(f"{land}/orders", "o1.csv", ORDER_HEADER + '"100","2024-01-01","1","10","1","x"\n')
    _write(f"{land}/payments", "y1.csv", PAYMENT_HEADER + '"1000","2024-01-02","5","100","Success","card"\n')

    def counts(**chosen):
        refresh = _refresh(spark, scratch)
        refresh.update(**chosen)
        return {r.table_name: r.rows for r in refresh.counts().collect()}

    first = counts()
    assert first["fact_orders"] == first["payments_clean"] == 1
    _write(f"{land}/customers", "c2.csv", CUSTOMER_HEADER + '"2","Bo","b@x.com","n","2024-03-01"\n"3","Cy","cy","n",\n')
    _write(f"{land}/orders", "o2.csv", ORDER_HEADER + '"101","2024-01-01","1","10","1","x"\n"102","2024-01-01","2","10","1","x"\n')
    second = counts(datasets=["orders_raw", "orders_clean", "fact_orders"])
    assert second == first | {"orders_raw": 3, "orders_clean": 2, "fact_orders": 2}
    third = counts()
    # Order 102 was judged before its customer was known.
    assert third == second | {"customers_raw": 3, "customers_clean": 2, "customers_rejected": 1, "customer_scd1": 2, "dim_customer": 2}
    with pytest.raises(ValueError, match="orders_klean"):
        _refresh(spark, scratch).update(datasets=["orders_klean"])
