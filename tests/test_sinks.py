import datetime as dt
import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickflow.operators.ticks import rebalance
from tickflow.schema import HEADER_LINE
from tickflow.sinks import database, tick_table
from tickflow.streaming import jobs

TICK_SCHEMA = (
    "Comm string, Contract_Type string, Mth_Code string, Year int, Strike float, Trade_Date date, "
    "Log_Time int, Price float, Msg_Code string, Volume int"
)


def _ticks(spark):
    rows = []
    for i in range(40):
        day = dt.date(2025, 2, 25) + dt.timedelta(days=i % 12)
        rows.append(("KX" if i % 3 else "A,B", "FCP"[i % 3], "H", 2025, 0.0, day, 84500 + i, 101.15, None if i % 4 else 'a"b', i))
    rows.append(rows[0])  # a repeated tick
    rows.append(("NK", "F", "H", 2025, 0.0, None, 1, 1.0, "Y", 1))  # no trade date
    return spark.createDataFrame(rows, TICK_SCHEMA)


def test_write_and_read_tick_table(spark, tmp):
    df = _ticks(spark)
    path = f"{tmp}/table"
    tick_table.write_tick_table(df, path)
    back = tick_table.read_tick_table(spark, path)
    assert back.count() == df.count()
    months = {r.trade_month for r in back.select("trade_month").distinct().collect()}
    assert months == {202502, 202503, None}
    assert any(d.startswith("trade_month=") for d in os.listdir(path))
    window = tick_table.read_tick_table(spark, path, dt.date(2025, 3, 1), dt.date(2025, 3, 3))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "trade_month" in plan
    assert window.count() == df.where("Trade_Date BETWEEN '2025-03-01' AND '2025-03-03'").count()
    tick_table.write_tick_table(df, path)
    assert tick_table.read_tick_table(spark, path).count() == 2 * df.count()


def test_files_ordered_within_month(spark, tmp):
    path = f"{tmp}/table"
    day = F.date_add(F.lit("2025-03-01"), F.pmod(F.hash("id"), F.lit(30)))
    # Made-up ticks of one month; every second one falls on the same day.
    ticks = spark.range(20_000).select(
        F.format_string("C%02d", F.pmod(F.hash("id", F.lit(1)), F.lit(20))).alias("Comm"), F.lit("F").alias("Contract_Type"),
        F.lit("H").alias("Mth_Code"), F.lit(2025).alias("Year"), F.lit(0.0).cast("float").alias("Strike"),
        F.when(F.col("id") % 2 == 0, F.lit("2025-03-14").cast("date")).otherwise(day).alias("Trade_Date"),
        F.col("id").cast("int").alias("Log_Time"), F.lit(1.0).cast("float").alias("Price"),
        F.lit("Y").alias("Msg_Code"), F.lit(1).alias("Volume"),
    )
    tick_table.write_tick_table(ticks, path, partitions=4)
    files = []
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                rows = pq.read_table(os.path.join(folder, name), partitioning=None).to_pylist()
                files.append([(r["Trade_Date"], r["Comm"], r["Contract_Type"]) for r in rows])
    assert len(files) == 4 and sum(map(len, files)) == 20_000
    in_order = [key for keys in sorted(files) for key in keys]
    assert in_order == sorted(in_order)


def test_all_writers_share_one_table(spark, tmp):
    path, day = f"{tmp}/table", dt.date(2025, 4, 1)
    # Made-up ticks of one day, the only one of its month.
    only = spark.createDataFrame([("ZZ", "F", "H", 2025, 0.0, day, 1, 1.0, None, 7)], TICK_SCHEMA)
    os.makedirs(f"{tmp}/landing")
    with open(f"{tmp}/landing/a.csv", "w") as f:
        f.write(HEADER_LINE + "\nKX,F,H,2025,0,2025-03-13,1,1.5,A,2\n")
    jobs.incremental_tick_load(
        spark, f"{tmp}/landing/*.csv", path, f"{tmp}/quarantine", f"{tmp}/checkpoint"
    ).awaitTermination()
    tick_table.write_tick_table(_ticks(spark), path)
    tick_table.write_tick_table(only, path)
    n = _ticks(spark).count() + 2
    assert tick_table.read_tick_table(spark, path).count() == n
    tick_table.compact_months(spark, path, [202503, 202504], partitions=1)
    assert tick_table.read_tick_table(spark, path).count() == n
    tick_table.replace_trade_day(spark, path, only.limit(0), day)
    assert tick_table.read_tick_table(spark, path).count() == n - 1
    assert tick_table.read_tick_table(spark, path, day, day).count() == 0


def test_replace_trade_day(spark, tmp):
    path = f"{tmp}/table"
    df = _ticks(spark)
    tick_table.write_tick_table(df, path)
    day = dt.date(2025, 3, 1)
    fresh = spark.createDataFrame([("ZZ", "F", "H", 2025, 0.0, day, 1, 1.0, None, 7)], TICK_SCHEMA)
    for attempt in range(2):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", ("static", "dynamic")[attempt])
        try:
            tick_table.replace_trade_day(spark, path, fresh, day)
            tick_table.compact_months(spark, path, [202503])
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        back = tick_table.read_tick_table(spark, path)
        assert back.where(F.col("Trade_Date") == day).select("Comm").collect() == [("ZZ",)]
        assert back.where(F.col("Trade_Date") != day).count() == df.where(F.col("Trade_Date") != day).count()
        assert back.where(F.col("Trade_Date").isNull()).count() == 1


# The recorder below is defined here, so ship it to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recorder:
    """Keeps each body it receives as a file (a stand-in for a database endpoint)."""

    def __init__(self, root, reject=False):
        self.root, self.reject = root, reject

    def send(self, body, partition_id, batch_no):
        if self.reject:
            raise RuntimeError("insert rejected with status 500")
        os.makedirs(self.root, exist_ok=True)
        with open(os.path.join(self.root, f"{partition_id}-{batch_no}.csv"), "wb") as f:
            f.write(body)


def test_batched_insert_batches(spark, tmp):
    df = spark.range(5).select(F.col("id").cast("string").alias("line")).coalesce(1)
    statuses = database.batched_insert(df, Recorder(f"{tmp}/five"), batch_size=2).collect()
    assert sorted(r.n_rows for r in statuses) == [1, 2, 2]
    df4 = spark.range(4).select(F.col("id").cast("string").alias("line")).coalesce(1)
    assert sorted(r.n_rows for r in database.batched_insert(df4, Recorder(f"{tmp}/four"), 2).collect()) == [2, 2]
    empty = spark.range(0).select(F.col("id").cast("string").alias("line")).repartition(3)
    assert database.batched_insert(empty, Recorder(f"{tmp}/none"), 2).collect() == []
    plan = database.insert_batch_plan(df, 2).collect()
    assert sorted(r.n_rows for r in plan) == [1, 2, 2]


def test_rejected_batch_fails_the_job(spark, tmp):
    df = spark.range(3).select(F.col("id").cast("string").alias("line"))
    with pytest.raises(Exception):
        database.batched_insert(df, Recorder(tmp, reject=True), 2).collect()


def test_table_name_is_validated():
    with pytest.raises(ValueError):
        database.HttpInsertEndpoint("http://db.example.invalid:8123", "ticks; DROP TABLE x")
    assert database.HttpInsertEndpoint("http://db.example.invalid:8123", "db.tick_data").table == "db.tick_data"


def test_rebalance_keeps_the_bag(spark):
    df = _ticks(spark)
    out = rebalance(df, 7)
    assert out.rdd.getNumPartitions() == 7
    assert sorted(str(tuple(r)) for r in out.collect()) == sorted(str(tuple(r)) for r in df.collect())


def test_hot_day_is_split_over_several_files(spark, tmp):
    # One day holds a third of the rows; adaptive execution must spread it over several tasks.
    n = 60_000
    df = spark.range(n).select(
        F.lit("KX").alias("Comm"), F.lit("F").alias("Contract_Type"), F.lit("H").alias("Mth_Code"),
        F.lit(2025).alias("Year"), F.lit(0.0).cast("float").alias("Strike"),
        F.when(F.col("id") % 3 == 0, F.lit(dt.date(2025, 3, 14)))
        .otherwise(F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 150).cast("int"))).alias("Trade_Date"),
        F.col("id").cast("int").alias("Log_Time"), F.lit(1.0).cast("float").alias("Price"),
        F.lit(None).cast("string").alias("Msg_Code"), F.lit(1).alias("Volume"),
    )
    # Partition sizes in proportion to this small table; otherwise all of it fits one task.
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    old = {name: spark.conf.get(name) for name in sizes}
    for name in sizes:
        spark.conf.set(name, "64k")
    try:
        tick_table.write_tick_table(df, f"{tmp}/table")
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    hot = tick_table.read_tick_table(spark, f"{tmp}/table", dt.date(2025, 3, 14), dt.date(2025, 3, 14))
    files = hot.select(F.input_file_name().alias("f")).distinct().count()
    assert hot.count() == n // 3 and files > 1


def test_compact_months_keeps_rows_and_reduces_files(spark, tmp):
    path = f"{tmp}/table"
    df = _ticks(spark)
    for day in range(12):  # many small appends, as incremental loads leave behind
        tick_table.write_tick_table(df.where(F.dayofmonth("Trade_Date") % 12 == day), path, partitions=2)
    before = {r.trade_month: r.n_files for r in tick_table.partition_files(spark, path).collect()}
    rows = sorted(str(tuple(r)) for r in tick_table.read_tick_table(spark, path).collect())
    tick_table.compact_months(spark, path, [202502, 202503], partitions=1)
    after = {r.trade_month: r.n_files for r in tick_table.partition_files(spark, path).collect()}
    assert sorted(str(tuple(r)) for r in tick_table.read_tick_table(spark, path).collect()) == rows
    assert after[202503] == 1 and before[202503] > 1 and after.get(None) == before.get(None)


def test_http_insert_endpoint_builds_the_request(monkeypatch):
    import urllib.request

    sent = []

    class Answer:
        def __init__(self, status):
            self.status = status

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        sent.append((req.full_url, req.data, req.get_method(), timeout))
        return Answer(200 if len(sent) == 1 else 500)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = database.HttpInsertEndpoint("http://db.example.invalid:8123/", "ticks", timeout=5)
    endpoint.send(b"a,b\nc,d", 0, 0)
    url, body, method, timeout = sent[0]
    assert url == "http://db.example.invalid:8123/?query=INSERT%20INTO%20ticks%20FORMAT%20CSV"
    assert (body, method, timeout) == (b"a,b\nc,d", "POST", 5)
    with pytest.raises(RuntimeError):
        endpoint.send(b"x", 0, 1)
