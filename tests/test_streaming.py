import os

from tickflow.schema import HEADER_LINE
from tickflow.sinks.tick_table import read_tick_table
from tickflow.streaming import jobs


def _file(root, day, name, rows):
    folder = os.path.join(root, "landing", "tickdata", day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([HEADER_LINE] + rows) + "\n")


def test_incremental_load_loads_each_file_once(spark, tmp):
    root = f"{tmp}/src"
    # Made-up tick rows: valid ones, a repeated one, and one without a trade date.
    _file(root, "20250313", "a.csv", ["KX,F,H,2025,0,2025-03-13,1,1.5,,2", "KX,F,H,2025,0,2025-03-13,1,1.5,,2"])
    _file(root, "20250314", "b.csv", ["NK,C,M,2025,100,2025-03-14,2,3.5,Y,1", "NK,C,M,2025,100,bad,3,3.5,Y,1"])
    glob = f"{root}/landing/tickdata/*/*.csv"
    out = f"{tmp}/out"

    def run():
        q = jobs.incremental_tick_load(spark, glob, f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint")
        q.awaitTermination()

    run()
    assert read_tick_table(spark, f"{out}/table").count() == 3
    run()  # nothing new: nothing loaded again
    assert read_tick_table(spark, f"{out}/table").count() == 3
    _file(root, "20250317", "c.csv", ["KX,P,H,2025,50,2025-03-17,4,2.0,A,5"])
    run()
    table = read_tick_table(spark, f"{out}/table")
    assert table.count() == 4
    assert {r.trade_month for r in table.collect()} == {202503}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
    # The general table reader reads the incrementally loaded table too, pruning by month.
    import datetime as dt

    assert read_tick_table(spark, f"{out}/table", dt.date(2025, 3, 14), dt.date(2025, 3, 14)).count() == 1


def test_missed_ledger_stream_survives_restart(spark, tmp):
    schema = "attempt_id bigint, run_date date, trade_date date, url string, stage string, ok boolean, error string"
    src = f"{tmp}/attempts"
    spark.createDataFrame(
        [(1, None, None, "u1", "fetch", False, "404"), (2, None, None, "u2", "land", True, None)], schema
    ).write.parquet(f"{src}/part=1")
    out = f"{tmp}/ledger"

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.stream_missed_ledger(stream, f"{out}/rows", f"{out}/checkpoint").awaitTermination()

    run()
    # The same failure logged again, later and out of order, plus a new one.
    spark.createDataFrame(
        [(1, None, None, "u1", "fetch", False, "404"), (3, None, None, "u3", "extract", False, "bad zip")], schema
    ).write.parquet(f"{src}/part=2")
    run()
    ids = sorted(r.attempt_id for r in spark.read.parquet(f"{out}/rows").collect())
    assert ids == [1, 3]


def test_daily_volume_counts_late_corrections_once(spark, tmp):
    schema = (
        "Comm string, Contract_Type string, Mth_Code string, Year int, Strike float, Trade_Date date, "
        "Log_Time int, Price float, Msg_Code string, Volume int"
    )
    import datetime as dt

    src, out = f"{tmp}/ticks", f"{tmp}/volume"
    d1, d2 = dt.date(2025, 3, 14), dt.date(2025, 3, 17)
    spark.createDataFrame(
        [("KX", "F", "H", 2025, 0.0, d1, 1, 1.0, None, 5), ("KX", "C", "H", 2025, 1.0, d1, 2, 1.0, None, None)], schema
    ).write.parquet(f"{src}/part=1")

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        jobs.stream_daily_volume(stream, f"{out}/result", f"{out}/checkpoint").awaitTermination()

    run()
    # A later day, then a late correction for the first day, arriving after a restart.
    spark.createDataFrame(
        [("KX", "F", "H", 2025, 0.0, d2, 3, 1.0, None, 7), ("KX", "F", "H", 2025, 0.0, d1, 4, 1.0, None, 1),
         ("NK", "F", "H", 2025, 0.0, d1, 5, 1.0, None, None)], schema
    ).write.parquet(f"{src}/part=2")
    run()
    got = {(r.Trade_Date, r.Comm): (r.n_ticks, r.total_volume, r.n_contract_types)
           for r in jobs.daily_volume_result(spark, f"{out}/result").collect()}
    assert got == {(d1, "KX"): (3, 6, 2), (d2, "KX"): (1, 7, 1), (d1, "NK"): (1, None, 1)}
