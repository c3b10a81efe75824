"""Lines, names and files at the edges of what the feed delivers."""

import os

from pyspark.sql import functions as F

from tickflow.functions.calendar import weekday_for_publication_id
from tickflow.functions.parsing import csv_field_count, encode_csv_line
from tickflow.sinks.tick_table import read_tick_table
from tickflow.streaming.jobs import incremental_tick_load

HEADER = "Comm,Contract_Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume\n"
ROW = "KX,F,H,2025,0,2025-03-14,84501,101.15,,5\n"


def test_long_quoted_field_and_huge_id(spark):
    row = spark.range(1).select(
        csv_field_count(F.lit('a,"' + "x,\"\"" * 5_000 + '",b')).alias("n"),
        weekday_for_publication_id(F.lit(2_000_000_000)).alias("day"),
        encode_csv_line(F.lit("").alias("a"), F.lit("b").alias("b")).alias("line"),
    ).first()
    assert (row.n, row.day, row.line) == (3, None, ",b")


def test_old_files_load_and_streams_keep_their_rows(spark, tmp):
    for name in ("new", "old"):
        os.makedirs(os.path.join(tmp, "in"), exist_ok=True)
        with open(os.path.join(tmp, "in", f"{name}.csv"), "w") as f:
            f.write(HEADER + ROW)
    os.utime(os.path.join(tmp, "in", "old.csv"), (1_600_000_000, 1_600_000_000))
    for stream in ("one", "two"):
        incremental_tick_load(
            spark, f"{tmp}/in", f"{tmp}/table", f"{tmp}/bad", f"{tmp}/checkpoint-{stream}", max_files_per_trigger=1
        ).awaitTermination()
    assert read_tick_table(spark, f"{tmp}/table").count() == 4
