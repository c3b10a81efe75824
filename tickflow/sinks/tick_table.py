"""The destination tick table: Parquet partitioned by month, rows sorted within each month.

Layout: ``<path>/trade_month=YYYYMM/load_batch=<load>/part-*.parquet``; rows with a NULL Trade_Date
live in the NULL partition.  Every load, whether an append, a stream's batch, a reload or a compaction,
writes folders of its own and then publishes them (see ``versions``): readers see a load, or a month
that replaces another, in one step.  Each load is cut into ranges of (Trade_Date, Comm, Contract_Type)
and sorted by them, so month filters prune folders and Parquet min/max statistics skip files for day
and commodity filters.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.calendar import trade_month
from tickflow.operators.ticks import with_trade_month
from tickflow.schema import PARTITION_COLUMN, SORT_KEY, TABLE_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from tickflow.sinks.versions import current_version, publish, written_folders

LOAD_BATCH_COLUMN = "load_batch"
TABLE_SCHEMA = T.StructType(TICK_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.IntegerType(), True)])


def arrange_for_table(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cut into ranges of the table's key, and sorted by it within each.

    ``df`` must already carry trade_month; extra columns pass through.  The time and price of a tick
    end the range key, so that a day or commodity with very many rows is split over several tasks.
    """
    key = [PARTITION_COLUMN, *SORT_KEY, "Log_Time", "Price"]
    ranges = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    load = [c for c in df.columns if c == LOAD_BATCH_COLUMN]
    return ranges.sortWithinPartitions(PARTITION_COLUMN, *load, *SORT_KEY)


def sorted_for_table(df: DataFrame, partitions: int | None = None, origin: str = "") -> DataFrame:
    """Rows with trade_month, arranged for the table (see :func:`arrange_for_table`)."""
    return arrange_for_table(with_trade_month(df.select(*TICK_COLUMNS, *_names(origin))), partitions)


def _names(origin: str) -> list[str]:
    return T.StructType.fromDDL(origin).names if origin else []


def write_tick_table(
    df: DataFrame, path: str, mode: str = "append", partitions: int | None = None, origin: str = ""
) -> None:
    """Append (by default) tick rows to the table at ``path``; nothing is deduplicated.

    With ``mode="overwrite"`` they take the place of all its rows.  ``origin`` declares further columns
    that the table keeps to tell where a row came from, such as ``"source_file string"``; every reader and
    writer of such a table has to name them.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode}")
    spark = df.sparkSession
    old = _folders(spark, path) if mode == "overwrite" and current_version(spark, path) else []
    publish(spark, path, _write_load(sorted_for_table(df, partitions, origin), path), old)


def _write_load(rows: DataFrame, path: str) -> list[str]:
    """Write arranged rows as a load that no reader sees yet; returns its folders."""
    load = f"load-{uuid.uuid4().hex}"
    rows.withColumn(LOAD_BATCH_COLUMN, F.lit(load)).write.mode("append").partitionBy(
        PARTITION_COLUMN, LOAD_BATCH_COLUMN
    ).parquet(path)
    return load_folders(rows.sparkSession, path, load)


def load_folders(spark: SparkSession, path: str, load: str) -> list[str]:
    """The month folders that a load has written."""
    return written_folders(spark, path, f"{PARTITION_COLUMN}=*/{LOAD_BATCH_COLUMN}={load}")


def append_stream_batch(rows: DataFrame, path: str, stream: str, batch: int) -> None:
    """Append a stream's batch of rows with trade_month; one that was published before is left out."""
    spark = rows.sparkSession
    if not has_stream_batch(spark, path, stream, batch):
        publish(spark, path, _write_load(arrange_for_table(rows), path), stream=(stream, batch))


def has_stream_batch(spark: SparkSession, path: str, stream: str, batch: int) -> bool:
    """Whether the table already holds this batch of the stream."""
    version = current_version(spark, path)
    return version is not None and version.streams.get(stream, -1) >= batch


def _month(folder: str) -> int | None:
    value = folder.split("/")[0].split("=")[1]
    return int(value) if value.isdigit() else None


def _folders(spark: SparkSession, path: str) -> list[str]:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no tick table was published at {path}")
    return list(version.folders)


def _read(spark: SparkSession, path: str, folders: list[str], origin: str = "") -> DataFrame:
    schema = T.StructType(TABLE_SCHEMA.fields + (T.StructType.fromDDL(origin).fields if origin else []))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{folder}" for folder in folders))


def read_tick_table(
    spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None, origin: str = ""
) -> DataFrame:
    """The table's rows, optionally only those with start <= Trade_Date <= end.

    A date window reads only the month folders it touches; the date filter itself is pushed to the
    Parquet scan.  The result stays the same while others change the table.
    """
    low, high = month_of(start) if start else 0, month_of(end) if end else 999912
    windowed = start is not None or end is not None
    folders = [f for f in _folders(spark, path) if not windowed or low <= (_month(f) or -1) <= high]
    df = _read(spark, path, folders, origin)
    if start is not None:
        df = df.where(F.col(PARTITION_COLUMN) >= low).where(F.col("Trade_Date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col(PARTITION_COLUMN) <= high).where(F.col("Trade_Date") <= F.lit(end))
    return df.select(*TABLE_COLUMNS, *_names(origin))


def replace_stream_batch(
    fresh: DataFrame, path: str, replaced: DataFrame, months: list[int], origin: str, stream: str, batch: int
) -> None:
    """Put a stream's batch of rows in the place of all rows whose origin is in ``replaced``.

    ``origin`` declares the table's origin columns, and ``replaced`` holds values of them.  Those rows must
    lie in ``months``, which are written anew without them; the change is published in one step.
    """
    spark = fresh.sparkSession
    folders = _folders(spark, path) if current_version(spark, path) else []
    old = [folder for folder in folders if _month(folder) in months]
    names = _names(origin)
    kept = _read(spark, path, old, origin).join(replaced.select(*names), names, "left_anti")
    rows = kept.select(*TICK_COLUMNS, *names).unionByName(fresh.select(*TICK_COLUMNS, *names))
    publish(spark, path, _write_load(sorted_for_table(rows, origin=origin), path), old, stream=(stream, batch))


def replace_trade_day(spark: SparkSession, path: str, fresh: DataFrame, day: dt.date, origin: str = "") -> None:
    """Replace the rows of trade day ``day`` with the ``fresh`` rows dated ``day``.

    Only the month of ``day`` is written anew, from its other days and the fresh rows, and takes the
    place of the old one in one step.  Without fresh rows the day is gone afterwards.
    """
    old = [folder for folder in _folders(spark, path) if _month(folder) == month_of(day)]
    names = _names(origin)
    current = _read(spark, path, old, origin).select(*TICK_COLUMNS, *names)
    kept = current.where(F.col("Trade_Date").isNull() | (F.col("Trade_Date") != F.lit(day)))
    new = fresh.select(*TICK_COLUMNS, *names).where(F.col("Trade_Date") == F.lit(day))
    publish(spark, path, _write_load(sorted_for_table(kept.unionByName(new), origin=origin), path), old)


def compact_months(
    spark: SparkSession, path: str, months: list[int], partitions: int | None = None, origin: str = ""
) -> None:
    """Rewrite the given months into fewer, larger sorted files; their rows are unchanged.

    All months are read, sorted and written once and then take the place of the old ones in one step.
    ``partitions`` bounds the number of files (default: let adaptive execution size them).
    """
    old = [folder for folder in _folders(spark, path) if _month(folder) in months]
    if old:
        publish(spark, path, _write_load(sorted_for_table(_read(spark, path, old, origin), partitions, origin), path), old)


def partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files per month of the table: trade_month, n_files, n_bytes."""
    folders = _folders(spark, path)
    if not folders:
        return spark.createDataFrame([], f"{PARTITION_COLUMN} int, n_files bigint, n_bytes bigint")
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", "true"
    ).load([f"{path}/{folder}" for folder in folders]).select("path", "length")
    month = F.regexp_extract("path", r"/trade_month=([^/]+)/", 1)
    return listing.groupBy(
        F.when(month == "__HIVE_DEFAULT_PARTITION__", None).otherwise(month).cast("int").alias(PARTITION_COLUMN)
    ).agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("n_bytes"))


def month_of(d: dt.date) -> int:
    return d.year * 100 + d.month


__all__ = [
    "LOAD_BATCH_COLUMN",
    "TABLE_SCHEMA",
    "month_of",
    "read_tick_table",
    "replace_trade_day",
    "arrange_for_table",
    "compact_months",
    "append_stream_batch",
    "has_stream_batch",
    "replace_stream_batch",
    "load_folders",
    "partition_files",
    "sorted_for_table",
    "trade_month",
    "write_tick_table",
]
