"""Export of tick rows to CSV folders, one folder per month, readable back with the tick scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.parsing import CSV_WRITE_OPTIONS
from tickflow.schema import HEADER_LINE, PARTITION_COLUMN
from tickflow.sinks.tick_table import sorted_for_table


def export_ticks_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV under ``path/trade_month=YYYYMM/``, a header line in every file.

    Fields are standard CSV (quotes doubled, spaces kept, NULL as an empty field), each line ended
    by ``\\n``.  Rows are arranged as in the tick table (rebalanced on month and day, sorted), so a
    large month is written by several tasks into several files of its folder.
    """
    (
        sorted_for_table(df)
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .options(header="true", lineSep="\n", **CSV_WRITE_OPTIONS)
        .csv(path)
    )


def exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of an export with their month (header lines left out): trade_month, line."""
    text = spark.read.text(path)
    return text.where(F.col("value") != F.lit(HEADER_LINE)).select(
        F.col(PARTITION_COLUMN).cast("int").alias(PARTITION_COLUMN), F.col("value").alias("line")
    )
