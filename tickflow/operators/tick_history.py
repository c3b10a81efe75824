"""Ticks recovered from landed files that a scan by position misreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.parsing import csv_field_count, split_csv_record
from tickflow.operators.landed_files import duplicate_landed_files
from tickflow.operators.ticks import conform_ticks
from tickflow.schema import TICK_COLUMNS


def recovered_ticks(lines: DataFrame) -> DataFrame:
    """One row per data line of the landed files: source_file, line_no and the ten tick columns.

    ``lines`` holds the files' physical lines (source_file, line_no, line_text).  A first line with
    exactly the ten column names, in any order and case, is a header, and the file's fields bind by it;
    without one, the first line is data too and fields bind in schema order.  A byte-order mark and
    carriage returns at line ends are ignored, and dates may also be written yyyyMMdd.  Of files with
    identical lines only the first by name counts.  Fields that don't parse are NULL.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    first_text = F.regexp_replace(F.regexp_replace("first.line_text", r"\r\z", ""), "^\ufeff", "")
    names = F.transform(F.array(*[F.col(f"names.{c}") for c in TICK_COLUMNS]), F.lower)
    expected = F.array(*[F.lit(c.lower()) for c in sorted(TICK_COLUMNS, key=str.lower)])
    is_header = (csv_field_count("first_text") == len(TICK_COLUMNS)) & (F.array_sort(names) == expected)
    places = F.array(*[F.array_position(names, c.lower()).cast("int") for c in TICK_COLUMNS])
    files = (
        lines.groupBy("source_file")
        .agg(F.min(F.struct("line_no", "line_text")).alias("first"))
        .select("source_file", F.col("first.line_no").alias("first_line"), first_text.alias("first_text"))
        .withColumn("names", split_csv_record("first_text"))
        .select("source_file", "first_line", F.when(is_header, places).alias("places"))
    )
    copies = duplicate_landed_files(lines).where("source_file <> group_file").select("source_file")
    is_first = F.col("line_no") == F.col("first_line")
    data = (
        lines.join(files.join(copies, "source_file", "left_anti"), "source_file")
        .where(~is_first | F.col("places").isNull())
        .select(
            "source_file", "line_no", "places",
            F.inline(F.array(split_csv_record(F.when(is_first, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)))),
        )
    )
    in_file_order = F.array(*TICK_COLUMNS)
    bound = data.withColumn("fields", in_file_order).select("source_file", "line_no", *[
        F.when(F.col("places").isNull(), F.col(c)).otherwise(F.get("fields", F.get("places", F.lit(i)) - 1)).alias(c)
        for i, c in enumerate(TICK_COLUMNS)
    ])
    dashed = F.regexp_replace("Trade_Date", r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return conform_ticks(bound.withColumn("Trade_Date", dashed)).select("source_file", "line_no", *TICK_COLUMNS)
