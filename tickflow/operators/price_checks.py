"""Ticks whose price doesn't fit the ticks traded around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.prices import timed_ticks
from tickflow.schema import DEFAULT_DATE_FORMAT

CONTRACT_DAY = ["Comm", "Mth_Code", "Year", "Trade_Date"]


def suspect_price_ticks(
    lines: DataFrame,
    neighbours: int = 10,
    tolerance: float = 0.05,
    block_rows: int = 100_000,
    date_format: str = DEFAULT_DATE_FORMAT,
) -> DataFrame:
    """Futures ticks priced more than ``tolerance`` away from the median of the ticks around them.

    A tick's neighbours are up to ``neighbours`` ticks before and as many after it on the same contract
    and day, in order of time, file and line; the tick itself isn't one.  A tick without neighbours gives
    no row.  ``lines`` and the ticks taken from them are those of the minute bars.

    A busy contract's day is cut into blocks of ``block_rows`` ticks, each with the neighbours of its first
    and last ticks, so it doesn't have to fit one task.  Ticks get their place in the day from the counts
    per minute and their order within the minute.
    """
    ticks = timed_ticks(lines, date_format).where("Contract_Type = 'F'").select(
        "source_file", "line_no", *CONTRACT_DAY, "Log_Time", "Price", "minute"
    )
    earlier_minutes = Window.partitionBy(*CONTRACT_DAY).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = ticks.groupBy(*CONTRACT_DAY, "minute").agg(F.count(F.lit(1)).alias("n")).select(
        *CONTRACT_DAY, "minute", F.coalesce(F.sum("n").over(earlier_minutes), F.lit(0)).alias("start")
    )
    within_minute = Window.partitionBy(*CONTRACT_DAY, "minute").orderBy("Log_Time", "source_file", "line_no")
    first_block = F.expr(f"greatest(place - {neighbours}, 0) div {block_rows}")
    last_block = F.expr(f"(place + {neighbours}) div {block_rows}")
    blocks = (
        ticks.join(starts, [*CONTRACT_DAY, "minute"])
        .withColumn("place", F.col("start") + F.row_number().over(within_minute) - 1)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
    )
    by_place = Window.partitionBy(*CONTRACT_DAY, "block").orderBy("place")
    price = F.col("Price").cast("double")
    around = F.array_sort(F.concat(
        F.collect_list(price).over(by_place.rowsBetween(-neighbours, -1)),
        F.collect_list(price).over(by_place.rowsBetween(1, neighbours)),
    ))
    middle = (F.get("around", F.expr("(size(around) - 1) div 2")) + F.get("around", F.expr("size(around) div 2"))) / 2
    return (
        blocks.withColumn("around", around)
        .where(f"block = place div {block_rows} and size(around) > 0")
        .withColumn("reference_price", middle)
        .where(F.abs(price - F.col("reference_price")) > tolerance * F.abs("reference_price"))
        .select("source_file", "line_no", *CONTRACT_DAY, "Log_Time", "Price", "reference_price")
    )
