"""Price series derived from ticks: minute bars, continuous futures, and options' underlying prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.parsing import scan_read_options
from tickflow.operators.landed_files import duplicate_landed_files
from tickflow.schema import DEFAULT_DATE_FORMAT, REQUIRED_COLUMNS, TICK_COLUMNS, TICK_DDL

CONTRACT = ["Comm", "Year", "Mth_Code"]
BAR_KEY = ["Trade_Date", "Comm", "Contract_Type", "Mth_Code", "Year", "Strike", "minute"]


def _finite(value: str) -> Column:
    """True for a number that is neither NaN nor infinite (NaN orders above infinity)."""
    return F.abs(F.col(value)) < float("inf")


def timed_ticks(lines: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Valid ticks with a real time of day, with their source_file, line_no and minute.

    ``lines`` holds the files' physical lines (source_file, line_no, line_text), which give ticks
    of the same second their order.  Of files with identical lines only the first by name counts.
    """
    copies = duplicate_landed_files(lines).where("source_file <> group_file")
    options = {k: v for k, v in scan_read_options(date_format).items() if k != "header"}
    tick = F.from_csv(F.regexp_replace("line_text", "\r$", ""), TICK_DDL, options)
    return (
        lines.where("line_no > 1")
        .join(copies.select("source_file"), "source_file", "left_anti")
        # Generated rows bind the parsed line once, however many columns the filters look at.
        .select("source_file", "line_no", F.inline(F.array(tick)))
        .dropna(subset=REQUIRED_COLUMNS)
        .where(_finite("Price") & _finite("Strike"))
        .where("Log_Time between 0 and 235959 and Log_Time % 100 < 60 and Log_Time div 100 % 100 < 60")
        .withColumn("minute", F.expr("cast(Log_Time div 100 as int)"))
    )


def minute_price_bars(lines: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Open, high, low, close, volume and ticks per contract and minute (see :func:`timed_ticks`)."""
    order = F.struct("Log_Time", "source_file", "line_no")
    return timed_ticks(lines, date_format).groupBy(*BAR_KEY).agg(
        F.min_by("Price", order).alias("open"),
        F.max("Price").alias("high"),
        F.min("Price").alias("low"),
        F.max_by("Price", order).alias("close"),
        F.sum(F.col("Volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def continuous_futures_series(ticks: DataFrame) -> DataFrame:
    """One price per commodity and day from its most traded contract, without jumps at rolls.

    Prices are volume-weighted means.  When the held contract changes, the gap between the new and
    the old contract on the last day of the old one is added to all earlier prices (none if the new
    contract did not trade that day), so prices since the last roll are as traded.
    """
    weight = F.col("Volume").cast("double")
    daily = (
        ticks.where((F.col("Contract_Type") == "F") & _finite("Price") & (F.col("Volume") > 0))
        .dropna(subset=[*CONTRACT, "Trade_Date"])
        .groupBy(*CONTRACT, "Trade_Date")
        .agg(
            F.sum(F.col("Volume").cast("long")).alias("volume"),
            (F.sum(F.col("Price").cast("double") * weight) / F.sum(weight)).alias("price"),
        )
    )
    by_day = Window.partitionBy("Comm").orderBy("Trade_Date")
    most_traded = F.min(F.struct((-F.col("volume")).alias("rank"), "Year", "Mth_Code", "price"))
    held = (
        daily.groupBy("Comm", "Trade_Date")
        .agg(most_traded.alias("held"))
        .select("Comm", "Trade_Date", "held.Year", "held.Mth_Code", "held.price")
        .withColumn("before", F.lag(F.struct("Trade_Date", "Year", "Mth_Code", "price")).over(by_day))
    )
    # The price of each day's held contract on the day before, if it traded then.
    earlier = daily.select(*CONTRACT, F.col("Trade_Date").alias("day_before"), F.col("price").alias("price_before"))
    rolled = (F.col("Year") != F.col("before.Year")) | (F.col("Mth_Code") != F.col("before.Mth_Code"))
    gap = F.when(rolled, F.col("price_before") - F.col("before.price"))
    later = Window.partitionBy("Comm").orderBy(F.desc("Trade_Date")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        held.withColumn("day_before", F.col("before.Trade_Date"))
        .join(earlier, [*CONTRACT, "day_before"], "left")
        .withColumn("gap", F.coalesce(gap, F.lit(0.0)))
        .select(
            "Comm", "Trade_Date", "Year", "Mth_Code", "price",
            (F.col("price") + F.coalesce(F.sum("gap").over(later), F.lit(0.0))).alias("adjusted_price"),
        )
    )


def option_underlying_prices(ticks: DataFrame) -> DataFrame:
    """Every option tick with the latest price of its future at that second or before.

    The future has the option's commodity, delivery month and trade date; its ticks within one
    second are averaged.  Ticks are first reduced to one row per contract, day and second, so
    neither the ordering nor the join has to hold a busy contract's ticks in one task.
    """
    second = ["Comm", "Mth_Code", "Year", "Trade_Date", "Log_Time"]
    future = (F.col("Contract_Type") == "F") & _finite("Price")
    option = F.col("Contract_Type").isin("C", "P")
    so_far = Window.partitionBy(*second[:-1]).orderBy("Log_Time")
    seconds = (
        ticks.where(future | option)
        .dropna(subset=second)
        .groupBy(*second)
        .agg(F.avg(F.when(future, F.col("Price").cast("double"))).alias("price"))
        .select(
            *second,
            F.last(F.when(F.col("price").isNotNull(), F.col("Log_Time")), ignorenulls=True)
            .over(so_far).alias("underlying_time"),
            F.last("price", ignorenulls=True).over(so_far).alias("underlying_price"),
        )
    )
    return ticks.where(option).join(seconds, second, "left").select(
        *TICK_COLUMNS, "underlying_time", "underlying_price"
    )


def tick_count_differences(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Ticks that a stored table holds more or fewer times than the landed files (n_landed, n_stored).

    Identical ticks are legitimate, so copies are counted rather than matched; NULLs equal each other.
    """
    both = landed.select(*TICK_COLUMNS, F.lit(1).alias("landed"), F.lit(0).alias("stored")).unionAll(
        stored.select(*TICK_COLUMNS, F.lit(0).alias("landed"), F.lit(1).alias("stored"))
    )
    return both.groupBy(*TICK_COLUMNS).agg(
        F.sum("landed").alias("n_landed"), F.sum("stored").alias("n_stored")
    ).where("n_landed <> n_stored")
