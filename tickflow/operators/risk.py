"""Figures for hedging and option pricing: correlations of returns and implied volatilities."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.session import ship_package

# Delivery months January to December.
MONTH_LETTERS = "FGHJKMNQUVXZ"
OPTION_DAY = ["Comm", "Contract_Type", "Mth_Code", "Year", "Strike", "Trade_Date"]

_erfc = np.frompyfunc(math.erfc, 1, 1)


def commodity_return_correlations(series: DataFrame, min_returns: int = 20) -> DataFrame:
    """Correlation of the daily returns of every two commodities that share at least two days.

    ``series`` holds one price and roll-adjusted price per commodity and day.  Returns run from one
    common day of the pair to the next; steps from a price of zero are left out for both.  The
    correlation is NULL with fewer than ``min_returns`` steps or if a commodity's returns never change.
    """
    def side(name: str) -> DataFrame:
        day = F.struct(F.col("price"), F.col("adjusted_price").alias("adjusted"))
        return series.select("Trade_Date", F.col("Comm").alias(f"comm_{name}"), day.alias(name))

    by_day = Window.partitionBy("comm_a", "comm_b").orderBy("Trade_Date")
    steps = (
        side("a").join(side("b"), "Trade_Date").where("comm_a < comm_b")
        .withColumn("before", F.lag(F.struct("a", "b")).over(by_day))
        .withColumn("usable", F.col("before.a.price") * F.col("before.b.price") != 0)
    )

    def step_return(name: str) -> Column:
        change = F.col(f"{name}.adjusted") - F.col(f"before.{name}.adjusted")
        return F.when(F.col("usable"), F.try_divide(change, F.col(f"before.{name}.price")))

    # Spark's own correlation fails on returns that never change.
    correlation = F.try_divide(
        F.covar_pop("return_a", "return_b"), F.stddev_pop("return_a") * F.stddev_pop("return_b")
    )
    varied = (F.min("return_a") < F.max("return_a")) & (F.min("return_b") < F.max("return_b"))
    enough = F.count("return_a") >= min_returns
    return (
        steps.withColumn("return_a", step_return("a"))
        .withColumn("return_b", step_return("b"))
        .groupBy("comm_a", "comm_b")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count("return_a").alias("n_returns"),
            F.when(enough & varied, correlation).alias("correlation"),
        )
        .where("n_days >= 2")
        .drop("n_days")
    )


def _normal(x: np.ndarray) -> np.ndarray:
    return _erfc(-x / math.sqrt(2)).astype(float) / 2


def implied_volatility(
    price: np.ndarray, forward: np.ndarray, strike: np.ndarray, years: np.ndarray, call: np.ndarray
) -> np.ndarray:
    """Volatilities at which Black's undiscounted formula gives the option prices; NaN where none does.

    A price is first reduced to its part above the exercise value.  That part equals the price of the
    option on the other side, which is out of the money and grows with the volatility from nothing to
    the smaller of forward and strike, so halving an interval finds it.
    """
    small, large = np.minimum(forward, strike), np.maximum(forward, strike)
    exercise = np.maximum(np.where(call, forward - strike, strike - forward), 0)
    target = (price - exercise) / small
    solvable = (target > 0) & (target < 1) & (years > 0)
    distance, ratio, target = np.log(large / small)[solvable], (large / small)[solvable], target[solvable]
    low, high = np.zeros(len(target)), np.full(len(target), 80.0)
    for _ in range(64):
        middle = (low + high) / 2
        centre = -distance / middle
        below = _normal(centre + middle / 2) - ratio * _normal(centre - middle / 2) < target
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    result = np.full(len(price), np.nan)
    result[solvable] = (low + high) / 2 / np.sqrt(years[solvable])
    return result


@F.pandas_udf(T.DoubleType())
def _implied_volatility(
    price: pd.Series, forward: pd.Series, strike: pd.Series, years: pd.Series, call: pd.Series
) -> pd.Series:
    numbers = [column.to_numpy(float) for column in (price, forward, strike, years)]
    return pd.Series(implied_volatility(*numbers, call.to_numpy(bool)))


def _years_to_delivery() -> Column:
    """Years from Trade_Date to the end of the delivery month; NULL without a known month letter."""
    month = F.when(F.length("Mth_Code") == 1, F.expr(f"nullif(instr('{MONTH_LETTERS}', Mth_Code), 0)"))
    # Years beyond these have no dates in Spark.
    year = F.when(F.col("Year").between(-100_000, 100_000), F.col("Year"))
    end = F.last_day(F.add_months(F.lit("2000-01-01").cast("date"), (year - 2000) * 12 + month - 1))
    return F.datediff(end, "Trade_Date") / 365


def option_implied_volatility(options: DataFrame) -> DataFrame:
    """Implied volatility per option contract and day, from its last price and the underlying future.

    ``options`` holds option ticks with their ``underlying_price``.  Ticks whose price, strike or
    underlying price isn't a finite number above zero are left out; those of the last second are averaged.
    """
    ship_package(options.sparkSession)
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("Price", "Strike", "underlying_price")]
    last = (
        options.where(usable[0] & usable[1] & usable[2])
        .groupBy(*OPTION_DAY, "Log_Time")
        .agg(F.avg(F.col("Price").cast("double")).alias("option_price"), F.max("underlying_price").alias("underlying_price"))
        .groupBy(*OPTION_DAY)
        .agg(F.max_by(F.struct("option_price", "underlying_price"), "Log_Time").alias("last"))
    )
    volatility = _implied_volatility(
        "option_price", "underlying_price", F.col("Strike").cast("double"),
        F.coalesce(_years_to_delivery(), F.lit(0.0)), F.col("Contract_Type") == "C",
    )
    return last.select(*OPTION_DAY, "last.*").withColumn("implied_vol", F.nanvl(volatility, F.lit(None).cast("double")))
