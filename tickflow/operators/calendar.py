"""Calendar operators over tables with date columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.calendar import is_weekday, previous_weekday, publication_id
from tickflow.schema import ANCHOR_DATE, ANCHOR_ID


def weekday_filter(df: DataFrame, date_col: str = "Trade_Date") -> DataFrame:
    """Rows dated Monday to Friday; NULL dates are dropped, nothing is deduplicated."""
    return df.where(is_weekday(date_col))


def with_previous_weekday(df: DataFrame, date_col: str = "as_of", out: str = "last_weekday") -> DataFrame:
    """Adds the latest weekday strictly before ``date_col``."""
    return df.withColumn(out, previous_weekday(date_col))


def trade_date_ids(
    df: DataFrame,
    date_col: str = "Trade_Date",
    anchor: dt.date = ANCHOR_DATE,
    anchor_id: int = ANCHOR_ID,
) -> DataFrame:
    """The distinct non-NULL dates of ``date_col`` with their publication ids."""
    return (
        df.select(F.col(date_col).alias("trade_date"))
        .where(F.col("trade_date").isNotNull())
        .distinct()
        .withColumn("publication_id", publication_id("trade_date", anchor, anchor_id))
    )
