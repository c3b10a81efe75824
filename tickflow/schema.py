"""The fixed tick schema and the layout of the destination table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The ten tick columns, in file order (fields bind by position).
TICK_COLUMNS = [
    "Comm",
    "Contract_Type",
    "Mth_Code",
    "Year",
    "Strike",
    "Trade_Date",
    "Log_Time",
    "Price",
    "Msg_Code",
    "Volume",
]

TICK_TYPES = {
    "Comm": T.StringType(),
    "Contract_Type": T.StringType(),
    "Mth_Code": T.StringType(),
    "Year": T.IntegerType(),
    "Strike": T.FloatType(),
    "Trade_Date": T.DateType(),
    "Log_Time": T.IntegerType(),
    "Price": T.FloatType(),
    "Msg_Code": T.StringType(),
    "Volume": T.IntegerType(),
}

# Every column except Msg_Code is declared NOT NULL by the destination.
REQUIRED_COLUMNS = [c for c in TICK_COLUMNS if c != "Msg_Code"]

# File sources make every column nullable; the NOT NULL declarations are checked explicitly.
TICK_SCHEMA = T.StructType([T.StructField(c, TICK_TYPES[c], True) for c in TICK_COLUMNS])
TICK_STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TICK_COLUMNS])

TICK_DDL = ", ".join(f"{c} {TICK_TYPES[c].simpleString().upper()}" for c in TICK_COLUMNS)

# The header line every landed tick CSV is expected to start with.
HEADER_LINE = ",".join(TICK_COLUMNS)

# Destination layout: one partition per month of Trade_Date, rows sorted by this key.
PARTITION_COLUMN = "trade_month"
SORT_KEY = ["Trade_Date", "Comm", "Contract_Type"]
TABLE_COLUMNS = TICK_COLUMNS + [PARTITION_COLUMN]

# The publisher numbers trade days with a weekday counter: 2025-03-14 has id 5898.
ANCHOR_DATE = dt.date(2025, 3, 14)
ANCHOR_ID = 5898

DEFAULT_ORIGIN = "https://ticks-000.example.invalid"
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
DEFAULT_BATCH_SIZE = 100_000
DEFAULT_LOAD_PARTITIONS = 100
