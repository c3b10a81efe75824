import csv
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from tickflow.functions.parsing import encode_csv_line
from tickflow.schema import HEADER_LINE, TICK_COLUMNS

# Dirty tick lines made up for the test: one clean row and one row per kind of damage.
DIRTY = [
    HEADER_LINE,
    "NK,F,H,2025,0,2025-03-14,84500,36850.5,Y,3",
    "NK,F,H,2025,0,20250314,084501,101.15,,1",
    "NK,F,H,2025,,2025-03-14,84502,1,Y,1",
    "NK,F,H,20x5,0,2025-03-14,84503,1,Y,1",
    "NK,F,H,2025,0,2025-03-14,84504",
    "NK,F,H,2025,0,2025-03-14,84505,1,Y,1,extra",
    '"A,B",F,H,2025,0,2025-03-14,84506,16777217,"",1',
    "NK   ,F,H, 2025,0,2025-03-14,84507, 1.5,Y,1.0",
    ",F,H,2025,0,2025-02-30,84508,NaN,Y,2147483648",
    "NK,F,H,2025,0,2025-3-4,84509,1,Y,1\r",
]

# Log_Time -> NULL columns after the scan.
EXPECTED_NULLS = {
    84500: set(),
    84501: {"Trade_Date", "Msg_Code"},
    84502: {"Strike"},
    84503: {"Year"},
    84504: {"Price", "Msg_Code", "Volume"},
    84505: set(),
    84506: {"Msg_Code"},
    84507: {"Year", "Volume"},
    84508: {"Comm", "Trade_Date", "Volume"},
    84509: {"Trade_Date"},
}


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")
    return path


def test_encode_csv_round_trip(spark):
    rows = [
        ("A,B", "F", 'a"b', 2025, 1.5, dt.date(2025, 3, 14), 84500, 101.15, None, 3),
        (" x ", "C", "H", None, 16777217.0, None, 1, float("nan"), "", 0),
    ]
    df = spark.createDataFrame(
        rows,
        "Comm string, Contract_Type string, Mth_Code string, Year int, Strike float, Trade_Date date, "
        "Log_Time int, Price float, Msg_Code string, Volume int",
    )
    lines = [r.line for r in df.select(encode_csv_line(*TICK_COLUMNS).alias("line")).collect()]
    assert lines[0] == '"A,B",F,"a""b",2025,1.5,2025-03-14,84500,101.15,,3'
    parsed = next(csv.reader(io.StringIO(lines[1])))
    assert parsed[0] == " x " and parsed[3] == "" and parsed[4] == "1.6777216E7" and parsed[7] == "NaN"
