import datetime as dt
import os

from tickflow.functions.paths import file_date_from_path, url_host
from tickflow.schema import HEADER_LINE

PATTERN = "landing/tickdata/*/*.csv"


def _file(root, rel, rows, landed=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join([HEADER_LINE] + rows) + "\n")
    if landed is not None:
        ts = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


def test_path_helpers(spark):
    df = spark.createDataFrame(
        [("https://ticks-000.example.invalid/5898/A.zip", "landing/tickdata/20250314/TD_20250314_copy.csv"),
         ("no-scheme/5898", "landing/x/20251399/y.csv")],
        "url string, path string",
    )
    got = df.select(url_host("url").alias("h"), file_date_from_path("path").alias("d")).collect()
    assert got[0].h == "ticks-000.example.invalid" and got[0].d == dt.date(2025, 3, 14)
    assert got[1].h is None and got[1].d is None
