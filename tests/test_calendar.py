import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.functions.calendar import (
    is_weekday,
    previous_weekday,
    publication_id,
    weekday_for_publication_id,
)

# Worked by hand from the weekday rules: date, weekday?, previous weekday, publication id.
GOLDEN = [
    (dt.date(2024, 1, 1), True, dt.date(2023, 12, 29), 5584),
    (dt.date(2025, 3, 7), True, dt.date(2025, 3, 6), 5893),
    (dt.date(2025, 3, 8), False, dt.date(2025, 3, 7), 5894),
    (dt.date(2025, 3, 10), True, dt.date(2025, 3, 7), 5894),
    (dt.date(2025, 3, 13), True, dt.date(2025, 3, 12), 5897),
    (dt.date(2025, 3, 14), True, dt.date(2025, 3, 13), 5898),
    (dt.date(2025, 3, 15), False, dt.date(2025, 3, 14), 5898),
    (dt.date(2025, 3, 16), False, dt.date(2025, 3, 14), 5898),
    (dt.date(2025, 3, 17), True, dt.date(2025, 3, 14), 5899),
    (dt.date(2025, 3, 20), True, dt.date(2025, 3, 19), 5902),
]


def test_golden_calendar(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "d date")
    got = df.select("d", is_weekday("d").alias("w"), previous_weekday("d").alias("p"), publication_id("d").alias("i")).collect()
    assert [(r.d, r.w, r.p, r.i) for r in got] == GOLDEN


def _brute_id(d: dt.date, anchor=dt.date(2025, 3, 14), base=5898) -> int:
    if d >= anchor:
        return base + int(np.busday_count(anchor + dt.timedelta(days=1), d + dt.timedelta(days=1)))
    return base - int(np.busday_count(d, anchor))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1960, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=50, max_size=200))
def test_publication_id_matches_weekday_count(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.i for r in df.select("d", publication_id("d").alias("i")).collect()}
    assert got == {d: _brute_id(d) for d in days}


def test_previous_weekday_laws(spark):
    start = dt.date(2024, 12, 1)
    df = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(60)], "d date")
    for r in df.select("d", previous_weekday("d").alias("p")).collect():
        assert r.p.weekday() < 5 and 1 <= (r.d - r.p).days <= 3


def test_weekday_for_publication_id_inverts_on_weekdays(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(700)]
    weekdays = [d for d in days if d.weekday() < 5]
    df = spark.createDataFrame([(d,) for d in weekdays], "d date")
    got = df.select("d", weekday_for_publication_id(publication_id("d")).alias("back")).collect()
    assert all(r.d == r.back for r in got)
    ids = [r.i for r in df.orderBy("d").select(publication_id("d").alias("i")).collect()]
    assert all(b - a == 1 for a, b in zip(ids, ids[1:]))
