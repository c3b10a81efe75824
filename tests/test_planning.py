import datetime as dt

import pytest

from tickflow.operators import planning

AS_OF = dt.date(2025, 3, 24)
SCHEMA = "request_id long, date_arg string, range_start string, range_end string, today boolean, auto boolean, as_of date"

# Requests worked by hand; as_of Monday 2025-03-24, so the last weekday is Friday 2025-03-21.
CASES = [
    (1, "2025-03-14", None, None, False, False, AS_OF, "ok", 1),
    (2, "2025-03-15", None, None, False, False, AS_OF, "weekend", 0),
    (3, "2025-03-22", None, None, False, False, AS_OF, "not_published", 0),
    (4, "2025-03-24", None, None, False, False, AS_OF, "not_published", 0),
    (5, "14/03/2025", None, None, False, False, AS_OF, "invalid_date", 0),
    (6, None, "2025-03-14", "2025-03-20", False, False, AS_OF, "ok", 5),
    (7, None, "2025-03-20", "2025-03-14", False, False, AS_OF, "reversed", 0),
    (8, None, "2025-03-20", "2025-03-31", False, False, AS_OF, "clamped", 2),
    (9, None, "2025-03-25", "2025-03-31", False, False, AS_OF, "clamped", 0),
    (10, None, None, None, True, False, AS_OF, "ok", 1),
    (11, None, None, None, False, True, AS_OF, "ok", 6),
    (12, None, None, None, False, False, AS_OF, "ok", 6),
    (13, None, None, None, False, True, dt.date(2025, 3, 14), "before_base", 0),
    (14, "2025-03-14", None, None, False, True, AS_OF, "ok", 1),
    (15, "2025-3-4", None, None, False, False, AS_OF, "ok", 1),
    (16, "2025-02-30", None, None, False, False, AS_OF, "invalid_date", 0),
    (17, " 2025-03-14", None, None, False, False, AS_OF, "invalid_date", 0),
    (18, None, "2025-03-14", None, False, False, AS_OF, "invalid_date", 0),
    (19, "", None, None, True, False, AS_OF, "ok", 1),
]


def test_resolve_and_expand_golden(spark):
    req = spark.createDataFrame([c[:7] for c in CASES], SCHEMA)
    windows = planning.resolve_requests(req)
    status = {r.request_id: r.status for r in windows.collect()}
    days = planning.expand_date_ranges(windows).groupBy("request_id").count().collect()
    counts = {r.request_id: r["count"] for r in days}
    for c in CASES:
        assert status[c[0]] == c[7], c
        assert counts.get(c[0], 0) == c[8], c
    modes = {r.request_id: r.mode for r in windows.collect()}
    assert modes[12] == "auto" and modes[14] == "date" and modes[19] == "today"


def test_manifest_names_and_urls(spark):
    dates = spark.createDataFrame([(dt.date(2025, 3, 14),)], "trade_date date")
    types = ["WEBPXTICK_DT.zip", "QUOTEBOOK.tar.gz", "trade_summary.ZIP", "NOEXT"]
    rows = {r.file_type: r for r in planning.fetch_manifest(dates, types, "https://o.example.invalid").collect()}
    assert rows["WEBPXTICK_DT.zip"].url == "https://o.example.invalid/5898/WEBPXTICK_DT.zip"
    assert rows["WEBPXTICK_DT.zip"].archive_name == "WEBPXTICK_DT_20250314.zip"
    assert rows["QUOTEBOOK.tar.gz"].archive_name == "QUOTEBOOK_20250314.gz"
    assert rows["trade_summary.ZIP"].archive_name == "trade_summary_20250314.ZIP"
    assert rows["NOEXT"].archive_name == "NOEXT_20250314.NOEXT"


def test_no_active_file_types_is_an_error(spark):
    types = spark.createDataFrame([("A.zip", False, None)], "file_type string, active boolean, description string")
    with pytest.raises(ValueError):
        planning.active_file_types(types)


def test_catch_up_plan_monotone(spark):
    clocks = spark.createDataFrame([(dt.date(2025, 3, 14) + dt.timedelta(days=i),) for i in range(30)], "as_of date")
    counts = {r.as_of: r["count"] for r in planning.catch_up_plan(clocks).groupBy("as_of").count().collect()}
    # 2025-03-14 itself plans nothing: its last weekday precedes the anchor.
    assert dt.date(2025, 3, 14) not in counts
    ordered = [counts.get(dt.date(2025, 3, 14) + dt.timedelta(days=i), 0) for i in range(30)]
    assert ordered == sorted(ordered) and ordered[3] == 1


def test_retry_manifest(spark):
    items = spark.createDataFrame(
        [(dt.date(2025, 3, 14), "A.zip"), (dt.date(2025, 3, 14), "A.zip"), (None, "B.zip")],
        "trade_date date, file_type string",
    )
    rows = planning.retry_manifest(items, "https://o.example.invalid").collect()
    assert [(r.url, r.archive_name) for r in rows] == [("https://o.example.invalid/5898/A.zip", "A_20250314.zip")]


def test_catch_up_plan_skips_done_days(spark):
    clocks = spark.createDataFrame([(dt.date(2025, 3, 24),)], "as_of date")
    done = spark.createDataFrame([(dt.date(2025, 3, 17),), (dt.date(2025, 3, 18),)], "trade_date date")
    days = sorted(r.trade_date.day for r in planning.catch_up_plan(clocks, done_days=done).collect())
    assert days == [14, 19, 20, 21]
