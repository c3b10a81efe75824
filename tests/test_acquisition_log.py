import datetime as dt

from tickflow.operators.acquisition_log import (
    legacy_ledger_records,
    legacy_missed_summary,
    missed_ledger_records,
    parse_legacy_missed_log,
)

# Made-up legacy log lines with the usual damage.
LINES = [
    "2024-09-10 - https://ticks-000.example.invalid/5762/TICKDATA_OPT.zip",
    "2024-09-10 - https://ticks-000.example.invalid/5762/TICKDATA_OPT.zip   ",
    "2024-09-11  -  https://ticks-000.example.invalid/5898/A.zip",
    "2024-09-12 - https://ticks-000.example.invalid/5898/TICKDA",
    "2024-09-12 - https://ticks-000.example.inv",
    "",
    "2024-02-30 - https://ticks-000.example.invalid/5898/A.zip",
    "2024-09-13 - https://ticks-000.example.invalid/58x8/A.zip",
]


def test_legacy_log_parsing(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(LINES)], "line_no long, line_text string")
    parsed, rejected = parse_legacy_missed_log(lines)
    summary = {(r.run_date, r.url): r for r in legacy_missed_summary(parsed).collect()}
    first = summary[(dt.date(2024, 9, 10), "https://ticks-000.example.invalid/5762/TICKDATA_OPT.zip")]
    assert first.n_lines == 2 and first.publication_id == 5762 and first.file_type == "TICKDATA_OPT.zip"
    assert first.trade_date == dt.date(2024, 9, 5)
    assert summary[(dt.date(2024, 9, 11), "https://ticks-000.example.invalid/5898/A.zip")].trade_date == dt.date(2025, 3, 14)
    assert (dt.date(2024, 9, 12), "https://ticks-000.example.invalid/5898/TICKDA") in summary
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6, 7, 8]
    assert sum(r.n_lines for r in summary.values()) + rejected.count() == len(LINES)
    assert legacy_ledger_records(parsed).where("stage = 'fetch'").count() == parsed.count()


def test_missed_ledger_keeps_one_record_per_failed_attempt(spark):
    schema = "attempt_id bigint, run_date date, trade_date date, url string, stage string, ok boolean, error string"
    rows = [
        (1, dt.date(2025, 1, 2), None, "u", "fetch", False, " 404 "),
        (1, dt.date(2025, 1, 2), None, "u", "fetch", False, " 404 "),
        (2, dt.date(2025, 1, 2), dt.date(2025, 1, 1), "v", "land", True, None),
        (3, dt.date(2025, 1, 3), dt.date(2025, 1, 1), "v", "extract", False, "Bad CRC-32"),
    ]
    got = sorted(tuple(r) for r in missed_ledger_records(spark.createDataFrame(rows, schema)).collect())
    assert got == [(1, dt.date(2025, 1, 2), None, "u", "fetch", " 404 "), (3, dt.date(2025, 1, 3), dt.date(2025, 1, 1), "v", "extract", "Bad CRC-32")]


def test_log_reports_on_edge_cases(spark):
    from tickflow.operators.acquisition_log import day_status, fetch_failure_summary, landed_days, retry_missed_items

    schema = (
        "attempt_id bigint, run_id bigint, run_date date, attempted_at timestamp, trade_date date, "
        "file_type string, url string, stage string, ok boolean, error string"
    )
    d1, d2 = dt.date(2025, 3, 13), dt.date(2025, 3, 14)
    t = dt.datetime(2025, 3, 15, 2, 0)
    rows = [
        (1, 1, d2, t, d1, "A", "u", "land", True, None),
        (2, 1, d2, t, d1, "B", "u", "land", True, None),
        (2, 1, d2, t, d1, "B", "u", "land", True, None),           # logged twice
        (3, 1, d2, t, d1, "OFF", "u", "fetch", False, "404"),      # inactive type
        (4, 1, d2, t, d2, "A", "u", "fetch", False, "404"),
        (5, 1, d2, t, None, "B", "u", "fetch", False, "timeout"),  # no trade date
        (6, 2, d2, t + dt.timedelta(hours=1), d2, "A", "u", "extract", False, "Bad CRC-32"),
        (7, 2, d2, t + dt.timedelta(hours=2), d1, "A", "u", "fetch", False, "500"),  # after landing
    ]
    attempts = spark.createDataFrame(rows, schema)
    types = spark.createDataFrame([("A", True, None), ("B", True, None), ("OFF", False, None)],
                                  "file_type string, active boolean, description string")
    status = {(r.run_id, r.trade_date): (r.n_types_attempted, r.ok) for r in day_status(attempts, types).collect()}
    assert status == {(1, d1): (3, True), (1, d2): (1, False), (2, d2): (1, False), (2, d1): (1, False)}
    landed = {r.trade_date: (r.n_types_landed, r.complete) for r in landed_days(attempts, types).collect()}
    assert landed == {d1: (2, True), d2: (0, False)}
    retry = {(r.trade_date, r.file_type): r for r in retry_missed_items(attempts, types).collect()}
    assert set(retry) == {(d2, "A")}
    assert retry[(d2, "A")].n_failures == 2 and retry[(d2, "A")].last_stage == "extract"
    summary = {r.run_id: r for r in fetch_failure_summary(attempts).collect()}
    assert (summary[1].n_items, summary[1].n_failed_fetch, summary[1].n_landed) == (4, 2, 2)
