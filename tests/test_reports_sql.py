import math
import os

import duckdb
import pytest

from tickflow.plans import reports

# Job -> its reference SQL, both in tickflow.plans.reports.
PAIRS = [
    (reports.weekday_ticks, reports.WEEKDAY_TICKS_SQL),
    (reports.request_last_weekdays, reports.REQUEST_LAST_WEEKDAYS_SQL),
    (reports.trade_date_publication_ids, reports.TRADE_DATE_PUBLICATION_IDS_SQL),
    (reports.request_windows, reports.REQUEST_WINDOWS_SQL),
    (reports.requested_weekdays, reports.REQUESTED_WEEKDAYS_SQL),
    (reports.catch_up_weekdays, reports.CATCH_UP_WEEKDAYS_SQL),
    (reports.download_work_items, reports.DOWNLOAD_WORK_ITEMS_SQL),
    (reports.request_status_summary, reports.REQUEST_STATUS_SUMMARY_SQL),
    (reports.daily_tick_summary, reports.DAILY_TICK_SUMMARY_SQL),
    (reports.null_profile_by_day, reports.NULL_PROFILE_BY_DAY_SQL),
    (reports.duplicate_tick_groups, reports.DUPLICATE_TICK_GROUPS_SQL),
    (reports.flag_required, reports.FLAG_REQUIRED_SQL),
    (reports.rebalanced_ticks, reports.REBALANCED_TICKS_SQL),
    (reports.header_mismatch_files, reports.HEADER_MISMATCH_FILES_SQL),
    (reports.duplicate_landed_files, reports.DUPLICATE_LANDED_FILES_SQL),
    (reports.missing_weekdays_report, reports.MISSING_WEEKDAYS_REPORT_SQL),
    (reports.day_status, reports.DAY_STATUS_SQL),
    (reports.landed_days, reports.LANDED_DAYS_SQL),
    (reports.fetch_failure_summary, reports.FETCH_FAILURE_SUMMARY_SQL),
    (reports.retry_missed_items, reports.RETRY_MISSED_ITEMS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 3)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    out = {}
    for r in rows:
        k = tuple(_norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return folder, con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    res = con.execute(sql)
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert _bag(df.collect()) == _bag(res.fetchall())
