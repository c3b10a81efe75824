import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.operators import planning

ANCHOR = dt.date(2025, 3, 14)
SCHEMA = "request_id long, date_arg string, range_start string, range_end string, today boolean, auto boolean, as_of date"


def _parse(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        return None
    y, m, d = map(int, s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _last(as_of):
    d = as_of - dt.timedelta(days=1)
    while d.weekday() >= 5:
        d -= dt.timedelta(days=1)
    return d


def expected(date_arg, rs, re_, today, auto, as_of):
    last = _last(as_of)
    if date_arg is not None and date_arg != "":
        d = _parse(date_arg)
        if d is None:
            return "date", None, None, "invalid_date"
        if d > last:
            return "date", None, None, "not_published"
        if d.weekday() >= 5:
            return "date", None, None, "weekend"
        return "date", d, d, "ok"
    if rs is not None or re_ is not None:
        a, b = _parse(rs), _parse(re_)
        if a is None or b is None:
            return "range", None, None, "invalid_date"
        if a > b:
            return "range", None, None, "reversed"
        if b > last:
            return "range", a, last, "clamped"
        return "range", a, b, "ok"
    if today:
        return "today", last, last, "ok"
    if last < ANCHOR:
        return "auto", None, None, "before_base"
    return "auto", ANCHOR, last, "ok"


dates = st.dates(min_value=dt.date(2024, 6, 1), max_value=dt.date(2025, 8, 31))
date_text = st.one_of(
    st.none(),
    st.just(""),
    dates.map(lambda d: d.isoformat()),
    dates.map(lambda d: f"{d.year}-{d.month}-{d.day}"),
    dates.map(lambda d: d.strftime("%d/%m/%Y")),
    dates.map(lambda d: d.strftime("%Y%m%d")),
    dates.map(lambda d: " " + d.isoformat()),
    st.sampled_from(["2025-02-30", "2025-13-01", "2025-O3-14", "2025-003-14", "02025-03-14", "2025-03-14T00:00"]),
)
requests = st.tuples(date_text, date_text, date_text, st.booleans(), st.booleans(), dates)


@settings(max_examples=4, deadline=None)
@given(st.lists(requests, min_size=40, max_size=80))
def test_resolve_requests_matches_the_rules(spark, reqs):
    rows = [(i, *r) for i, r in enumerate(reqs)]
    got = {r.request_id: (r.mode, r.start_date, r.end_date, r.status)
           for r in planning.resolve_requests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, *r in rows:
        assert got[i] == expected(*r), (r, got[i])
