"""Backfill planning: requests to date windows, windows to weekdays, weekdays to work items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.calendar import is_weekday, previous_weekday, publication_id
from tickflow.functions.parsing import parse_strict_date
from tickflow.schema import ANCHOR_DATE, ANCHOR_ID, DEFAULT_ORIGIN


def resolve_requests(requests: DataFrame, anchor: dt.date = ANCHOR_DATE) -> DataFrame:
    """Turn each acquisition request into a validated, clamped window of trade dates with a status.

    The first mode present wins, in the order date, range, today, auto (auto also when nothing is
    given).  ``L`` is the latest weekday strictly before the request's ``as_of`` clock date.

    * date: unparsable -> ``invalid_date``; after L -> ``not_published``; weekend -> ``weekend``;
      else ``ok`` [d, d].
    * range: either end missing or unparsable -> ``invalid_date``; start after end -> ``reversed``;
      end after L -> ``clamped`` [start, L]; else ``ok`` [start, end].
    * today: ``ok`` [L, L].
    * auto: L before the anchor -> ``before_base``; else ``ok`` [anchor, L].

    An error is a status, so one bad request never stops the others.  Columns: request_id, mode,
    start_date, end_date, status.
    """
    last = previous_weekday("as_of")
    anchor_lit = F.lit(anchor)
    mode = (
        F.when(F.col("date_arg").isNotNull() & (F.length("date_arg") > 0), "date")
        .when(F.col("range_start").isNotNull() | F.col("range_end").isNotNull(), "range")
        .when(F.coalesce(F.col("today"), F.lit(False)), "today")
        .otherwise("auto")
    )
    d = parse_strict_date("date_arg")
    rs = parse_strict_date("range_start")
    re_ = parse_strict_date("range_end")

    status = (
        F.when(
            F.col("mode") == "date",
            F.when(d.isNull(), "invalid_date")
            .when(d > last, "not_published")
            .when(~is_weekday(d), "weekend")
            .otherwise("ok"),
        )
        .when(
            F.col("mode") == "range",
            F.when(rs.isNull() | re_.isNull(), "invalid_date")
            .when(rs > re_, "reversed")
            .when(re_ > last, "clamped")
            .otherwise("ok"),
        )
        .when(F.col("mode") == "today", "ok")
        .otherwise(F.when(last < anchor_lit, "before_base").otherwise("ok"))
    )
    start = (
        F.when(F.col("mode") == "date", d)
        .when(F.col("mode") == "range", rs)
        .when(F.col("mode") == "today", last)
        .otherwise(anchor_lit)
    )
    end = (
        F.when(F.col("mode") == "date", d)
        .when(F.col("mode") == "range", F.when(re_ > last, last).otherwise(re_))
        .otherwise(last)
    )
    windowed = F.col("status").isin("ok", "clamped")
    return (
        requests.withColumn("mode", mode)
        .withColumn("status", status)
        .select(
            "request_id",
            "mode",
            F.when(windowed, start).alias("start_date"),
            F.when(windowed, end).alias("end_date"),
            "status",
        )
    )


def weekdays_between(start, end):
    """An array of the weekdays in [start, end]; empty when start is after end.

    Spark's ``sequence`` counts downwards for a reversed pair, so the pair is checked first.
    """
    days = F.sequence(start, end)
    return F.when(start <= end, F.filter(days, lambda x: F.weekday(x) < 5)).otherwise(
        F.array().cast("array<date>")
    )


def expand_date_ranges(windows: DataFrame) -> DataFrame:
    """One row per weekday in each ``ok`` or ``clamped`` window: (request_id, trade_date)."""
    return (
        windows.where(F.col("status").isin("ok", "clamped"))
        .select("request_id", F.explode(weekdays_between(F.col("start_date"), F.col("end_date"))).alias("trade_date"))
    )


def catch_up_plan(
    clock_dates: DataFrame, anchor: dt.date = ANCHOR_DATE, done_days: DataFrame | None = None
) -> DataFrame:
    """For each distinct ``as_of`` clock date, every weekday from the anchor to its last weekday.

    This is what an automatic catch-up run fetches; an ``as_of`` whose last weekday precedes the
    anchor plans nothing.  With ``done_days`` (column trade_date, e.g. the complete days of
    ``landed_days``) those days are left out, so a resumed catch-up repeats no finished day.
    Columns: as_of, trade_date.
    """
    clocks = clock_dates.select("as_of").where(F.col("as_of").isNotNull()).distinct()
    last = previous_weekday("as_of")
    plan = clocks.select("as_of", F.explode(weekdays_between(F.lit(anchor), last)).alias("trade_date"))
    if done_days is not None:
        plan = plan.join(done_days.select("trade_date").distinct(), "trade_date", "left_anti").select("as_of", "trade_date")
    return plan


def active_file_types(file_types: DataFrame) -> list[str]:
    """Names of the active file types, exactly as configured.

    File types are configuration and don't grow with the data.  An empty configuration is an error
    rather than an empty plan.
    """
    rows = (
        file_types.where(F.col("active") == F.lit(True))
        .select("file_type")
        .where(F.col("file_type").isNotNull())
        .distinct()
        .collect()
    )
    if not rows:
        raise ValueError("no active file types configured")
    return sorted(r.file_type for r in rows)


def archive_name(file_type, trade_date):
    """The dated archive name: text before the first dot, ``_YYYYMMDD.``, text after the last dot."""
    return F.concat(
        F.substring_index(file_type, ".", 1),
        F.lit("_"),
        F.date_format(trade_date, "yyyyMMdd"),
        F.lit("."),
        F.substring_index(file_type, ".", -1),
    )


def fetch_manifest(
    trade_dates: DataFrame,
    file_types: list[str],
    origin: str = DEFAULT_ORIGIN,
    anchor: dt.date = ANCHOR_DATE,
    anchor_id: int = ANCHOR_ID,
) -> DataFrame:
    """Download work items: each distinct trade date fanned out over the active file types.

    ``url`` is ``origin/publication_id/file_type``.  Columns: trade_date, file_type,
    publication_id, url, archive_name.
    """
    if not file_types:
        raise ValueError("no active file types configured")
    pid = publication_id("trade_date", anchor, anchor_id)
    return (
        trade_dates.select("trade_date")
        .where(F.col("trade_date").isNotNull())
        .distinct()
        .select("trade_date", F.explode(F.array(*[F.lit(t) for t in file_types])).alias("file_type"))
        .select(
            "trade_date",
            "file_type",
            pid.alias("publication_id"),
            F.concat(F.lit(origin.rstrip("/") + "/"), pid.cast("string"), F.lit("/"), F.col("file_type")).alias("url"),
            archive_name(F.col("file_type"), F.col("trade_date")).alias("archive_name"),
        )
    )


def request_status_counts(windows: DataFrame) -> DataFrame:
    """How requests resolved per (mode, status), and how many weekdays they plan in total."""
    n_days = F.when(
        F.col("status").isin("ok", "clamped") & (F.col("start_date") <= F.col("end_date")),
        F.size(weekdays_between(F.col("start_date"), F.col("end_date"))),
    ).otherwise(0)
    return windows.groupBy("mode", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum(n_days.cast("long")).alias("n_weekdays")
    )


def retry_manifest(
    retry_items: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    anchor: dt.date = ANCHOR_DATE,
    anchor_id: int = ANCHOR_ID,
) -> DataFrame:
    """Download work items for the (trade_date, file_type) pairs of a retry list.

    Feeds ``retry_missed_items`` back to the acquisition job: same columns as
    :func:`fetch_manifest`, one row per listed pair.
    """
    pid = publication_id("trade_date", anchor, anchor_id)
    return (
        retry_items.select("trade_date", "file_type")
        .where(F.col("trade_date").isNotNull() & F.col("file_type").isNotNull())
        .distinct()
        .select(
            "trade_date",
            "file_type",
            pid.alias("publication_id"),
            F.concat(F.lit(origin.rstrip("/") + "/"), pid.cast("string"), F.lit("/"), F.col("file_type")).alias("url"),
            archive_name(F.col("file_type"), F.col("trade_date")).alias("archive_name"),
        )
    )
