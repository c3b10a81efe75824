"""What a publisher's answers tell about its numbering and its files.

URLs end in ``/ID/NAME``, where ID is the publication id.  Ids count weekdays, so a publisher's
holiday shifts every later id away from the calendar; these reports measure and correct that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.calendar import previous_weekday, publication_id, weekdays_before
from tickflow.operators.planning import weekdays_between

_NUMBERED_URL = r"(?s)^(.*)/([0-9]+)/[^/]+\z"


def _served_ids(answers: DataFrame) -> DataFrame:
    """(origin, trade_date, served_id) of dated answers whose URL names a 32-bit publication id."""
    return (
        answers.where(F.col("trade_date").isNotNull() & F.col("url").rlike(_NUMBERED_URL))
        .select(
            F.regexp_extract("url", _NUMBERED_URL, 1).alias("origin"),
            "trade_date",
            F.regexp_extract("url", _NUMBERED_URL, 2).try_cast("int").alias("served_id"),
        )
        .where(F.col("served_id").isNotNull())
    )


def publication_id_drift(answers: DataFrame) -> DataFrame:
    """How far each origin's ids have moved from the weekday counter, per trade date.

    ``answers`` has url and trade_date.  The least id seen for a day is its own: a stale body
    carries an older day under a newer id.  A ``drift_change`` of -1 marks one weekday before that
    trade date on which nothing was published; it is NULL on an origin's first day.
    """
    days = _served_ids(answers).groupBy("origin", "trade_date").agg(
        F.min("served_id").alias("publication_id"), F.count_distinct("served_id").alias("n_ids")
    )
    expected = publication_id("trade_date")
    drift = F.col("publication_id").cast("long") - F.col("expected_id")
    in_order = Window.partitionBy("origin").orderBy("trade_date")
    return (
        days.withColumn("expected_id", expected)
        .withColumn("drift", drift)
        .withColumn("drift_change", F.col("drift") - F.lag("drift").over(in_order))
    )


def reanchored_catch_up(answers: DataFrame, file_types: list[str], as_of: dt.date) -> DataFrame:
    """Download items of every weekday after each origin's latest served one, up to ``as_of``.

    ``answers`` has url, trade_date and http_status.  Ids are counted from the origin's own latest
    day, so holidays that already passed don't lead to wrong URLs.  An origin that is up to date
    plans nothing.
    """
    last = previous_weekday(F.lit(as_of))
    served = _served_ids(answers.where(F.col("http_status") == 200)).where(F.col("trade_date") <= last)
    anchors = served.groupBy("origin").agg(
        F.max(F.struct("trade_date", (-F.col("served_id").cast("long")).alias("negated_id"))).alias("latest")
    )
    anchor_day, anchor_id = F.col("latest.trade_date"), -F.col("latest.negated_id")
    since_anchor = weekdays_before(F.date_add("trade_date", 1)) - weekdays_before(F.date_add(anchor_day, 1))
    return (
        anchors.withColumn("trade_date", F.explode(weekdays_between(F.date_add(anchor_day, 1), last)))
        .withColumn("next_id", anchor_id + since_anchor)
        .withColumn("file_type", F.explode(F.array(*[F.lit(t) for t in file_types])))
        .select(
            "origin",
            "trade_date",
            "file_type",
            F.col("next_id").try_cast("int").alias("publication_id"),
            F.concat_ws("/", "origin", F.col("next_id").cast("string"), "file_type").alias("url"),
        )
    )


def republished_files(answers: DataFrame) -> DataFrame:
    """Files whose content changed under the same URL and trade date, which need a reload.

    ``answers`` has answer_id, url, answered_at, http_status, trade_date and etag.  ``changed_at``
    is when the current version was first served after the last answer with another one.
    """
    file = ["url", "trade_date"]
    served = answers.where(
        (F.col("http_status") == 200) & F.col("url").isNotNull() & F.col("trade_date").isNotNull()
        & F.col("etag").isNotNull()
    ).select(*file, "answered_at", F.struct("answered_at", "answer_id", "etag").alias("answer"))
    versions = served.groupBy(*file, "answer.etag").agg(F.max("answer").alias("last_answer"))
    # A file has few versions, so its list of them stays short however often it is asked for.
    changed = (
        versions.groupBy(*file)
        .agg(F.sort_array(F.collect_list("last_answer"), asc=False).alias("versions"))
        .where(F.size("versions") > 1)
        .select(
            *file,
            F.size("versions").cast("long").alias("n_versions"),
            F.col("versions")[0]["etag"].alias("current_etag"),
            F.col("versions")[1].alias("last_other"),
        )
    )
    return (
        served.join(changed, file)
        .where(F.col("answer") > F.col("last_other"))
        .groupBy(*file, "n_versions", "current_etag")
        .agg(F.min("answer")["answered_at"].alias("changed_at"))
    )
