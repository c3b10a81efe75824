"""Reports over the acquisition log: one record per stage (fetch, extract, land) of a work item.

A work item is a (trade_date, file_type) pair.  Records logged twice share their ``attempt_id`` and
count once: the reports aggregate with duplicate-insensitive functions (max, distinct counts), so
copies need no separate deduplication shuffle.  File types are a small configuration table; the active ones are joined by broadcast
after their count has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.calendar import weekday_for_publication_id
from tickflow.schema import ANCHOR_DATE, ANCHOR_ID

LEDGER_COLUMNS = ["attempt_id", "run_date", "trade_date", "url", "stage", "error"]


def unique_attempts(attempts: DataFrame) -> DataFrame:
    """One record per ``attempt_id`` (records logged twice are identical copies)."""
    return attempts.dropDuplicates(["attempt_id"])


def active_types_table(file_types: DataFrame, limit: int = 10_000) -> tuple[DataFrame, int]:
    """The active file types as a one-column table, and how many there are.

    Up to ``limit`` types are broadcast; a larger table is joined as any other.
    """
    active = (
        file_types.where(F.col("active") == F.lit(True))
        .select("file_type")
        .where(F.col("file_type").isNotNull())
        .distinct()
    )
    n = active.count()
    return (F.broadcast(active) if n <= limit else active), n


def missed_ledger_records(attempts: DataFrame) -> DataFrame:
    """One ledger record per distinct failed attempt, at any stage, copied exactly as logged."""
    return unique_attempts(attempts.where(F.col("ok") == F.lit(False))).select(*LEDGER_COLUMNS)


def append_to_ledger(records: DataFrame, ledger_path: str) -> None:
    """Append records to the append-only missed ledger; earlier rows are never rewritten."""
    records.write.mode("append").parquet(ledger_path)


def day_status(attempts: DataFrame, file_types: DataFrame) -> DataFrame:
    """Per (run_id, trade_date): file types attempted, and whether every active type landed.

    ``ok`` needs a successful ``land`` record for each active file type in that same run and date;
    a type with no record counts as failed and inactive types are ignored.
    """
    active, n_active = active_types_table(file_types)
    recs = attempts.where(F.col("trade_date").isNotNull()).join(
        active.withColumn("_active", F.lit(True)), "file_type", "left"
    )
    landed_type = F.when(
        (F.col("stage") == "land") & (F.col("ok") == F.lit(True)) & F.col("_active").isNotNull(),
        F.col("file_type"),
    )
    per_day = recs.groupBy("run_id", "trade_date").agg(
        F.max("run_date").alias("run_date"),
        F.countDistinct("file_type").cast("int").alias("n_types_attempted"),
        F.countDistinct(landed_type).alias("n_landed"),
    )
    return per_day.select(
        "run_id",
        "run_date",
        "trade_date",
        "n_types_attempted",
        (F.coalesce(F.col("n_landed"), F.lit(0)) >= F.lit(n_active)).alias("ok"),
    )


def landed_days(attempts: DataFrame, file_types: DataFrame) -> DataFrame:
    """Per trade date: active file types landed in any run, and whether all of them did.

    A later failure never undoes an earlier landing; this is the set a restarted catch-up skips.
    """
    active, n_active = active_types_table(file_types)
    recs = attempts.where(F.col("trade_date").isNotNull()).join(
        active.withColumn("_active", F.lit(True)), "file_type", "left"
    )
    landed_type = F.when(
        (F.col("stage") == "land") & (F.col("ok") == F.lit(True)) & F.col("_active").isNotNull(),
        F.col("file_type"),
    )
    n = F.countDistinct(landed_type).cast("int")
    return recs.groupBy("trade_date").agg(n.alias("n_types_landed")).select(
        "trade_date", "n_types_landed", (F.col("n_types_landed") == F.lit(n_active)).alias("complete")
    )


def fetch_failure_summary(attempts: DataFrame) -> DataFrame:
    """Per run: work items attempted, failed at fetch, extract and land, and landed."""
    recs = attempts
    item = F.struct("trade_date", "file_type")
    dated = F.col("trade_date").isNotNull()

    def items_where(cond):
        return F.countDistinct(F.when(dated & cond, item))

    failed = F.col("ok") == F.lit(False)
    return recs.groupBy("run_id").agg(
        F.max("run_date").alias("run_date"),
        items_where(F.lit(True)).alias("n_items"),
        items_where(failed & (F.col("stage") == "fetch")).alias("n_failed_fetch"),
        items_where(failed & (F.col("stage") == "extract")).alias("n_failed_extract"),
        items_where(failed & (F.col("stage") == "land")).alias("n_failed_land"),
        items_where((F.col("ok") == F.lit(True)) & (F.col("stage") == "land")).alias("n_landed"),
    )


def retry_missed_items(attempts: DataFrame, file_types: DataFrame) -> DataFrame:
    """Work items of active file types that failed and never landed in any run.

    Per item: distinct failed attempts, and the time, stage and error of the latest failure (ties
    broken by the larger attempt_id).  The result is the work list of a retry.
    """
    active, _ = active_types_table(file_types)
    recs = attempts.where(F.col("trade_date").isNotNull()).join(active, "file_type", "left_semi")
    failed = F.col("ok") == F.lit(False)
    landed_ok = (F.col("stage") == "land") & (F.col("ok") == F.lit(True))
    latest = F.max(
        F.when(failed, F.struct("attempted_at", "attempt_id", "stage", "error"))
    )
    return (
        recs.groupBy("trade_date", "file_type")
        .agg(
            F.countDistinct(F.when(failed, F.col("attempt_id"))).alias("n_failures"),
            F.max(landed_ok.cast("int")).alias("_landed"),
            latest.alias("_latest"),
        )
        .where((F.col("n_failures") > 0) & (F.col("_landed") == 0))
        .select(
            "trade_date",
            "file_type",
            "n_failures",
            F.col("_latest.attempted_at").alias("last_failed_at"),
            F.col("_latest.stage").alias("last_stage"),
            F.col("_latest.error").alias("last_error"),
        )
    )


# A legacy log line: '<run date> - <scheme>://<host>/<digits>/<name>' after trimming spaces.
_LEGACY_LINE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) +- +([A-Za-z][A-Za-z0-9+.\-]*://[^/ ]+/([0-9]+)/([^/ ]+))$"


def parse_legacy_missed_log(
    lines: DataFrame, anchor: dt.date = ANCHOR_DATE, anchor_id: int = ANCHOR_ID
) -> tuple[DataFrame, DataFrame]:
    """Parse the old text log of missed downloads: (parsed lines, rejected lines).

    Parsed lines carry line_no, run_date, url, publication_id, file_type and trade_date (the
    weekday with that publication id).  Rejected lines keep line_no and line_text for review.
    """
    text = F.regexp_replace(F.regexp_replace("line_text", "^ +", ""), " +$", "")
    run_date = F.try_to_date(F.regexp_extract(text, _LEGACY_LINE, 1), "yyyy-MM-dd")
    pid = F.regexp_extract(text, _LEGACY_LINE, 3).try_cast("int")
    parsed = lines.select(
        "line_no",
        "line_text",
        F.when(text.rlike(_LEGACY_LINE), run_date).alias("run_date"),
        F.regexp_extract(text, _LEGACY_LINE, 2).alias("url"),
        pid.alias("publication_id"),
        F.regexp_extract(text, _LEGACY_LINE, 4).alias("file_type"),
    )
    ok = F.col("run_date").isNotNull() & F.col("publication_id").isNotNull()
    good = parsed.where(ok).withColumn(
        "trade_date", weekday_for_publication_id("publication_id", anchor, anchor_id)
    )
    rejected = parsed.where(~ok).select("line_no", "line_text")
    return good.drop("line_text"), rejected


def legacy_missed_summary(parsed: DataFrame) -> DataFrame:
    """One row per distinct (run_date, url) of parsed legacy lines, with the lines counted."""
    return parsed.groupBy("run_date", "url").agg(
        F.first("publication_id").alias("publication_id"),
        F.first("file_type").alias("file_type"),
        F.first("trade_date").alias("trade_date"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def legacy_ledger_records(parsed: DataFrame) -> DataFrame:
    """Parsed legacy lines as missed-ledger records (the old log recorded failed downloads only)."""
    return parsed.select(
        F.lit(None).cast("long").alias("attempt_id"),
        "run_date",
        "trade_date",
        "url",
        F.lit("fetch").alias("stage"),
        F.lit(None).cast("string").alias("error"),
    )
