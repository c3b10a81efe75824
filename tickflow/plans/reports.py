"""Jobs over a folder of the project's tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler calls; each reads the tables it needs and composes
operators, with the parameters at their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import acquisition_log as log_ops
from tickflow.operators import calendar as cal_ops
from tickflow.operators import landed_files as file_ops
from tickflow.operators import planning
from tickflow.operators import ticks as tick_ops
from tickflow.schema import DEFAULT_ORIGIN, TICK_COLUMNS
from tickflow.functions.parsing import encode_csv_line
from tickflow.tables import read_table


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_records").select(*TICK_COLUMNS)


# Calendar and planning -------------------------------------------------------------------------


def weekday_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick rows dated Monday to Friday."""
    return cal_ops.weekday_filter(_ticks(spark, tables_dir))


def request_last_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the newest weekday whose file can be published when it ran."""
    requests = read_table(spark, tables_dir, "fetch_requests")
    return cal_ops.with_previous_weekday(requests.select("request_id", "as_of"))


def trade_date_publication_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publisher's id of every trade date present in the ticks."""
    return cal_ops.trade_date_ids(_ticks(spark, tables_dir))


def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every acquisition request resolved to a status and a window of trade dates."""
    return planning.resolve_requests(read_table(spark, tables_dir, "fetch_requests"))


def requested_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekday each resolved request asks for."""
    return planning.expand_date_ranges(request_windows(spark, tables_dir))


def catch_up_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request clock date, the weekdays an automatic catch-up run fetches."""
    return planning.catch_up_plan(read_table(spark, tables_dir, "fetch_requests"))


def download_work_items(
    spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN
) -> DataFrame:
    """All requested weekdays crossed with the active file types, with ids, URLs and names."""
    types = planning.active_file_types(read_table(spark, tables_dir, "file_types"))
    return planning.fetch_manifest(requested_weekdays(spark, tables_dir), types, origin)


def request_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How requests resolved per mode and status, and how many weekdays they plan."""
    return planning.request_status_counts(request_windows(spark, tables_dir))


# Tick profiles ---------------------------------------------------------------------------------


def daily_tick_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks, volume and contract types per trading day and commodity."""
    return tick_ops.daily_tick_summary(_ticks(spark, tables_dir))


def null_profile_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column per trade date."""
    return tick_ops.null_profile_by_day(_ticks(spark, tables_dir))


def duplicate_tick_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical tick rows and their multiplicity."""
    return tick_ops.duplicate_tick_groups(_ticks(spark, tables_dir))


def flag_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick row with the NULL required columns it has and a valid flag."""
    return tick_ops.missing_required(_ticks(spark, tables_dir))


def encoded_tick_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick row as one standard CSV line in schema order."""
    return _ticks(spark, tables_dir).select(encode_csv_line(*TICK_COLUMNS).alias("line"))


def rebalanced_ticks(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Tick rows spread round robin over ``n`` partitions."""
    return tick_ops.rebalance(_ticks(spark, tables_dir), n)


def approx_contracts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct contracts per trade day."""
    return tick_ops.approx_contracts_per_day(_ticks(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile futures price per day and commodity."""
    return tick_ops.approx_price_quantiles(_ticks(spark, tables_dir))


# Landed file text ------------------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_lines")


def header_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose first line is not the expected header."""
    return file_ops.header_mismatch_files(_lines(spark, tables_dir))


def duplicate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content equals another landed file's."""
    return file_ops.duplicate_landed_files(_lines(spark, tables_dir))


def missing_weekdays_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays inside the landed span with no landed file."""
    return file_ops.missing_weekdays_report(_lines(spark, tables_dir))


def raw_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged data lines with their field count and failing required columns."""
    return file_ops.raw_line_errors(_lines(spark, tables_dir))


# Acquisition log -------------------------------------------------------------------------------


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def day_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and trade day, whether every active file type was fetched and landed."""
    return log_ops.day_status(_attempts(spark, tables_dir), read_table(spark, tables_dir, "file_types"))


def landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade days with every active file type landed in some run."""
    return log_ops.landed_days(_attempts(spark, tables_dir), read_table(spark, tables_dir, "file_types"))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, work items attempted and failed at each stage."""
    return log_ops.fetch_failure_summary(_attempts(spark, tables_dir))


def retry_missed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work items that failed and never landed: what a retry should fetch again."""
    return log_ops.retry_missed_items(
        _attempts(spark, tables_dir), read_table(spark, tables_dir, "file_types")
    )


def legacy_missed_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old text log of missed downloads as (run_date, url) records."""
    parsed, _ = log_ops.parse_legacy_missed_log(read_table(spark, tables_dir, "missed_log_lines"))
    return log_ops.legacy_missed_summary(parsed)


# Archives and inserts --------------------------------------------------------------------------


def expand_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every served archive, with its bytes."""
    from tickflow.operators import archives
    from tickflow.session import ship_package

    ship_package(spark)
    return archives.expand_archives(archives.served_archives(read_table(spark, tables_dir, "origin_archives")))


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readability, members, CSV members, bytes and CSV lines of each served archive."""
    from tickflow.operators import archives
    from tickflow.session import ship_package

    ship_package(spark)
    return archives.archive_member_inventory(read_table(spark, tables_dir, "origin_archives"))


def unsafe_member_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive members whose paths would escape the landing prefix."""
    from tickflow.operators import archives
    from tickflow.session import ship_package

    ship_package(spark)
    return archives.unsafe_member_paths(read_table(spark, tables_dir, "origin_archives"))


def member_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member paths repeated across archives of one origin."""
    from tickflow.operators import archives
    from tickflow.session import ship_package

    ship_package(spark)
    return archives.member_name_collisions(read_table(spark, tables_dir, "origin_archives"))


def insert_batch_plan(spark: SparkSession, tables_dir: str, n: int = 100, batch_size: int = 100_000) -> DataFrame:
    """The batches a database insert of the ticks would send, after spreading them over n partitions."""
    from tickflow.sinks.database import insert_batch_plan as plan

    return plan(tick_ops.rebalance(_ticks(spark, tables_dir), n), batch_size)


# Reference SQL (DuckDB, over the tables registered as views by name) ---------------------------
# Each states the result of the job of the same name independently of the Spark code: weekday
# counts come from generate_series rather than the closed form, and so on.

_L = "CAST(as_of - CASE dayofweek(as_of) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END AS DATE)"
_WEEKDAY = "dayofweek({0}) BETWEEN 1 AND 5"


def _strict(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


WEEKDAY_TICKS_SQL = f"SELECT * FROM tick_records WHERE {_WEEKDAY.format('Trade_Date')}"

REQUEST_LAST_WEEKDAYS_SQL = f"SELECT request_id, as_of, {_L} AS last_weekday FROM fetch_requests"

TRADE_DATE_PUBLICATION_IDS_SQL = """
WITH d AS (SELECT DISTINCT Trade_Date AS trade_date FROM tick_records WHERE Trade_Date IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS x FROM generate_series(
    (SELECT least(min(trade_date), DATE '2025-03-14') FROM d) - 1,
    (SELECT greatest(max(trade_date), DATE '2025-03-14') FROM d) + 1, INTERVAL 1 DAY) g(x)
    WHERE dayofweek(x) BETWEEN 1 AND 5)
SELECT trade_date, CAST(5898 + CASE WHEN trade_date >= DATE '2025-03-14'
    THEN (SELECT count(*) FROM days WHERE x > DATE '2025-03-14' AND x <= trade_date)
    ELSE -(SELECT count(*) FROM days WHERE x >= trade_date AND x < DATE '2025-03-14') END AS INTEGER) AS publication_id
FROM d
"""

REQUEST_WINDOWS_SQL = f"""
WITH r AS (
  SELECT request_id, as_of, {_L} AS l,
    CASE WHEN date_arg IS NOT NULL AND length(date_arg) > 0 THEN 'date'
         WHEN range_start IS NOT NULL OR range_end IS NOT NULL THEN 'range'
         WHEN coalesce(today, false) THEN 'today' ELSE 'auto' END AS mode,
    {_strict('date_arg')} AS d, {_strict('range_start')} AS rs, {_strict('range_end')} AS re
  FROM fetch_requests),
s AS (
  SELECT *, CASE mode
    WHEN 'date' THEN CASE WHEN d IS NULL THEN 'invalid_date' WHEN d > l THEN 'not_published'
                          WHEN dayofweek(d) IN (0, 6) THEN 'weekend' ELSE 'ok' END
    WHEN 'range' THEN CASE WHEN rs IS NULL OR re IS NULL THEN 'invalid_date' WHEN rs > re THEN 'reversed'
                           WHEN re > l THEN 'clamped' ELSE 'ok' END
    WHEN 'today' THEN 'ok'
    ELSE CASE WHEN l < DATE '2025-03-14' THEN 'before_base' ELSE 'ok' END END AS status
  FROM r)
SELECT request_id, mode,
  CASE WHEN status IN ('ok', 'clamped') THEN CASE mode WHEN 'date' THEN d WHEN 'range' THEN rs
       WHEN 'today' THEN l ELSE DATE '2025-03-14' END END AS start_date,
  CASE WHEN status IN ('ok', 'clamped') THEN CASE mode WHEN 'date' THEN d WHEN 'range' THEN least(re, l)
       ELSE l END END AS end_date,
  status
FROM s
"""

REQUESTED_WEEKDAYS_SQL = f"""
WITH w AS ({REQUEST_WINDOWS_SQL})
SELECT request_id, CAST(x AS DATE) AS trade_date
FROM w, generate_series(w.start_date, w.end_date, INTERVAL 1 DAY) g(x)
WHERE status IN ('ok', 'clamped') AND start_date <= end_date AND dayofweek(x) BETWEEN 1 AND 5
"""

CATCH_UP_WEEKDAYS_SQL = f"""
WITH c AS (SELECT DISTINCT as_of, {_L} AS l FROM fetch_requests WHERE as_of IS NOT NULL)
SELECT as_of, CAST(x AS DATE) AS trade_date
FROM c, generate_series(DATE '2025-03-14', c.l, INTERVAL 1 DAY) g(x)
WHERE c.l >= DATE '2025-03-14' AND dayofweek(x) BETWEEN 1 AND 5
"""

DOWNLOAD_WORK_ITEMS_SQL = f"""
WITH d AS (SELECT DISTINCT trade_date FROM ({REQUESTED_WEEKDAYS_SQL})),
t AS (SELECT DISTINCT file_type FROM file_types WHERE active AND file_type IS NOT NULL),
p AS ({TRADE_DATE_PUBLICATION_IDS_SQL.replace("SELECT DISTINCT Trade_Date AS trade_date FROM tick_records WHERE Trade_Date IS NOT NULL", "SELECT trade_date FROM d")})
SELECT d.trade_date, t.file_type, p.publication_id,
  'https://ticks-000.example.invalid/' || CAST(p.publication_id AS VARCHAR) || '/' || t.file_type AS url,
  split_part(t.file_type, '.', 1) || '_' || strftime(d.trade_date, '%Y%m%d') || '.' ||
    list_last(string_split(t.file_type, '.')) AS archive_name
FROM d CROSS JOIN t JOIN p ON p.trade_date = d.trade_date
"""

REQUEST_STATUS_SUMMARY_SQL = f"""
WITH w AS ({REQUEST_WINDOWS_SQL}), e AS ({REQUESTED_WEEKDAYS_SQL})
SELECT mode, status, count(*) AS n_requests,
  CAST(coalesce(sum((SELECT count(*) FROM e WHERE e.request_id = w.request_id)), 0) AS BIGINT) AS n_weekdays
FROM w GROUP BY mode, status
"""

DAILY_TICK_SUMMARY_SQL = """
SELECT Trade_Date, Comm, count(*) AS n_ticks, CAST(sum(Volume) AS BIGINT) AS total_volume,
  count(DISTINCT Contract_Type) AS n_contract_types
FROM tick_records WHERE Trade_Date IS NOT NULL AND Comm IS NOT NULL GROUP BY Trade_Date, Comm
"""

NULL_PROFILE_BY_DAY_SQL = """
SELECT Trade_Date, count(*) AS n_rows,
  count(*) FILTER (WHERE Comm IS NULL) AS null_comm,
  count(*) FILTER (WHERE Contract_Type IS NULL) AS null_contract_type,
  count(*) FILTER (WHERE Mth_Code IS NULL) AS null_mth_code,
  count(*) FILTER (WHERE Year IS NULL) AS null_year,
  count(*) FILTER (WHERE Strike IS NULL) AS null_strike,
  count(*) FILTER (WHERE Log_Time IS NULL) AS null_log_time,
  count(*) FILTER (WHERE Price IS NULL) AS null_price,
  count(*) FILTER (WHERE Msg_Code IS NULL) AS null_msg_code,
  count(*) FILTER (WHERE Volume IS NULL) AS null_volume
FROM tick_records GROUP BY Trade_Date
"""

DUPLICATE_TICK_GROUPS_SQL = """
SELECT Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, Log_Time, Price, Msg_Code, Volume,
  count(*) AS n_copies
FROM tick_records
GROUP BY Comm, Contract_Type, Mth_Code, Year, Strike, Trade_Date, Log_Time, Price, Msg_Code, Volume
HAVING count(*) > 1
"""

FLAG_REQUIRED_SQL = """
SELECT *, len(missing) = 0 AS valid FROM (
  SELECT *, list_filter([
    CASE WHEN Comm IS NULL THEN 'Comm' END, CASE WHEN Contract_Type IS NULL THEN 'Contract_Type' END,
    CASE WHEN Mth_Code IS NULL THEN 'Mth_Code' END, CASE WHEN Year IS NULL THEN 'Year' END,
    CASE WHEN Strike IS NULL THEN 'Strike' END, CASE WHEN Trade_Date IS NULL THEN 'Trade_Date' END,
    CASE WHEN Log_Time IS NULL THEN 'Log_Time' END, CASE WHEN Price IS NULL THEN 'Price' END,
    CASE WHEN Volume IS NULL THEN 'Volume' END], lambda x: x IS NOT NULL) AS missing
  FROM tick_records)
"""

REBALANCED_TICKS_SQL = "SELECT * FROM tick_records"

HEADER_MISMATCH_FILES_SQL = """
WITH f AS (
  SELECT source_file, line_text,
    regexp_replace(regexp_replace(line_text, '^' || chr(65279), ''), chr(13) || '$', '') AS clean
  FROM tick_lines WHERE line_no = 1)
SELECT source_file, line_text AS header_text,
  CASE WHEN lower(clean) = lower('Comm,Contract_Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume') THEN 'case'
       WHEN list_sort(string_split(clean, ',')) = list_sort(['Comm','Contract_Type','Mth_Code','Year','Strike','Trade_Date','Log_Time','Price','Msg_Code','Volume']) THEN 'order'
       ELSE 'other' END AS kind
FROM f WHERE clean <> 'Comm,Contract_Type,Mth_Code,Year,Strike,Trade_Date,Log_Time,Price,Msg_Code,Volume'
"""

DUPLICATE_LANDED_FILES_SQL = """
WITH c AS (SELECT source_file, string_agg(line_text, chr(10) ORDER BY line_no) AS body, count(*) AS n
           FROM tick_lines GROUP BY source_file),
g AS (SELECT body, n, min(source_file) AS group_file, CAST(count(*) AS INTEGER) AS n_files
      FROM c GROUP BY body, n HAVING count(*) > 1)
SELECT c.source_file, g.group_file, g.n_files FROM c JOIN g ON c.body = g.body AND c.n = g.n
"""

MISSING_WEEKDAYS_REPORT_SQL = """
WITH f AS (SELECT DISTINCT CAST(strptime(regexp_extract(source_file, '(^|/)([0-9]{8})/', 2), '%Y%m%d') AS DATE) AS d
           FROM tick_lines WHERE regexp_matches(source_file, '(^|/)[0-9]{8}/')),
all_days AS (SELECT CAST(x AS DATE) AS trade_date FROM generate_series(
    least((SELECT min(d) FROM f), DATE '2025-03-14') - 1,
    greatest((SELECT max(d) FROM f), DATE '2025-03-14') + 1, INTERVAL 1 DAY) g(x)
  WHERE dayofweek(x) BETWEEN 1 AND 5),
ids AS (SELECT trade_date, CAST(5898 + CASE WHEN trade_date >= DATE '2025-03-14'
    THEN (SELECT count(*) FROM all_days a WHERE a.trade_date > DATE '2025-03-14' AND a.trade_date <= o.trade_date)
    ELSE -(SELECT count(*) FROM all_days a WHERE a.trade_date >= o.trade_date AND a.trade_date < DATE '2025-03-14') END AS INTEGER) AS publication_id
  FROM all_days o)
SELECT trade_date, publication_id FROM ids
WHERE trade_date BETWEEN (SELECT min(d) FROM f) AND (SELECT max(d) FROM f)
  AND trade_date NOT IN (SELECT d FROM f)
"""

_UNIQUE_ATTEMPTS = "(SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts)"
_ACTIVE = "(SELECT DISTINCT file_type FROM file_types WHERE active AND file_type IS NOT NULL)"

DAY_STATUS_SQL = f"""
WITH a AS (SELECT * FROM {_UNIQUE_ATTEMPTS} WHERE trade_date IS NOT NULL),
l AS (SELECT run_id, trade_date, count(DISTINCT file_type) AS n_landed FROM a
      WHERE stage = 'land' AND ok AND file_type IN (SELECT file_type FROM {_ACTIVE}) GROUP BY run_id, trade_date)
SELECT a.run_id, max(a.run_date) AS run_date, a.trade_date, CAST(count(DISTINCT a.file_type) AS INTEGER) AS n_types_attempted,
  coalesce(max(l.n_landed), 0) >= (SELECT count(*) FROM {_ACTIVE}) AS ok
FROM a LEFT JOIN l ON a.run_id = l.run_id AND a.trade_date = l.trade_date
GROUP BY a.run_id, a.trade_date
"""

LANDED_DAYS_SQL = f"""
WITH a AS (SELECT * FROM {_UNIQUE_ATTEMPTS} WHERE trade_date IS NOT NULL),
l AS (SELECT trade_date, CAST(count(DISTINCT file_type) AS INTEGER) AS n FROM a
      WHERE stage = 'land' AND ok AND file_type IN (SELECT file_type FROM {_ACTIVE}) GROUP BY trade_date)
SELECT d.trade_date, coalesce(l.n, 0) AS n_types_landed, coalesce(l.n, 0) = (SELECT count(*) FROM {_ACTIVE}) AS complete
FROM (SELECT DISTINCT trade_date FROM a) d LEFT JOIN l ON d.trade_date = l.trade_date
"""

FETCH_FAILURE_SUMMARY_SQL = f"""
WITH a AS {_UNIQUE_ATTEMPTS}
SELECT run_id, max(run_date) AS run_date,
  count(DISTINCT CASE WHEN trade_date IS NOT NULL THEN (trade_date, file_type) END) AS n_items,
  count(DISTINCT CASE WHEN trade_date IS NOT NULL AND NOT ok AND stage = 'fetch' THEN (trade_date, file_type) END) AS n_failed_fetch,
  count(DISTINCT CASE WHEN trade_date IS NOT NULL AND NOT ok AND stage = 'extract' THEN (trade_date, file_type) END) AS n_failed_extract,
  count(DISTINCT CASE WHEN trade_date IS NOT NULL AND NOT ok AND stage = 'land' THEN (trade_date, file_type) END) AS n_failed_land,
  count(DISTINCT CASE WHEN trade_date IS NOT NULL AND ok AND stage = 'land' THEN (trade_date, file_type) END) AS n_landed
FROM a GROUP BY run_id
"""

RETRY_MISSED_ITEMS_SQL = f"""
WITH a AS (SELECT * FROM {_UNIQUE_ATTEMPTS} WHERE trade_date IS NOT NULL
           AND file_type IN (SELECT file_type FROM {_ACTIVE})),
f AS (SELECT * FROM a WHERE NOT ok),
items AS (SELECT trade_date, file_type FROM f GROUP BY trade_date, file_type
          EXCEPT SELECT trade_date, file_type FROM a WHERE stage = 'land' AND ok),
latest AS (SELECT *, row_number() OVER (PARTITION BY trade_date, file_type ORDER BY attempted_at DESC, attempt_id DESC) AS rn FROM f)
SELECT i.trade_date, i.file_type,
  (SELECT count(*) FROM f WHERE f.trade_date = i.trade_date AND f.file_type = i.file_type) AS n_failures,
  l.attempted_at AS last_failed_at, l.stage AS last_stage, l.error AS last_error
FROM items i JOIN latest l ON l.trade_date = i.trade_date AND l.file_type = i.file_type AND l.rn = 1
"""
