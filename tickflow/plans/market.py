"""Jobs on prices and on the publisher's numbering: each takes (spark, tables_dir), returns a DataFrame.

Each job's result is stated again in DuckDB SQL below, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import planning, price_checks, prices, publisher, risk
from tickflow.tables import read_table

LANDED_TICK_FILES = r"^landing/tickdata/[^/]+/[^/]+\.csv$"


def publication_id_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin's publication ids against the weekday counter, over everything fetched or logged."""
    tables = [
        read_table(spark, tables_dir, t).select("url", "trade_date")
        for t in ("origin_archives", "fetch_attempts", "origin_answers")
    ]
    return publisher.publication_id_drift(tables[0].unionAll(tables[1]).unionAll(tables[2]))


def reanchored_catch_up(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    """Missing downloads per origin, numbered from its latest served file."""
    types = planning.active_file_types(read_table(spark, tables_dir, "file_types"))
    return publisher.reanchored_catch_up(read_table(spark, tables_dir, "origin_answers"), types, as_of)


def republished_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files replaced under their URL since they were first served."""
    return publisher.republished_files(read_table(spark, tables_dir, "origin_answers"))


def minute_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price bars per contract from the landed tick files."""
    lines = read_table(spark, tables_dir, "tick_lines")
    return prices.minute_price_bars(lines.where(F.col("source_file").rlike(LANDED_TICK_FILES)))


def continuous_futures_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One roll-adjusted futures price per commodity and day."""
    return prices.continuous_futures_series(read_table(spark, tables_dir, "tick_records"))


def option_underlying_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every option tick with the latest price of its underlying future."""
    return prices.option_underlying_prices(read_table(spark, tables_dir, "tick_records"))


def suspect_price_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Futures ticks of the landed files priced far from the ticks around them."""
    lines = read_table(spark, tables_dir, "tick_lines")
    return price_checks.suspect_price_ticks(lines.where(F.col("source_file").rlike(LANDED_TICK_FILES)))


def commodity_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the daily futures returns of every two commodities."""
    return risk.commodity_return_correlations(continuous_futures_series(spark, tables_dir))


def option_implied_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implied volatility per option contract and day."""
    return risk.option_implied_volatility(option_underlying_prices(spark, tables_dir))


_NUMBERED = r"""
SELECT *, regexp_extract(url, '(?s)^(.*)/[0-9]+/[^/]+\z', 1) AS origin,
  TRY_CAST(regexp_extract(url, '(?s)^.*/([0-9]+)/[^/]+\z', 1) AS INTEGER) AS id"""
_WEEKDAYS = """
SELECT CAST(x AS DATE) AS day, row_number() OVER (ORDER BY x) AS n
FROM generate_series(DATE '1990-01-01', DATE '2060-12-31', INTERVAL 1 DAY) g(x) WHERE dayofweek(x) BETWEEN 1 AND 5"""

PUBLICATION_ID_DRIFT_SQL = f"""
WITH w AS ({_WEEKDAYS}), p AS ({_NUMBERED} FROM (
  SELECT url, trade_date FROM origin_archives UNION SELECT url, trade_date FROM fetch_attempts
  UNION SELECT url, trade_date FROM origin_answers) WHERE trade_date IS NOT NULL),
d AS (SELECT origin, trade_date, min(id) AS publication_id, count(DISTINCT id) AS n_ids FROM p
  WHERE id IS NOT NULL GROUP BY ALL),
e AS (SELECT d.*, CAST(5898 + CASE WHEN trade_date >= DATE '2025-03-14'
    THEN (SELECT count(*) FROM w WHERE day > DATE '2025-03-14' AND day <= trade_date)
    ELSE -(SELECT count(*) FROM w WHERE day >= trade_date AND day < DATE '2025-03-14') END AS INTEGER) AS expected_id FROM d)
SELECT *, drift - lag(drift) OVER (PARTITION BY origin ORDER BY trade_date) AS drift_change
FROM (SELECT *, CAST(publication_id AS BIGINT) - expected_id AS drift FROM e)
"""

REANCHORED_CATCH_UP_SQL = f"""
WITH w AS ({_WEEKDAYS}), p AS ({_NUMBERED} FROM origin_answers
  WHERE http_status = 200 AND trade_date <= DATE '2025-06-27'),
a AS (SELECT origin, trade_date AS last_day, min(id) AS id FROM p WHERE id IS NOT NULL GROUP BY origin, trade_date
  QUALIFY row_number() OVER (PARTITION BY origin ORDER BY trade_date DESC) = 1),
i AS (SELECT origin, day AS trade_date, CAST(id + row_number() OVER (PARTITION BY origin ORDER BY day) AS INTEGER) AS publication_id
  FROM a JOIN w ON day > last_day AND day <= DATE '2025-06-27')
SELECT origin, trade_date, file_type, publication_id, origin || '/' || publication_id || '/' || file_type AS url
FROM i CROSS JOIN (SELECT DISTINCT file_type FROM file_types WHERE active AND file_type IS NOT NULL)
"""

REPUBLISHED_FILES_SQL = """
WITH a AS (SELECT DISTINCT url, trade_date, etag, answered_at, answer_id FROM origin_answers
  WHERE http_status = 200 AND url IS NOT NULL AND trade_date IS NOT NULL AND etag IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY url, trade_date ORDER BY answered_at NULLS FIRST, answer_id, etag) AS n,
  last_value(etag) OVER (PARTITION BY url, trade_date ORDER BY answered_at NULLS FIRST, answer_id, etag
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_etag FROM a),
c AS (SELECT url, trade_date, current_etag, count(DISTINCT etag) AS n_versions,
  max(CASE WHEN etag <> current_etag THEN n END) AS other FROM o GROUP BY ALL)
SELECT c.url, c.trade_date, n_versions, c.current_etag, answered_at AS changed_at
FROM c JOIN o ON o.url = c.url AND o.trade_date = c.trade_date AND o.n = c.other + 1
"""

CONTINUOUS_FUTURES_SERIES_SQL = """
WITH d AS (SELECT Comm, Trade_Date, Year, Mth_Code, sum(CAST(Volume AS BIGINT)) AS v,
    sum(CAST(Price AS DOUBLE) * Volume) / sum(CAST(Volume AS BIGINT)) AS price FROM tick_records
  WHERE Contract_Type = 'F' AND isfinite(Price) AND Volume > 0 AND Comm IS NOT NULL AND Trade_Date IS NOT NULL
    AND Year IS NOT NULL AND Mth_Code IS NOT NULL GROUP BY ALL),
h AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY Comm, Trade_Date ORDER BY v DESC, Year, Mth_Code) = 1),
r AS (SELECT *, lag(Trade_Date) OVER w AS p, lag(Year) OVER w AS y, lag(Mth_Code) OVER w AS m, lag(price) OVER w AS old
  FROM h WINDOW w AS (PARTITION BY Comm ORDER BY Trade_Date)),
g AS (SELECT r.Comm, r.Trade_Date, d.price - r.old AS gap FROM r JOIN d
  ON d.Comm = r.Comm AND d.Trade_Date = r.p AND d.Year = r.Year AND d.Mth_Code = r.Mth_Code
  WHERE r.y <> r.Year OR r.m <> r.Mth_Code)
SELECT Comm, Trade_Date, Year, Mth_Code, price, price + coalesce((SELECT sum(gap) FROM g
  WHERE g.Comm = h.Comm AND g.Trade_Date > h.Trade_Date), 0) AS adjusted_price FROM h
"""

COMMODITY_RETURN_CORRELATIONS_SQL = f"""
WITH s AS ({CONTINUOUS_FUTURES_SERIES_SQL}),
p AS (SELECT a.Comm AS comm_a, b.Comm AS comm_b, a.Trade_Date, a.price AS pa, b.price AS pb,
    a.adjusted_price AS xa, b.adjusted_price AS xb
  FROM s a JOIN s b ON a.Trade_Date = b.Trade_Date AND a.Comm < b.Comm),
l AS (SELECT *, lag(pa) OVER w AS qa, lag(pb) OVER w AS qb, lag(xa) OVER w AS ya, lag(xb) OVER w AS yb
  FROM p WINDOW w AS (PARTITION BY comm_a, comm_b ORDER BY Trade_Date)),
r AS (SELECT comm_a, comm_b, CASE WHEN qa <> 0 AND qb <> 0 THEN (xa - ya) / qa END AS ra,
    CASE WHEN qa <> 0 AND qb <> 0 THEN (xb - yb) / qb END AS rb FROM l)
SELECT comm_a, comm_b, count(ra) AS n_returns,
  CASE WHEN count(ra) >= 20 AND min(ra) < max(ra) AND min(rb) < max(rb) THEN corr(ra, rb) END AS correlation
FROM r GROUP BY comm_a, comm_b HAVING count(*) >= 2
"""

OPTION_UNDERLYING_PRICES_SQL = """
WITH f AS (SELECT Comm, Mth_Code, Year, Trade_Date, Log_Time, avg(CAST(Price AS DOUBLE)) AS price FROM tick_records
  WHERE Contract_Type = 'F' AND isfinite(Price) AND Log_Time IS NOT NULL GROUP BY ALL)
SELECT o.*, f.Log_Time AS underlying_time, f.price AS underlying_price
FROM (SELECT * FROM tick_records WHERE Contract_Type IN ('C', 'P')) o ASOF LEFT JOIN f
  ON o.Comm = f.Comm AND o.Mth_Code = f.Mth_Code AND o.Year = f.Year AND o.Trade_Date = f.Trade_Date
  AND o.Log_Time >= f.Log_Time
"""
