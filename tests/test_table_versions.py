"""Readers see the old state of a table or the new one, whatever happens to a writer."""

import datetime as dt

import pytest

from tickflow.sinks import tick_table

SCHEMA = (
    "Comm string, Contract_Type string, Mth_Code string, Year int, Strike float, Trade_Date date, "
    "Log_Time int, Price float, Msg_Code string, Volume int"
)


def ticks(spark, name, *days):
    """Made-up ticks, one per March day given."""
    rows = [(name, "F", "H", 2025, 0.0, day and dt.date(2025, 3, day), 1, 1.0, None, 1) for day in days]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted((row.Comm, row.Trade_Date.day if row.Trade_Date else 0) for row in tick_table.read_tick_table(spark, path).collect())


def test_a_change_that_stops_before_publishing_is_not_seen(spark, tmp, monkeypatch):
    path = f"{tmp}/table"
    tick_table.write_tick_table(ticks(spark, "old", 3, 4), path)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tick_table, "publish", stop)
        for change in (
            lambda: tick_table.write_tick_table(ticks(spark, "new", 5), path),
            lambda: tick_table.replace_trade_day(spark, path, ticks(spark, "new", 4), dt.date(2025, 3, 4)),
            lambda: tick_table.compact_months(spark, path, [202503]),
        ):
            with pytest.raises(KeyboardInterrupt):
                change()
            assert stored(spark, path) == [("old", 3), ("old", 4)]
    tick_table.replace_trade_day(spark, path, ticks(spark, "new", 4), dt.date(2025, 3, 4))
    assert stored(spark, path) == [("new", 4), ("old", 3)]


def test_a_reader_keeps_its_version(spark, tmp):
    path = f"{tmp}/table"
    tick_table.write_tick_table(ticks(spark, "old", 3), path)
    before = tick_table.read_tick_table(spark, path)
    tick_table.write_tick_table(ticks(spark, "new", 4), path, mode="overwrite")
    assert [row.Comm for row in before.collect()] == ["old"]
    assert stored(spark, path) == [("new", 4)]


def test_a_stream_batch_is_appended_once(spark, tmp):
    path = f"{tmp}/table"
    rows = tick_table.with_trade_month(ticks(spark, "a", 3, None))
    for batch in (0, 0, 1):
        tick_table.append_stream_batch(rows, path, "stream", batch)
    tick_table.append_stream_batch(rows, path, "other", 0)
    assert len(stored(spark, path)) == 6


def test_tables_without_rows_or_versions(spark, tmp):
    with pytest.raises(FileNotFoundError):
        tick_table.read_tick_table(spark, f"{tmp}/nothing")
    tick_table.write_tick_table(ticks(spark, "a", 3).limit(0), f"{tmp}/empty")
    assert stored(spark, f"{tmp}/empty") == [] and tick_table.partition_files(spark, f"{tmp}/empty").count() == 0
    with pytest.raises(ValueError):
        tick_table.write_tick_table(ticks(spark, "a", 3), f"{tmp}/empty", mode="ignore")
