"""Streaming jobs over the acquisition log, tick rows and landed tick files."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.parsing import scan_read_options
from tickflow.operators.acquisition_log import LEDGER_COLUMNS, active_types_table
from tickflow.operators.ticks import missing_required, with_trade_month
from tickflow.schema import DEFAULT_DATE_FORMAT, TABLE_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from tickflow.sinks.tick_table import LOAD_BATCH_COLUMN, append_stream_batch, has_stream_batch
from tickflow.streaming.changes import changes_writer, latest_values


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


# Missed ledger ---------------------------------------------------------------------------------


def stream_missed_ledger(
    attempts: DataFrame, ledger_path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each failed attempt (one per attempt_id) to the ledger as log records arrive.

    Deduplication state holds the failed attempt ids seen so far; there is no watermark because a
    record may arrive any time late and must still be written exactly once.  The Parquet file sink
    commits each micro-batch atomically through its log, so restarts neither drop nor repeat rows.
    """
    failed = attempts.where(F.col("ok") == F.lit(False)).dropDuplicates(["attempt_id"]).select(*LEDGER_COLUMNS)
    writer = failed.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time).start(ledger_path)


# Daily volume ----------------------------------------------------------------------------------

VOLUME_STATE_SCHEMA = "Trade_Date date, Comm string, Contract_Type string, n bigint, vol bigint, n_vol bigint"


def stream_daily_volume(
    ticks: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep per-(day, commodity, contract type) counts and volume current as ticks stream in.

    Late corrections simply update their day's group: nothing is dropped as late.  Contract types
    are a grouping key so that distinct types can be counted from the state; each micro-batch
    appends the groups it changed (update mode); see :func:`daily_volume_result`.
    """
    state = (
        ticks.where(F.col("Trade_Date").isNotNull() & F.col("Comm").isNotNull())
        .groupBy("Trade_Date", "Comm", "Contract_Type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("Volume").cast("long")).alias("vol"),
            F.count("Volume").alias("n_vol"),
        )
    )
    writer = state.writeStream.outputMode("update").foreachBatch(changes_writer(result_path))
    return _start(writer, checkpoint, available_now, processing_time).start()


def daily_volume_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The current per-day, per-commodity summary: n_ticks, total_volume, n_contract_types."""
    state = latest_values(spark, result_path, ["Trade_Date", "Comm", "Contract_Type"], VOLUME_STATE_SCHEMA)
    return state.groupBy("Trade_Date", "Comm").agg(
        F.sum("n").alias("n_ticks"),
        F.when(F.sum("n_vol") > 0, F.sum("vol")).alias("total_volume"),
        F.count("Contract_Type").alias("n_contract_types"),
    )


# Day status ------------------------------------------------------------------------------------

DAY_STATE_SCHEMA = "run_id bigint, trade_date date, file_type string, run_date date, landed int"


def stream_day_status(
    attempts: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Track, per run, trade date and file type, whether a successful land record has arrived.

    Records may arrive in any order and twice; a flag only ever turns from 0 to 1.
    """
    state = (
        attempts.where(F.col("trade_date").isNotNull())
        .groupBy("run_id", "trade_date", "file_type")
        .agg(
            F.max("run_date").alias("run_date"),
            F.max(((F.col("stage") == "land") & (F.col("ok") == F.lit(True))).cast("int")).alias("landed"),
        )
    )
    writer = state.writeStream.outputMode("update").foreachBatch(changes_writer(result_path))
    return _start(writer, checkpoint, available_now, processing_time).start()


def day_status_result(spark: SparkSession, result_path: str, file_types: DataFrame) -> DataFrame:
    """The current per-run, per-day flag: ok when every active file type has landed in that run."""
    active, n_active = active_types_table(file_types)
    state = latest_values(spark, result_path, ["run_id", "trade_date", "file_type"], DAY_STATE_SCHEMA)
    landed = state.where(F.col("landed") == 1).join(active, "file_type", "left_semi").groupBy(
        "run_id", "trade_date"
    ).agg(F.count(F.lit(1)).alias("n_landed"))
    per_day = state.groupBy("run_id", "trade_date").agg(
        F.max("run_date").alias("run_date"), F.count(F.lit(1)).cast("int").alias("n_types_attempted")
    )
    return per_day.join(landed, ["run_id", "trade_date"], "left").select(
        "run_id", "run_date", "trade_date", "n_types_attempted",
        (F.coalesce(F.col("n_landed"), F.lit(0)) >= F.lit(n_active)).alias("ok"),
    )


# Incremental tick load -------------------------------------------------------------------------


def _load_batch(table_path: str, quarantine_path: str, stream: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        if has_stream_batch(batch.sparkSession, table_path, stream, batch_id):
            return  # The batch was published before the stream could note it.
        flagged = missing_required(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (
                flagged.where(~F.col("valid"))
                .select(*TICK_COLUMNS, "missing", F.lit(f"{stream}-{batch_id}").alias(LOAD_BATCH_COLUMN))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(LOAD_BATCH_COLUMN)
                .parquet(quarantine_path)
            )
            valid = with_trade_month(flagged.where(F.col("valid")))
            append_stream_batch(valid.select(*TABLE_COLUMNS), table_path, stream, batch_id)
        finally:
            flagged.unpersist()

    return load


def incremental_tick_load(
    spark: SparkSession,
    source_glob: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    date_format: str = DEFAULT_DATE_FORMAT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Load newly landed tick CSV files as they arrive, each file exactly once.

    The file source records in its checkpoint which files each micro-batch took, oldest first;
    each batch is published in the table in one step together with its number, so a batch that runs
    again after a failure is not appended twice.  Streams with different checkpoints keep apart.
    Invalid rows go to the quarantine with their ``missing`` columns.
    """
    stream_id = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    # Without an age limit, a file that lands long after the others is still loaded.
    stream = spark.readStream.schema(TICK_SCHEMA).options(**scan_read_options(date_format), maxFileAge="36500d")
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    ticks = stream.csv(source_glob)
    writer = ticks.writeStream.foreachBatch(_load_batch(table_path, quarantine_path, stream_id))
    return _start(writer, checkpoint, available_now, processing_time).start()
