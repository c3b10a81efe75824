"""Operators over typed tick rows: conform, check, redistribute and profile.

Aggregations here are plain ``groupBy``/``agg`` so Spark combines partial results map-side before
the shuffle; a hot commodity or day therefore never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.calendar import trade_month
from tickflow.functions.parsing import TYPED_COLUMNS, parse_typed_fields
from tickflow.functions.paths import file_date_from_path
from tickflow.schema import (
    DEFAULT_DATE_FORMAT,
    DEFAULT_LOAD_PARTITIONS,
    PARTITION_COLUMN,
    REQUIRED_COLUMNS,
    TICK_COLUMNS,
)


def conform_ticks(df: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Cast the ten tick columns to their declared types without failing.

    Values convert exactly as the tick scan converts them (no trimming of integers, no decimal
    point in integers, 32-bit range, real dates in ``date_format``); anything else becomes NULL.
    Every row and every extra column is kept.
    """
    extras = [c for c in df.columns if c not in TICK_COLUMNS]
    typed = parse_typed_fields({c: F.col(c).cast("string") for c in TICK_COLUMNS}, date_format)
    staged = df.select(*TICK_COLUMNS, *extras, typed.alias("_typed"))
    cols = [F.col(f"_typed.{c}") if c in TYPED_COLUMNS else F.col(c) for c in TICK_COLUMNS]
    return staged.select(*[c.alias(n) for c, n in zip(cols, TICK_COLUMNS)], *extras)


def missing_required(df: DataFrame) -> DataFrame:
    """Adds ``missing`` (names of NULL required columns, in schema order) and ``valid``.

    Msg_Code is nullable and never listed; NaN and blank strings are values, not NULL.
    """
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("missing", missing).withColumn("valid", F.size("missing") == 0)


def check_required(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by the nine NOT NULL declarations.

    Both outputs carry ``missing`` and ``valid``; the split is two filters over one projection.
    """
    flagged = missing_required(df)
    return flagged.where(F.col("valid")), flagged.where(~F.col("valid"))


def with_trade_month(df: DataFrame) -> DataFrame:
    """Adds ``trade_month`` = year * 100 + month of Trade_Date (NULL for a NULL date)."""
    return df.withColumn(PARTITION_COLUMN, trade_month("Trade_Date"))


def rebalance(df: DataFrame, n: int = DEFAULT_LOAD_PARTITIONS) -> DataFrame:
    """Spread rows evenly (round robin) over exactly ``n`` partitions ahead of a row-wise sink."""
    return df.repartition(n)


def daily_tick_summary(ticks: DataFrame) -> DataFrame:
    """Ticks, volume and contract types per (Trade_Date, Comm); Comm compares exactly."""
    return (
        ticks.where(F.col("Trade_Date").isNotNull() & F.col("Comm").isNotNull())
        .groupBy("Trade_Date", "Comm")
        .agg(
            F.count(F.lit(1)).alias("n_ticks"),
            F.sum(F.col("Volume").cast("long")).alias("total_volume"),
            F.countDistinct("Contract_Type").alias("n_contract_types"),
        )
    )


def null_profile_by_day(ticks: DataFrame) -> DataFrame:
    """Per Trade_Date (NULL being its own group), how many rows have each column NULL."""
    profiled = [c for c in TICK_COLUMNS if c != "Trade_Date"]
    return ticks.groupBy("Trade_Date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c.lower()}") for c in profiled],
    )


def duplicate_tick_groups(ticks: DataFrame) -> DataFrame:
    """Groups of identical tick rows occurring more than once, with their size ``n_copies``.

    NULL equals NULL and NaN equals NaN, as in Spark grouping.  Identical ticks can be
    legitimate, so they are reported, never removed.
    """
    return (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def monthly_partition_profile(table: DataFrame) -> DataFrame:
    """Rows, trading days, volume and date bounds of each month partition of the tick table."""
    return table.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Trade_Date").alias("n_days"),
        F.sum(F.col("Volume").cast("long")).alias("total_volume"),
        F.min("Trade_Date").alias("first_date"),
        F.max("Trade_Date").alias("last_date"),
    )


def approx_contracts_per_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and an HyperLogLog++ estimate of distinct contracts per trade day.

    A contract is (Comm, Contract_Type, Mth_Code, Year, Strike) with all five present.
    """
    key = ["Comm", "Contract_Type", "Mth_Code", "Year", "Strike"]
    complete = F.when(
        F.greatest(*[F.col(c).isNull().cast("int") for c in key]) == 0, F.struct(*key)
    )
    return (
        ticks.where(F.col("Trade_Date").isNotNull())
        .groupBy("Trade_Date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(complete, rsd).cast("double").alias("approx_contracts"),
        )
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile futures price per (Trade_Date, Comm).

    Greenwald-Khanna summaries (``percentile_approx``) merge map-side, so a hot commodity costs a
    summary per partition, never a sort of its whole group; rank error is about 1 / accuracy.
    """
    futures = ticks.where(
        (F.col("Contract_Type") == "F")
        & F.col("Trade_Date").isNotNull()
        & F.col("Comm").isNotNull()
        & F.col("Price").isNotNull()
        & ~F.isnan("Price")
    )
    q = F.percentile_approx("Price", [0.5, 0.95], accuracy)
    return (
        futures.groupBy("Trade_Date", "Comm")
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
        .select(
            "Trade_Date",
            "Comm",
            "n_prices",
            F.col("q")[0].cast("float").alias("p50"),
            F.col("q")[1].cast("float").alias("p95"),
        )
    )


def invalid_rows_by_file(conformed: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file, scanned rows, invalid rows and the NULL counts of key required fields.

    ``conformed`` carries ``source_file``; ``files`` lists every file read (``source_file``), so a
    file holding only a header still gets a row of zeros.
    """
    flagged = missing_required(conformed)
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.count(F.when(F.col("Trade_Date").isNull(), 1)).alias("n_null_trade_date"),
        F.count(F.when(F.col("Price").isNull(), 1)).alias("n_null_price"),
        F.count(F.when(F.col("Volume").isNull(), 1)).alias("n_null_volume"),
    )
    counts = ["n_rows", "n_invalid", "n_null_trade_date", "n_null_price", "n_null_volume"]
    return files.select("source_file").join(per_file, "source_file", "left").select(
        "source_file", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts]
    )


def late_rows_by_file(conformed: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file, rows dated other than the file's trade day, and how late the file landed.

    ``files`` has ``source_file``, ``file_date`` (the day named by the file's folder) and
    ``landed_at``; a file holding only a header still gets a row of zeros.
    """
    file_date = file_date_from_path("source_file")
    per_file = conformed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(
            F.when(F.col("Trade_Date").isNotNull() & (F.col("Trade_Date") != file_date), 1)
        ).alias("n_other_date"),
        F.count(F.when(F.col("Trade_Date").isNull(), 1)).alias("n_null_date"),
    )
    zero = F.lit(0).cast("long")
    return files.join(per_file, "source_file", "left").select(
        "source_file",
        "file_date",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce("n_other_date", zero).alias("n_other_date"),
        F.coalesce("n_null_date", zero).alias("n_null_date"),
        F.datediff(F.to_date("landed_at"), F.col("file_date")).alias("landing_days"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per source file and missing required column: source_file, column, n_rows.

    A row missing several columns counts once under each; the counts show which fields of which
    objects a feed damaged, to decide what to fetch again.
    """
    return (
        quarantine.select("source_file", F.explode("missing").alias("column"))
        .groupBy("source_file", "column")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
