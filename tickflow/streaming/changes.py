"""Append-only change folders for results a stream keeps current.

A streaming aggregation in update mode emits, per micro-batch, the current value of every key that
changed.  Each batch is written under ``<path>/batch_id=<n>`` (overwritten if the batch runs again
after a restart, so it is idempotent), and readers take each key's value from the newest batch
that carries it.  A batch's write is proportional to the keys it changed, not to the whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import path_exists

BATCH_COLUMN = "batch_id"


def changes_writer(path: str):
    """A ``foreachBatch`` function appending each batch's changed rows as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's newest row across all change folders (an empty table of ``schema`` if none).

    ``max_by`` is an aggregate, so keys are combined map-side and no key is gathered whole.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
