"""Batched inserts of tick rows into an external database.

Two transports:

* HTTP: each partition sends CSV bodies of at most ``batch_size`` lines, full batches first and
  the remainder last, to ``<endpoint>/?query=INSERT INTO <table> FORMAT CSV``.  A non-success
  answer raises, which fails the task and, after Spark's retries, the job.  Delivery is
  at-least-once: a retried task sends its partition again.
* JDBC: ``DataFrameWriter.jdbc`` in append mode with the batch size as ``batchsize``.
"""

from __future__ import annotations

import re
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.functions.parsing import encode_csv_line
from tickflow.schema import DEFAULT_BATCH_SIZE, TICK_COLUMNS
from tickflow.session import ship_package

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")

BATCH_STATUS_SCHEMA = "partition_id int, batch_no int, n_rows int"


def validate_table_name(table: str) -> str:
    """The table name if it is a plain (optionally database-qualified) identifier, else raise."""
    if not _IDENTIFIER.match(table or ""):
        raise ValueError(f"not a valid table identifier: {table!r}")
    return table


class HttpInsertEndpoint:
    """POSTs CSV bodies to a database's HTTP interface as ``INSERT INTO <table> FORMAT CSV``."""

    def __init__(self, endpoint: str, table: str, timeout: float = 60.0):
        self.endpoint = endpoint.rstrip("/")
        self.table = validate_table_name(table)
        self.timeout = timeout

    def send(self, body: bytes, partition_id: int, batch_no: int) -> None:
        query = urllib.parse.quote(f"INSERT INTO {self.table} FORMAT CSV")
        req = urllib.request.Request(f"{self.endpoint}/?query={query}", data=body, method="POST")
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if not 200 <= resp.status < 300:
                raise RuntimeError(f"insert rejected with status {resp.status}")


def encode_tick_lines(df: DataFrame) -> DataFrame:
    """Each row as one standard CSV line in schema order (column ``line``)."""
    return df.select(encode_csv_line(*TICK_COLUMNS).alias("line"))


def _sender(endpoint, batch_size: int):
    def send_partition(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        buf: list[str] = []
        sent = []
        batch_no = 0

        def flush():
            nonlocal batch_no, buf
            endpoint.send("\n".join(buf).encode("utf-8"), pid, batch_no)
            sent.append({"partition_id": pid, "batch_no": batch_no, "n_rows": len(buf)})
            batch_no += 1
            buf = []

        for rb in batches:
            for line in rb.column(0).to_pylist():
                buf.append(line)
                if len(buf) >= batch_size:
                    flush()
        if buf:
            flush()
        if sent:
            yield pa.RecordBatch.from_pylist(
                sent, schema=pa.schema([("partition_id", pa.int32()), ("batch_no", pa.int32()), ("n_rows", pa.int32())])
            )

    return send_partition


def batched_insert(lines: DataFrame, endpoint, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Send each partition's ``line`` values as bodies of at most ``batch_size`` lines.

    Lazy: returns one status row per body sent (partition_id, batch_no, n_rows) once evaluated;
    evaluate it exactly once (write it) since every evaluation sends again.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ship_package(lines.sparkSession)
    return lines.select("line").mapInArrow(_sender(endpoint, batch_size), BATCH_STATUS_SCHEMA)


def insert_batch_plan(df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The batches an insert of ``df`` would send, before sending anything.

    Per partition of ``df`` as it stands: partition_id, batch_no and n_rows, full batches first
    and the remainder last; empty partitions send nothing.
    """
    sizes = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n"))
    n_batches = F.ceil(F.col("n") / F.lit(batch_size)).cast("int")
    return sizes.select(
        "partition_id", "n", F.explode(F.sequence(F.lit(0), n_batches - 1)).alias("batch_no")
    ).select(
        "partition_id",
        "batch_no",
        F.least(F.lit(batch_size).cast("long"), F.col("n") - F.col("batch_no") * batch_size).cast("int").alias("n_rows"),
    )


def insert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    properties: dict[str, str] | None = None,
) -> int:
    """Append rows to ``table`` over JDBC in batches of ``batch_size``; returns the rows written.

    The table is never truncated.  The row count is observed during the write, not by a second
    read.  A failed batch raises and fails the job.
    """
    obs = Observation("jdbc_insert")
    observed = df.select(*TICK_COLUMNS).observe(obs, F.count(F.lit(1)).alias("n_rows"))
    observed.write.mode("append").option("batchsize", str(batch_size)).jdbc(
        url, validate_table_name(table), properties=properties or {}
    )
    return int(obs.get["n_rows"])
