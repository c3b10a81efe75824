"""Token files: a corpus's ids in document order, compressed and searchable without decoding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.common import id_array, id_column, map_batches, shared_path, shuffle_partitions
from tickflow.llm.tokens import default_tokenizer, encoder, text_blocks
from tickflow.llm.wavelet import WaveletMatrix
from tickflow.tables import read_table

BLOCKS = "shard int, block int, n_ids long, doc_ids binary, sizes binary, ids binary"


def write_token_files(
    docs: DataFrame, path: str, *, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write each document's ids and ``end_id``, in ascending order of document id, to ``path``.

    The files are Parquet.  Each holds one shard, a range of document ids, as rows of some hundred
    thousand ids; ``ids`` is a wavelet matrix that gives single ids, counts and occurrences.

    A null text is empty; rows with a null id come first; repeated ids stand next to each other; an
    empty table gives files without rows.  Other columns are ignored.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange(partitions, "doc_id")
        .sortWithinPartitions("doc_id")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            names, texts = id_array(batch.column(0)), [t or "" for t in batch.column(1).to_pylist()]
            for block in text_blocks(texts, 2_000_000):
                ids, sizes = encoder(tokenizer).encode(texts[block])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                row = {
                    "shard": shard, "block": number, "n_ids": len(ids),
                    "doc_ids": names[block].astype("<i8").tobytes(), "sizes": (sizes + 1).astype("<i8").tobytes(),
                    "ids": WaveletMatrix.build(ids).to_bytes(),
                }
                number += 1
                yield pa.RecordBatch.from_pylist(
                    [row],
                    pa.schema(
                        [("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.binary()),
                         ("sizes", pa.binary()), ("ids", pa.binary())]
                    ),
                )

    map_batches(ordered, encode, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    files = spark.read.schema(BLOCKS).parquet(path)
    sizes = files.select("shard", "block", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n_ids").over(before.orderBy("shard")), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select("shard", earlier.alias("shard_start"))
    in_shard = F.coalesce(F.sum("n_ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0))
    starts = sizes.withColumn("block_start", in_shard).join(shards, "shard")
    starts = starts.select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["ids"]).symbols().astype("<u4")
                size = np.frombuffer(row["sizes"], "<i8")
                ends = np.cumsum(size)
                sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(size.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(size), row["shard"], np.int32)),
                        pa.array(np.full(len(size), row["block"], np.int32)),
                        id_column(np.frombuffer(row["doc_ids"], "<i8")),
                        pa.array(ends - size), pa.array(size), pa.array(sums, pa.int64()),
                    ],
                    names=["shard", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    schema = "shard int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    documents = map_batches(files.select("shard", "block", "doc_ids", "sizes", "ids"), decode, schema)
    return documents.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files, each ended by id 2, and read back from them."""
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer=default_tokenizer(), end_id=2)
    return read_token_files(spark, path)
