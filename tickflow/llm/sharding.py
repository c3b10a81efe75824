"""Deal documents into shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.ranks import with_rank
from tickflow.tables import read_table


def interleave_by_source(
    rows: DataFrame, n_shards: int, *, source: str = "source", order_by: tuple[str, ...] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``: proportional stratified interleaving of the sources.

    Rows are shuffled by a seeded hash of ``order_by`` and ranked within their source; rank over
    source size is a row's place between 0 and 1.  All rows sorted by that place hold every source
    in proportion in any stretch, so cutting them into ``n_shards`` equal stretches gives shards
    whose row counts differ by at most one and whose mixtures match.  ``slot`` numbers a shard's
    rows from 0 without gaps.

    A null source is a source of its own; repeated rows and null ids are dealt out like any others;
    an empty table gives an empty result.  Existing columns named ``shard`` or ``slot`` are replaced.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *order_by), 11) / F.lit(float(2**53))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(
        *kept,
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("__source"),
        hashed.alias("__shuffled"),
    )
    ranked = with_rank(keyed, ["__source"], "__shuffled", list(order_by), "__rank", "__source_rows")
    placed = ranked.withColumn("__place", (F.col("__rank") + 0.5) / F.col("__source_rows"))
    ordered = with_rank(placed, [], "__place", ["__source", *order_by], "__at", "__all")
    exact = F.expr(f"__at * {n_shards}L div __all")
    first = F.expr(f"(__shard * __all + {n_shards - 1}L) div {n_shards}L")
    return ordered.withColumn("__shard", exact).select(
        *kept, F.col("__shard").cast("int").alias("shard"), (F.col("__at") - first).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard of eight, its slot there, its size and its text's checksum."""
    text = F.col("text")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleave_by_source(rows, 8, order_by=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
