"""Turn a folder of raw document tables into packed training windows, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import shared_path
from tickflow.llm.decontamination import benchmark_phrases
from tickflow.llm.packing import pack_documents, token_windows
from tickflow.llm.quality import fit_quality_model, with_quality_score
from tickflow.llm.similar_sets import similar_documents
from tickflow.llm.suffix_merge import remove_repeated_bytes
from tickflow.llm.tokens import default_tokenizer
from tickflow.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the classifier gives a chance of 0.3 or more to be good."""
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = with_quality_score(docs, model, column="__score")
    return scored.where("__score >= 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word shingles overlap by 80 percent."""
    groups = similar_documents(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take 200-byte strings that an earlier document has too out of the texts; drop texts left blank."""
    left = remove_repeated_bytes(docs, window=200, keep=tuple(docs.columns), whole_characters=True)
    changed = F.size("removed_spans") > 0
    return _with_text(docs, left.withColumn("__text", F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text"))))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a ten-word phrase of the benchmark."""
    found = benchmark_phrases(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hit_spans") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Windows of 2048 tokens with the remaining documents, each ended by the end-of-text id."""
    return token_windows(pack_documents(docs, tokenizer=default_tokenizer(), end_id=50256))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the new text and its length, without rows that lost all their text."""
    lost = (F.trim("__text") == "") & (F.size("removed_spans") > 0)
    new = {"text": F.col("__text"), "n_chars": F.length("__text").cast("long")}
    return changed.where(~F.coalesce(lost, F.lit(False))).select(
        *(new[c].alias(c) if c in new else F.col(c) for c in docs.columns)
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("benchmark", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet and read again.

    Returns the training windows: sequence_id, n_ids and ids.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
