"""Count tokens exactly: a histogram of encoded lengths that answers for every context limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.common import map_batches
from tickflow.llm.tokens import default_tokenizer, encoder, text_blocks
from tickflow.tables import read_table


def length_histogram(docs: DataFrame, *, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per encoded length that occurs, with sums over the documents at least that long.

    Columns: n_tokens; n_docs of that length; docs_at_least and tokens_at_least; truncated_tokens,
    the total if every document is cut to n_tokens; quantile, the share of documents up to that
    length.  A null text has no tokens; an empty table gives no rows; other columns are ignored.
    """

    def measure(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for block in text_blocks(texts):
                yield pa.RecordBatch.from_arrays([pa.array(encoder(tokenizer).encode(texts[block])[1])], names=["n_tokens"])

    lengths = map_batches(docs.select(F.col(text).cast("string")), measure, "n_tokens long")
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    # Only as many rows as there are different lengths meet here, however many documents there are.
    longer = Window.orderBy(F.desc("n_tokens"))
    every = F.sum("n_docs").over(Window.partitionBy())
    sums = counts.withColumns({
        "docs_at_least": F.sum("n_docs").over(longer),
        "tokens_at_least": F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer),
        "__tokens": F.sum(F.col("n_docs") * F.col("n_tokens")).over(Window.partitionBy()),
        "__docs": every,
    })
    cut = F.col("__tokens") - F.col("tokens_at_least") + F.col("docs_at_least") * F.col("n_tokens")
    return sums.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least", cut.alias("truncated_tokens"),
        ((F.col("__docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("__docs")).alias("quantile"),
    )


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length histogram of all documents."""
    return length_histogram(read_table(spark, tables_dir, "documents"), tokenizer=default_tokenizer())
