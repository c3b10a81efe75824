"""Find the words of training documents that repeat phrases of evaluation benchmarks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import checkpointed, grouped_ranges, map_batches, text_bytes
from tickflow.llm.fm_index import FMIndex
from tickflow.tables import read_table

#: Bytes of benchmark text that a task searches for at once.
BLOCK_BYTES = 4_000_000
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Phrases:
    """Windows of ``window`` consecutive words of the items, and the items each window is from."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(WORD_BYTES).split()]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start : start + window]), set()).update([name] if name is not None else [])
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for length in sorted({len(phrase) for phrase in owners}):
            some = [phrase for phrase in owners if len(phrase) == length]
            self.by_length[length] = np.array(some, np.int64), [owners[phrase] for phrase in some]


def _occurrences(texts: list[bytes], phrases: Phrases):
    """Word counts of the texts, and (first word among all texts' words, length, items) of each occurrence."""
    words = [text.translate(WORD_BYTES).split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    get = phrases.numbers.get
    symbols = np.concatenate(
        [np.zeros(0, np.int64), *(np.fromiter(map(get, some, repeat(0)), np.int64, len(some)) for some in words)]
    )
    # Only stretches of benchmark words within one document can hold a phrase.
    ends = np.cumsum(counts)
    edge = np.diff(np.concatenate([[False], symbols > 0, [False]]).astype(np.int8))
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = np.setdiff1d(ends[:-1], np.concatenate([starts, stops]))
    cuts = cuts[(symbols[np.minimum(cuts, len(symbols) - 1)] > 0) & (cuts > 0) & (cuts < len(symbols))] if len(symbols) else cuts
    starts, stops = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([stops, cuts]))
    long = stops - starts >= min(phrases.by_length, default=1)
    starts, lengths = starts[long], (stops - starts)[long]
    found = []
    if len(starts) and phrases.by_length:
        placed = np.cumsum(lengths + 1) - lengths - 1
        sequence = np.full(int((lengths + 1).sum()), len(phrases.numbers) + 1)
        sequence[grouped_ranges(placed, lengths)] = symbols[grouped_ranges(starts, lengths)]
        index = FMIndex(sequence)
        for length, (rows, owners) in phrases.by_length.items():
            low, high = index.search(rows)
            which = np.repeat(np.arange(len(rows)), high - low)
            at = index.locate(grouped_ranges(low, high - low))
            run = np.searchsorted(placed, at, "right") - 1
            found.append((starts[run] + at - placed[run], length, [owners[i] for i in which.tolist()]))
    return counts, found


def benchmark_phrases(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, keep: list[str] | None = None
) -> DataFrame:
    """Add to ``docs`` (or only its columns ``keep``) what their ``text`` repeats of ``benchmark``.

    A phrase is ``window`` consecutive words of an item (item_id, text), or a shorter item as a whole;
    case and punctuation don't count.  Each task builds an FM-index of its documents' words and
    searches it for the phrases.  New columns: ``n_words``; ``hit_spans``, the maximal runs of words
    inside phrases (start, end); ``hit_items``, the items whose phrases occur, sorted as text.
    Existing columns of these names are replaced.

    A null or empty text has no words; items without words match nothing; an item with a null id
    still counts for the spans.  The benchmark is searched in blocks of a fixed size, so it may be
    of any length; each further block reads the documents' text again from a checkpoint.
    """
    added = ["n_words", "hit_spans", "hit_items"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    result = docs.select(
        *kept, F.col("text").cast("string").alias("__text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("hit_spans"),
        F.array().cast("array<string>").alias("hit_items"),
    )
    schema = result.schema
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).where("text is not null")
        items = part.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([(i, bytes(t)) for i, t in items], window))
        result = map_batches(checkpointed(result) if block else result, _search(phrases), schema)
    return result.drop("__text")


def _search(phrases):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = _occurrences(text_bytes(batch.column("__text")), phrases.value)
            first = np.cumsum(counts) - counts
            change = np.zeros(int(counts.sum()) + 1, np.int64)
            items = [set(known) for known in batch.column("hit_items").to_pylist()]
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                for span in spans:
                    change[first[i] + span["start"]] += 1
                    change[first[i] + span["end"]] -= 1
            for at, length, owners in found:
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                for doc, names in zip((np.searchsorted(first, at, "right") - 1).tolist(), owners):
                    items[doc] |= names
            covered = np.cumsum(change[:-1]) > 0
            edges = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
            begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            cuts = np.setdiff1d(first[(first > 0) & (first < len(covered))], np.concatenate([begin, end]))
            cuts = cuts[covered[cuts]]
            begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
            doc = np.searchsorted(first, begin, "right") - 1
            offsets = np.searchsorted(doc, np.arange(len(counts) + 1)).astype(np.int32)
            own = first[doc] if len(doc) else doc
            spans = pa.StructArray.from_arrays([pa.array(begin - own), pa.array(end - own)], fields=list(SPANS.value_type))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-3], pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), spans),
                    pa.array([sorted(names) for names in items], pa.list_(pa.string())),
                ],
                names=batch.schema.names,
            )

    return search


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten-word phrases of the benchmark, and of which items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = benchmark_phrases(docs, benchmark, keep=["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
