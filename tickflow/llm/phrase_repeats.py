"""Remove passages of words that repeat earlier documents, found by searching FM-indexes."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import grouped_ranges
from tickflow.llm.fm_index import FMIndex
from tickflow.llm.repeats import Repeats, Segments, without_repeats
from tickflow.llm.words import word_hashes
from tickflow.tables import read_table


def _encode(stretches: list[bytes]) -> bytes:
    lengths = np.fromiter(map(len, stretches), "<u4", len(stretches))
    head = np.array([len(lengths)], "<u4").tobytes() + lengths.tobytes()
    return zstandard.ZstdCompressor(level=1).compress(head + b"".join(stretches))


def _decode(data: bytes) -> list[bytes]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    ends = np.cumsum(np.frombuffer(raw, "<u4", n, 4)) + 4 + 4 * n
    return [raw[a:b] for a, b in zip([4 + 4 * n, *ends[:-1].tolist()], ends.tolist())]


def earlier_passages(segments: list[Segments], window: int) -> list[np.ndarray]:
    """Which windows of the segments also start in a document with a smaller id.

    The different stretches of the bucket make up one FM-index.  Searching it backwards for a window
    gives the range of all suffixes that start with it, and so the smallest id among them.  The search
    ends early where only the window's own place is left.
    """
    numbers: dict[bytes, int] = {}
    owners = [np.array([numbers.setdefault(s, len(numbers)) for s in stretches]) for stretches, _ in segments]
    least = np.full(len(numbers), np.iinfo(np.int64).max)
    for own, (_, ids) in zip(owners, segments):
        np.minimum.at(least, own, ids)
    lengths = np.fromiter(map(len, numbers), np.int64, len(numbers)) // 8
    words, symbols = np.unique(np.frombuffer(b"".join(numbers), np.uint64), return_inverse=True)
    placed = np.cumsum(lengths + 1) - lengths - 1
    sequence = np.full(int((lengths + 1).sum()), len(words) + 1)
    sequence[grouped_ranges(placed, lengths)] = symbols + 1
    index = FMIndex(sequence, depth=window + 1)
    counts = lengths - window + 1
    starts = grouped_ranges(placed, counts)
    smallest = np.empty(len(starts), np.int64)
    stretch = np.repeat(np.arange(len(lengths)), lengths + 1)
    by_suffix = least[np.append(stretch, 0)[index.order]]
    for part in range(0, len(starts), 200_000):
        some = starts[part : part + 200_000]
        low, high = index.search(np.lib.stride_tricks.sliding_window_view(sequence, window)[some], own=True)
        low, first, back = np.unique(low, return_index=True, return_inverse=True)
        edges = np.stack([low, high[first]], axis=1).ravel()
        smallest[part : part + 200_000] = np.minimum.reduceat(np.append(by_suffix, 0), edges)[::2][back]
    before = np.cumsum(counts) - counts
    return [
        smallest[grouped_ranges(before[own], counts[own])] < np.repeat(ids, counts[own])
        for own, (_, ids) in zip(owners, segments)
    ]


def remove_repeated_passages(docs: DataFrame, *, window: int = 13, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Take out of each text every word that ``window`` consecutive words of an earlier document cover.

    Words stand between ASCII white space and are compared by 64-bit hashes; earlier means a smaller
    doc_id; all windows are judged on the texts as given.  Returns the columns ``keep`` with n_symbols
    (words), removed_spans (in words) and kept, the remaining words joined by single spaces, in UTF-8.

    A null text has no words; a null doc_id comes before all others; rows with equal ids don't remove
    each other's words; an empty table gives no rows.
    """

    def join(text: bytes, symbols: np.ndarray, hit: np.ndarray) -> bytes:
        words = text.split()
        return b" ".join([words[i] for i in np.flatnonzero(~hit).tolist()] if hit.any() else words)

    kind = Repeats(
        window, (window - 1) // 2, word_hashes, lambda values: values, earlier_passages, join,
    )
    return without_repeats(docs, kind, _encode, _decode, list(keep))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 13-word passages of earlier ones."""
    found = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", F.col("n_symbols").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )
