"""Pack documents' tokens into training windows of a fixed length with as little padding as possible."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import grouped_ranges, map_batches, stored
from tickflow.llm.ranks import with_rank
from tickflow.llm.tokens import default_tokenizer, encoder, text_blocks
from tickflow.tables import read_table

Plan = list[tuple[int, list[tuple[int, int]]]]

PIECES = "doc_id long, start long, length int, ids binary, doc_tokens long"
#: Ids that go to Spark in one batch.
BATCH_IDS = 1 << 24


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without exceeding it.

    Bit s of an integer says whether the lengths seen so far can sum to s.  Going back through the
    integers, one per length, recovers how often each length is used.
    """
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((k for k in counts if k <= room and counts[k]), reverse=True):
        before = reached
        for _ in range(min(counts[length], room // length)):
            grown = (reached | reached << length) & mask
            if grown == reached:
                break
            reached = grown
        steps.append((length, before))
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        times = 0
        while not before >> total & 1:
            total, times = total - length, times + 1
        if times:
            used[length] = times
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> Plan:
    """Windows for ``counts`` pieces of each length: (number of windows, [(length, times in each)]).

    Minimum bin slack: every window starts with the longest piece left and is filled from the rest
    as closely as possible.  The same filling is repeated while enough pieces are left, so the plan's
    size depends on the number of different lengths and not on the number of pieces.
    """
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fill_window(rest, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        windows = min(left[k] // n for k, n in used.items())
        plan.append((windows, sorted(used.items(), reverse=True)))
        for k, n in used.items():
            left[k] -= n * windows
            if not left[k]:
                del left[k]
    return plan


class _Places:
    """Where the r-th piece of each length goes, as sorted arrays."""

    def __init__(self, plan: Plan):
        taken: dict[int, int] = {}
        rows, window = [], 0
        for windows, used in plan:
            offset = 0
            for length, times in used:
                first = taken.get(length, 0)
                rows.append((length, first, window, times, offset))
                taken[length] = first + windows * times
                offset += length * times
            window += windows
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.window, self.times, self.offset = table.T
        self.key = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 44) + rank

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.key, self._key(length, rank), "right") - 1
        at, within = np.divmod(rank - self.first[row], self.times[row])
        return self.window[row] + at, self.offset[row] + within * length


def token_pieces(
    docs: DataFrame, *, tokenizer: str, end_id: int, capacity: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` ids: one row per piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            for block in text_blocks(texts):
                ids, sizes = encoder(tokenizer).encode(texts[block])
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4", copy=False)
                pieces = sizes // capacity + 1
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = grouped_ranges(np.zeros_like(pieces), pieces) * capacity
                length = np.minimum(sizes[doc] + 1 - start, capacity)
                ends = np.cumsum(length)
                step = max(1, BATCH_IDS // capacity)
                for some in (slice(i, i + step) for i in range(0, len(doc), step)):
                    first = ends[some][0] - length[some][0]
                    edges = np.append(0, ends[some] - first).astype(np.int32) * np.int32(4)
                    data = pa.py_buffer(ids[first : ends[some][-1]].tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [
                            names.take(pa.array(doc[some] + block.start)),
                            pa.array(start[some]),
                            pa.array(length[some].astype(np.int32)),
                            pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), data]),
                            pa.array(sizes[doc[some]] + 1),
                        ],
                        names=["doc_id", "start", "length", "ids", "doc_tokens"],
                    )

    return map_batches(docs.select(F.col(doc_id).cast("long"), text), cut, PIECES)


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Place every document's tokens in windows of ``capacity`` ids: one row per piece.

    Pieces of full length fill a window each; the remainders are packed by minimum bin slack over
    their exact length histogram, at most ``capacity`` rows on Spark's driver at any input size.
    Columns: doc_id, start (ids of the document before the piece), length, ids (4 bytes each, lowest
    first), doc_tokens (with the end id), sequence_id, offset (in the window, without gaps from 0).
    ``token_windows`` puts the pieces of each window together.

    A null or empty text is the end id alone; repeated rows and null ids are packed like any others;
    an empty table gives no rows.  Other columns are ignored.
    """
    cut = token_pieces(docs, tokenizer=tokenizer, end_id=end_id, capacity=capacity, doc_id=doc_id, text=text)
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", "start", F.crc32("ids")), 11) / F.lit(float(2**53))
    pieces = stored(cut.withColumn("__spread", spread), "token-pieces", compression="zstd")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _Places(plan_windows(counts, capacity))
    ranked = with_rank(pieces, ["length"], "__spread", ["doc_id", "start", "ids", "doc_tokens"], "__rank", "__all")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            window, offset = places.of(length, batch.column("__rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(window), pa.array(offset)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    kept = ranked.select("doc_id", "start", "length", "ids", "doc_tokens", "__rank")
    return map_batches(kept, place, PIECES + ", sequence_id long, offset long")


def token_windows(pieces: DataFrame) -> DataFrame:
    """The windows that ``pack_documents`` planned, one row each: sequence_id, n_ids and ids.

    ``ids`` holds the window's ids one after the other, 4 bytes each, lowest first; a window that no
    piece could fill up is shorter than the others.
    """
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_ids"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, each document ended by id 1."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer=default_tokenizer(), end_id=1)
    return packed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
