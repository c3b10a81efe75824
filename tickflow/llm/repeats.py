"""Find stretches that occur in several documents, without sorting all of the corpus together.

Both repeat finders (bytes and words) work in the same five steps.  Documents are dealt into chunks.
Every window of a document is represented by an anchor, the short gram inside it with the smallest
hash, so equal windows have equal anchors.  (1) Chunks send the hashes of their anchors to buckets;
(2) buckets report the anchors that several chunks have; (3) chunks send only the stretches around
those to buckets; (4) each bucket finds, for every window, whether a document with a smaller id has
it too; (5) chunks put the answers together.  Equal stretches within a chunk are sent once, for the
smallest id, so a passage that very many documents share reaches a bucket once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import grouped_ranges, id_array, shuffle_partitions, text_bytes
from tickflow.llm.words import mixed
from tickflow.session import ship_package

#: A key holds the number of an anchor's bucket above so many bits of its hash.
_BUCKET = np.uint64(40)
_LOW = np.uint64((1 << 40) - 1)
#: An odd multiplier for each power of two.
_MIX = np.random.default_rng(7).integers(1, 2**63, 63, dtype=np.uint64) | np.uint64(1)
#: Symbols that are hashed together; bounds a task's memory, though a longer document stays whole.
BLOCK_SYMBOLS = 500_000

#: A bucket's segments of one chunk as ``decode`` gives them, in sorted order, and their document ids.
Segments = tuple[object, np.ndarray]


def gram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive 64-bit values, built up from powers of two."""
    power, size, level, done, total = values, 1, 0, None, 0
    while True:
        if length & size:
            if done is None:
                done = power
            else:
                n = len(values) - total - size + 1
                done = done[:n] * _MIX[level] + power[total : total + n]
            total += size
        if total == length:
            return mixed(done)
        power = power[: len(power) - size] * _MIX[level] + power[size:]
        size, level = size * 2, level + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: ``window`` symbols, represented by ``gram`` of them.

    ``symbols`` turns a text into an array, ``hashes`` that array into 64-bit values, and ``resolve``
    answers for the segments of a bucket (one entry per chunk) which of their windows also start in a
    document with a smaller id: one flag per window, in the segments' order.  ``join`` gives what is
    left of a text without the symbols that repeats cover.
    """

    window: int
    gram: int
    symbols: Callable[[bytes], np.ndarray]
    hashes: Callable[[np.ndarray], np.ndarray]
    resolve: Callable[[list[Segments], int], list[np.ndarray]]
    join: Callable[[bytes, np.ndarray, np.ndarray], bytes]


class _Chunk:
    """The documents of one chunk in a fixed order, and the runs of windows that share an anchor."""

    def __init__(self, table: pa.Table, kind: Repeats, buckets: int, text: str):
        ids, texts = id_array(table["__id"].combine_chunks()), text_bytes(table[text])
        self.order = order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids, self.texts = ids[order], [texts[i] for i in order]
        self.sequences = [kind.symbols(text) for text in self.texts]
        self.kind, self.buckets = kind, buckets
        parts, first, size = [], 0, 0
        for i, sequence in enumerate(self.sequences):
            size += len(sequence)
            if size >= BLOCK_SYMBOLS or i == len(self.sequences) - 1:
                parts.append(self._runs(first, i + 1))
                first, size = i + 1, 0
        self.buffer = b"".join(self.sequences)
        self.first = np.cumsum([0, *map(len, self.sequences)])
        joined = [np.concatenate(column) for column in zip(*parts)]
        self.doc, self.start, self.end, self.key = joined

    def _runs(self, first: int, last: int) -> tuple[np.ndarray, ...]:
        window, gram = self.kind.window, self.kind.gram
        sizes = np.array([len(s) for s in self.sequences[first:last]])
        n, none = int(sizes.sum()), np.zeros(0, np.int64)
        if n < window:
            return none, none, none, none.astype(np.uint64)
        hashes = gram_hashes(self.kind.hashes(np.concatenate(self.sequences[first:last])), gram)
        place = np.arange(len(hashes), dtype=np.uint64)
        ranked = hashes & ~np.uint64(0xFFFFFFFF) | place
        at = (sliding_minimum(ranked, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # A window must end in the document it starts in.
        offsets = np.cumsum(sizes) - sizes
        inside = np.maximum(sizes - window + 1, 0)
        valid = np.zeros(len(at), bool)
        valid[grouped_ranges(offsets, inside)] = True
        at[~valid] = -1
        start = np.flatnonzero(np.diff(at, prepend=-2))
        end = np.append(start[1:], len(at))
        real = at[start] >= 0
        start, end = start[real], end[real]
        doc = np.searchsorted(offsets + sizes, start, "right")
        found = hashes[at[start]]
        bucket = (found >> _BUCKET) % np.uint64(self.buckets)
        return doc + first, start - offsets[doc], end - offsets[doc], bucket << _BUCKET | found & _LOW

    def shared(self, others: list[tuple[int, bytes]]) -> np.ndarray:
        """Which runs have an anchor that another document has: in this chunk, or as buckets report."""
        # Runs are in document order, so a stable sort keeps each anchor's documents in order.
        order = np.argsort(self.key, kind="stable")
        key, doc = self.key[order], self.doc[order]
        first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
        last = np.append(first[1:], len(key)) - 1
        reported = np.sort(np.concatenate(
            [np.zeros(0, np.uint64), *(np.uint64(b) << _BUCKET | unpacked(data) for b, data in others)]
        ))
        found = np.empty(len(key), bool)
        found[order] = np.repeat((doc[first] != doc[last]) | holds(reported, key[first]), last - first + 1)
        return found

    def segments(self, others: list[tuple[int, bytes]]):
        """Per bucket, the different stretches under shared anchors in sorted order, and each one's runs."""
        window = self.kind.window
        found: dict[int, dict[bytes, list[int]]] = {}
        rows = np.flatnonzero(self.shared(others))
        width = len(self.buffer) // int(self.first[-1]) if self.first[-1] else 1
        begin, end = self.first[self.doc[rows]] + self.start[rows], self.first[self.doc[rows]] + self.end[rows]
        buffer = self.buffer
        for row, start, stop, bucket in zip(
            rows.tolist(), (begin * width).tolist(), ((end + window - 1) * width).tolist(),
            (self.key[rows] >> _BUCKET).tolist(),
        ):
            some = found.get(bucket)
            if some is None:
                some = found[bucket] = {}
            stretch = buffer[start:stop]
            runs = some.get(stretch)
            if runs is None:
                some[stretch] = [row]
            else:
                runs.append(row)
        return {bucket: sorted(some.items()) for bucket, some in sorted(found.items())}


def holds(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the sorted ``values`` hold each of ``wanted``."""
    if not len(values):
        return np.zeros(len(wanted), bool)
    return values[np.minimum(np.searchsorted(values, wanted), len(values) - 1)] == wanted


def packed(values: np.ndarray) -> bytes:
    """The low 40 bits of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view("<u8")


MESSAGE = "chunk int, bucket int, part int, data binary, ids binary"
_MESSAGE = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("part", pa.int32()), ("data", pa.binary()), ("ids", pa.binary())])


def _messages(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_MESSAGE.names, row)) for row in rows], _MESSAGE)


def without_repeats(
    docs: DataFrame, kind: Repeats, encode: Callable, decode: Callable, keep: list[str], chunk_bytes: int = 12_000_000
) -> DataFrame:
    """Columns ``keep`` of ``docs`` (doc_id, text) and what is left of each text without its repeats.

    New columns: n_symbols, removed_spans (start, end; in symbols) and kept, the remaining symbols
    as ``kind.join`` puts them together.  ``encode`` and ``decode`` turn a bucket's sorted segments
    into bytes and back.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in keep if c not in ("n_symbols", "removed_spans", "kept")]
    # A text that is kept anyway isn't sent to the tasks a second time.
    text = "text" if "text" in keep and dict(docs.dtypes).get("text") == "string" else "__text"
    texts = [] if text == "text" else [F.col("text").cast("string").alias(text)]
    rows = docs.select(*keep, F.col("doc_id").cast("long").alias("__id"), *texts)
    schema = docs.select(
        *keep, F.lit(0).cast("long").alias("n_symbols"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("removed_spans"),
        F.lit(b"").alias("kept"),
    ).schema
    total = rows.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    chunks = int(max(total // chunk_bytes + 1, min(shuffle_partitions(docs.sparkSession), total // 1_000_000 + 1)))
    buckets = chunks
    dealt = rows.withColumn("__chunk", F.pmod(F.xxhash64("__id", F.octet_length(text)), F.lit(chunks)).cast("int"))

    def send_anchors(table: pa.Table) -> pa.Table:
        keys = np.unique(_Chunk(table, kind, buckets, text).key)
        cuts = np.searchsorted(keys >> _BUCKET, np.arange(buckets + 1))
        chunk = table["__chunk"][0].as_py()
        return _messages(
            [(chunk, b, 0, packed(keys[cuts[b] : cuts[b + 1]]), None) for b in range(buckets) if cuts[b] < cuts[b + 1]]
        )

    def report_shared(table: pa.Table) -> pa.Table:
        sent = [unpacked(data) for data in table["data"].to_pylist()]
        every, bucket = np.sort(np.concatenate(sent)), table["bucket"][0].as_py()
        again = every[1:][every[1:] == every[:-1]]
        values = again[np.diff(again, prepend=~again[:1]) != 0]
        return _messages(
            [(c, bucket, 0, packed(own[holds(values, own)]), None) for c, own in zip(table["chunk"].to_pylist(), sent)]
        )

    def reported(messages: pa.Table, part: int) -> list[tuple[int, bytes]]:
        return [(m["bucket"], m["data"]) for m in messages.to_pylist() if m["part"] == part]

    def send_segments(table: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = _Chunk(table, kind, buckets, text)
        rows = []
        for bucket, some in chunk.segments(reported(messages, 0)).items():
            ids = chunk.ids[chunk.doc[[runs[0] for _, runs in some]]]
            rows.append((table["__chunk"][0].as_py(), bucket, 0, encode([s for s, _ in some]), ids.tobytes()))
        return _messages(rows)

    def answer(table: pa.Table) -> pa.Table:
        messages = sorted(table.to_pylist(), key=lambda m: m["chunk"])
        segments = [(decode(m["data"]), np.frombuffer(m["ids"], np.int64)) for m in messages]
        flags = kind.resolve(segments, kind.window)
        return _messages(
            [(m["chunk"], m["bucket"], 1, np.packbits(own).tobytes(), None) for m, own in zip(messages, flags)]
        )

    def put_together(table: pa.Table, messages: pa.Table) -> pa.Table:
        chunk = _Chunk(table, kind, buckets, text)
        answers = dict(reported(messages, 1))
        window = kind.window
        change = np.zeros(int(chunk.first[-1]) + 1, np.int32)
        begin, count = chunk.first[chunk.doc] + chunk.start, chunk.end - chunk.start
        for bucket, some in chunk.segments(reported(messages, 0)).items():
            times = np.fromiter((len(runs) for _, runs in some), np.int64, len(some))
            rows = np.fromiter((row for _, runs in some for row in runs), np.int64, int(times.sum()))
            first = rows[np.cumsum(times) - times]
            smallest = np.repeat(chunk.ids[chunk.doc[first]], times)
            later = chunk.ids[chunk.doc[rows]] > smallest
            np.add.at(change, begin[rows[later]], 1)
            np.add.at(change, begin[rows[later]] + count[rows[later]] + window - 1, -1)
            # The smallest id of the chunk has the windows that the bucket reports.
            bits = np.unpackbits(np.frombuffer(answers[bucket], np.uint8), count=int(count[first].sum()))
            flags = np.cumsum(count[first]) - count[first]
            segment = np.repeat(np.arange(len(some)), times)[~later]
            own = bits[grouped_ranges(flags[segment], count[first][segment])].astype(bool)
            hit = grouped_ranges(begin[rows[~later]], count[rows[~later]])[own]
            np.add.at(change, hit, 1)
            np.add.at(change, hit + window, -1)
        hits = np.cumsum(change, dtype=change.dtype, out=change)[:-1] > 0
        del change
        covered = [hits[a:b] for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist())]
        edges = [np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2) for hit in covered]
        spans = [[{"start": a, "end": b} for a, b in pairs.tolist()] for pairs in edges]
        result = table.select(keep).take(pa.array(chunk.order, pa.int64()))
        left = [kind.join(whole, s, hit) for whole, s, hit in zip(chunk.texts, chunk.sequences, covered)]
        for name, values, form in (
            ("n_symbols", list(map(len, chunk.sequences)), pa.int64()),
            ("removed_spans", spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("kept", left, pa.binary()),
        ):
            result = result.append_column(name, pa.array(values, form))
        return result

    by_chunk = dealt.groupBy("__chunk")
    anchors = by_chunk.applyInArrow(send_anchors, MESSAGE)
    shared = anchors.groupBy("bucket").applyInArrow(report_shared, MESSAGE)
    segments = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(send_segments, MESSAGE)
    answers = segments.groupBy("bucket").applyInArrow(answer, MESSAGE)
    return by_chunk.cogroup(shared.union(answers).groupBy("chunk")).applyInArrow(put_together, schema)


def least_by_hash(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each entry, the smallest id among the entries with an equal hash."""
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    least = np.empty_like(ids)
    least[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1] if len(ids) else ids
    return least
