"""Byte-level BPE: encode texts by replaying merges over all their words at once, and decode ids."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import map_batches
from tickflow.llm.tokens import PieceEncoder, text_blocks
from tickflow.tables import read_table

#: The file of the default vocabulary's ranks in the folder that TOKENIZER_DIR names.
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
#: Bytes of words that are merged together, for bounded memory.
REPLAY_BYTES = 300_000


def default_ranks() -> str:
    """Path of the default file of ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and rank; the rank is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Merges the bytes of many words into tokens, one rank after the other.

    An index lists, for every pair of neighbours that makes a token, the places where it stands in
    any word.  The lowest rank is taken from it, merged at all its places, and only the pairs with
    the new token's neighbours are entered anew.  Each word thus goes through the same merges as if
    its lowest pair, the leftmost of equals, were merged until none is left.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self._pairs[left << 32 | right] = rank
        self._byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words one after the other, and the number of ids of each word."""
        coded, found = [word.encode() for word in words], []
        start = size = 0
        for i, word in enumerate(coded):
            size += len(word)
            if size >= REPLAY_BYTES or i + 1 == len(coded):
                found.append(self._replay(coded[start : i + 1]))
                start, size = i + 1, 0
        ids, sizes = zip(*found) if found else ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return np.concatenate(ids), np.concatenate(sizes)

    def _replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A word that is a token as a whole needs no merges.
        whole = [self._ranks.get(word) for word in words]
        parts = [word if rank is None else b"\0" for word, rank in zip(words, whole)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        data = np.frombuffer(b"".join(parts), np.uint8)
        n = len(data)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1], before[np.append(0, ends[:-1])] = -1, -1
        rank = np.where(after >= 0, self._byte_pairs[data, np.append(data[1:], 0)], -1)
        at = np.flatnonzero(rank >= 0)
        at = at[np.argsort(rank[at], kind="stable")]
        present, starts = np.unique(rank[at], return_index=True)
        places = {r: some.tolist() for r, some in zip(present.tolist(), np.split(at, starts[1:]))}
        symbols = np.array(_merge(self._bytes[data].tolist(), after.tolist(), before.tolist(), places, self._pairs))
        first = np.append(0, ends[:-1])
        symbols[first] = np.where([rank is None for rank in whole], symbols[first], [rank or 0 for rank in whole])
        left = symbols >= 0
        return symbols[left], np.add.reduceat(left, first, dtype=np.int64)


def _merge(
    symbols: list[int], after: list[int], before: list[int], places: dict[int, list[int]], pairs: dict[int, int]
) -> list[int]:
    """Apply all merges; a symbol that became part of the one before it is -1 afterwards.

    ``after`` and ``before`` link each symbol to its neighbours in the same word (-1: none) and
    ``places`` is the index: where the left half of each rank's pair stands.
    """
    waiting = sorted(places)
    while waiting:
        rank = heappop(waiting)
        here = sorted(places.pop(rank))
        for n, i in enumerate(here):
            j = after[i]
            if j < 0 or symbols[i] < 0 or pairs.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # An earlier merge took one of the two.
            symbols[i], symbols[j] = rank, -1
            lowest = rank
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                new = pairs.get(rank << 32 | symbols[k])
                if new is not None:
                    lowest = min(lowest, new)
                    if new in places:
                        places[new].append(i)
                    else:
                        places[new] = [i]
                        heappush(waiting, new)
            k = before[i]
            if k >= 0:
                new = pairs.get(symbols[k] << 32 | rank)
                if new is not None:
                    lowest = min(lowest, new)
                    if new in places:
                        places[new].append(k)
                    else:
                        places[new] = [k]
                        heappush(waiting, new)
            if lowest < rank:  # The new pair comes before this rank's other places.
                if n + 1 < len(here):
                    places[rank] = here[n + 1 :]
                    heappush(waiting, rank)
                break
    return symbols


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(MergeReplay(read_ranks(path)).word_ids)


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def _binary(data: bytes, ends: np.ndarray) -> pa.Array:
    """The slices of ``data`` up to each end as a column."""
    edges = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(data)]).cast(pa.binary())


def with_token_ids(
    docs: DataFrame, *, ranks: str, text: str = "text", column: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or only its columns ``keep``) with the ids of each text in ``column``, 4 bytes each, lowest first.

    ``ranks`` is the path of a file of token ranks.  Special tokens are ordinary text.  A null or
    empty text has no ids; an existing column of that name is replaced; an empty table gives no rows.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for block in text_blocks(texts):
                ids, sizes = _encoder(ranks).encode(texts[block])
                others = batch.slice(block.start, block.stop - block.start).columns[:-1]
                coded = _binary(ids.astype("<u4", copy=False).tobytes(), 4 * np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays([*others, coded], names=[*kept, column])

    chosen = docs.select(*kept, F.col(text).cast("string").alias("__text"))
    return map_batches(chosen, encode, docs.select(*kept).schema.add(column, "binary"))


def with_decoded_bytes(
    docs: DataFrame, *, ranks: str, ids: str = "token_ids", column: str = "decoded", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or only its columns ``keep``) with the bytes that the ids stand for in ``column``.

    The inverse of ``with_token_ids``.  Null ids stand for no bytes; an id outside the vocabulary
    fails the job.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks).__getitem__
        for batch in batches:
            coded = batch.column(batch.num_columns - 1).to_pylist()
            texts = pa.array([b"".join(map(token, np.frombuffer(c or b"", "<u4").tolist())) for c in coded], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*kept, column])

    chosen = docs.select(*kept, F.col(ids).alias("__ids"))
    return map_batches(chosen, decode, docs.select(*kept).schema.add(column, "binary"))


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of what they decode to."""
    ranks = default_ranks()
    coded = with_token_ids(read_table(spark, tables_dir, "documents"), ranks=ranks, keep=["doc_id"])
    return with_decoded_bytes(coded, ranks=ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
