"""Remove text that repeats earlier documents byte for byte, by merging sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import grouped_ranges
from tickflow.llm.repeats import Repeats, Segments, gram_hashes, least_by_hash, without_repeats
from tickflow.tables import read_table

_BYTE_HASHES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)


def front_code(suffixes: list[bytes]) -> bytes:
    """Sorted different strings, each without the prefix it shares with the one before."""
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    wide = np.zeros((len(suffixes), int(lengths.max()) + 1), np.uint8)
    wide[np.repeat(np.arange(len(suffixes)), lengths), grouped_ranges(0 * lengths, lengths)] = np.frombuffer(
        b"".join(suffixes), np.uint8
    )
    shared = np.zeros(len(suffixes), np.int64)
    shared[1:] = np.minimum(np.argmax(wide[1:] != wide[:-1], axis=1), np.minimum(lengths[1:], lengths[:-1]))
    rest = b"".join([s[n:] for s, n in zip(suffixes, shared.tolist())])
    return np.concatenate([[len(suffixes)], shared, lengths]).astype("<u4").tobytes() + rest


def decode_front(data: bytes) -> tuple[list[bytes], list[int]]:
    """The strings, and how many bytes each shares with the one before."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    shared, lengths = (part.tolist() for part in np.frombuffer(data, "<u4", 2 * n, 4).reshape(2, n))
    suffixes, last, at = [], b"", 4 + 8 * n
    for common, length in zip(shared, lengths):
        last = last[:common] + data[at : at + length - common]
        at += length - common
        suffixes.append(last)
    return suffixes, shared


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs: (run, place in the run, bytes shared with the string before it).

    A loser tree keeps at each match the loser and how many bytes it shares with the winner.  Both
    sides of a later match then share a known prefix with the last output: the longer one is
    smaller, and only equally long ones are compared, from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    # A finished run shares -1 bytes with everything and so loses every match.
    heads = [run[0][0] if run[0] else b"" for run in runs] + [b""] * (width - len(runs))
    known = [0 if i < len(runs) and runs[i][0] else -1 for i in range(width)]
    places = [0] * width
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs that share equally many bytes with the last output."""
        x, y, n = heads[a], heads[b], known[a]
        if n < 0:
            return a, b
        if x == y:
            known[b] = len(x)
            return a, b
        most = min(len(x), len(y))
        while n < most and x[n] == y[n]:
            n += 1
        a_first = n == len(x) or (n < len(y) and x[n] < y[n])
        winner, loser = (a, b) if a_first else (b, a)
        known[loser] = n
        return winner, loser

    level = list(range(width))
    node = width
    while len(level) > 1:
        node //= 2
        following = []
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            if known[a] == known[b]:
                a, b = play(a, b)
            elif known[a] < known[b]:
                a, b = b, a
            losers[node + i // 2] = b
            following.append(a)
        level = following
    run = level[0]
    while known[run] >= 0:
        place = places[run]
        yield run, place, known[run]
        strings, shared = runs[run]
        places[run] = place = place + 1
        if place < len(strings):
            heads[run], known[run] = strings[place], shared[place]
        else:
            known[run] = -1
        node = (run + width) // 2
        while node:
            other = losers[node]
            mine, its = known[run], known[other]
            if mine == its:
                run, losers[node] = play(run, other)
            elif mine < its:
                losers[node], run = run, other
            node //= 2


def earlier_windows(segments: list[Segments], window: int) -> list[np.ndarray]:
    """Which windows of the segments also start in a document with a smaller id."""
    runs = [decoded for decoded, _ in segments]
    sizes = [len(strings) for strings, _ in runs]
    first = np.cumsum([0, *sizes])
    ids = np.concatenate([own for _, own in segments])
    different, number, owner, last = [], -1, np.empty(int(first[-1]), np.int64), -1
    for run, place, shared in merge_runs(runs):
        string = runs[run][0][place]
        if not (shared == len(string) == last):
            number += 1
            different.append(string)
        last = len(string)
        owner[first[run] + place] = number
    least = np.full(len(different), np.iinfo(np.int64).max)
    np.minimum.at(least, owner, ids)
    # Different stretches can still share some of their windows.
    lengths = np.fromiter(map(len, different), np.int64, len(different))
    counts, offsets = lengths - window + 1, np.cumsum(lengths) - lengths
    values = _BYTE_HASHES[np.frombuffer(b"".join(different), np.uint8)]
    hashes = gram_hashes(values, window)[grouped_ranges(offsets, counts)]
    smallest = least_by_hash(hashes, np.repeat(least, counts))
    starts = np.cumsum(counts) - counts
    flags = []
    for i, size in enumerate(sizes):
        own = owner[first[i] : first[i] + size]
        mine = np.repeat(ids[first[i] : first[i] + size], counts[own])
        flags.append(smallest[grouped_ranges(starts[own], counts[own])] < mine)
    return flags


def _without_cut_characters(data: np.ndarray, hit: np.ndarray) -> bytes:
    """The bytes left of a UTF-8 text, without the characters that a hit takes a part of."""
    character = np.cumsum(data & 0xC0 != 0x80) - 1
    gone = np.zeros(len(data), bool)
    gone[character[hit]] = True
    return data[~gone[character]].tobytes()


def remove_repeated_bytes(
    docs: DataFrame, *, window: int = 50, keep: tuple[str, ...] = ("doc_id",), whole_characters: bool = False
) -> DataFrame:
    """Take out of each text every byte that a ``window``-byte string of an earlier document covers.

    Earlier means a smaller doc_id; overlaps count, and all strings are judged on the texts as given.
    Returns the columns ``keep`` with n_symbols (bytes), removed_spans and kept, the remaining bytes,
    which can begin or end inside a character; with ``whole_characters`` the rest of such a character
    is left out of kept as well.

    Only strings that several documents may share are sorted: each chunk of documents sends them as
    a sorted, front-coded run, and a loser tree merges the runs of all chunks.

    A null text is empty; a null doc_id comes before all others; rows with equal ids don't remove
    each other's text; an empty table gives no rows.
    """

    def join(text: bytes, symbols: np.ndarray, hit: np.ndarray) -> bytes:
        if not hit.any():
            return text
        return _without_cut_characters(symbols, hit) if whole_characters else symbols[~hit].tobytes()

    kind = Repeats(
        window, window // 2 - 1, lambda text: np.frombuffer(text, np.uint8), lambda values: _BYTE_HASHES[values],
        earlier_windows, join,
    )
    return without_repeats(docs, kind, front_code, decode_front, list(keep))


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    found = remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", F.col("n_symbols").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
