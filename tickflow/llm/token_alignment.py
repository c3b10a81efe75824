"""Align the tokens that two tokenizers cut the same texts into, and count which of them go together."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm.common import grouped_ranges, map_batches, stored
from tickflow.llm.tokens import LibraryEncoder, byte_letters, Numbers, default_tokenizer, text_blocks
from tickflow.tables import read_table

#: The file of the default sentencepiece model in the folder that TOKENIZER_DIR names.
PIECE_BPE = "piece_bpe_32k.model"
#: Texts whose pairs of ids are counted together before Spark adds them up, in characters.
REGION_CHARS = 16_000_000

PER_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links", "n_pairs"]
REGIONS = (
    "region long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "n_pairs array<long>, groups_sha256 array<string>, gaps binary, times binary, pairs array<long>, holders array<long>"
)
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def default_pieces() -> str:
    """Path of the default sentencepiece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)


class SegmentEncoder:
    """Encodes texts exactly as a sentencepiece BPE model does, looking up segments it has met before.

    No piece of such a model goes on after a word with a space, so a run of spaces and the word after
    it have the same ids wherever they stand.  ``max_known`` bounds the memory.
    """

    def __init__(self, path: str, max_known: int = 400_000):
        self._model, self._max = SentencePieceProcessor(model_file=path), max_known
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path} has pieces that span several words")
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self._known, self._changed = Numbers(), set()

    @staticmethod
    def _segments(text: str) -> list[str]:
        """The text cut before each run of spaces, without the first space of each run."""
        parts = text.split(" ")
        if "" not in parts:
            return parts
        segments, spaces = [], 0
        for part in parts:
            if part:
                segments.append(" " * spaces + part)
                spaces = 0
            else:
                spaces += 1
        return segments + [" " * (spaces - 1)] if spaces else segments

    def _learn(self) -> None:
        new = self._known.new
        ids = self._model.encode([segment or " " for segment in new], num_threads=1)
        single = [self._model.piece_to_id("▁")]
        ids = [some if segment else single for segment, some in zip(new, ids)]
        first = len(self._known) - len(new)
        for i, (segment, some) in enumerate(zip(new, ids)):
            if b"".join([self.bytes[k] for k in some]) != b" " + segment.encode():
                self._changed.add(first + i)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._known.add(np.fromiter((k for some in ids for k in some), np.uint32, int(sizes.sum())), sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the number of ids of each text, and whether its pieces join to a space and the text."""
        if len(self._known) > self._max:
            self._known, self._changed = Numbers(), set()
        numbers = [[*map(self._known.__getitem__, self._segments(text))] for text in texts]
        # Numbers counts from the key's place, so number n is the n-th key.
        if self._known.new:
            self._learn()
        sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
        flat = np.fromiter((n for some in numbers for n in some), np.int64, int(sizes.sum()))
        ids, lengths = self._known.look_up(flat)
        ends = np.cumsum(sizes)
        same = np.ones(len(texts), bool)
        if self._changed:
            same[np.repeat(np.arange(len(texts)), sizes)[np.isin(flat, list(self._changed))]] = False
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends], prepend=0), same


@lru_cache(maxsize=1)
def _models(tokenizer: str, pieces: str) -> tuple[LibraryEncoder, SegmentEncoder, np.ndarray, np.ndarray, list[bytes]]:
    """Both encoders, the number of bytes of each of their tokens, and the text of each id after each sign."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True)
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        lengths[i] = len(token) if all(c in letters for c in token) else len(token.encode())
    other = SegmentEncoder(pieces)
    signs = [b";%d", b",%d"], [b"|%d", b",%d"]
    names = [sign % i for kind, n in zip(signs, (len(lengths), len(other.bytes))) for sign in kind for i in range(n)]
    return LibraryEncoder(tokenizer, literal=True), other, lengths, np.array([len(b) for b in other.bytes]), names


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ends of both token sequences are equal, as flags for ``a`` and for ``b``.

    ``a`` and ``b`` are ascending; only ``a[low[i]:high[i]]`` are looked at.  In each interval the
    common end nearest to the middle is found by bisection in ``b`` and cuts it in two, until no
    interval has one.  All intervals are halved together.
    """
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    while len(low):
        middle = (low + high) // 2
        # What is left on both sides of the cut; without one, nothing is.
        left_end, right_start = low.copy(), high.copy()
        searching, step = np.arange(len(low)), 0
        while len(searching):
            for side in (-step, step) if step else (0,):
                at = middle[searching] + side
                inside = (at >= low[searching]) & (at < high[searching])
                tried = at[inside]
                place = np.minimum(np.searchsorted(b, a[tried]), len(b) - 1)
                hit = b[place] == a[tried]
                cut_a[tried[hit]] = cut_b[place[hit]] = True
                found, cut = searching[inside][hit], tried[hit]
                # Between the cut and its mirror image every end was tried in vain.
                left_end[found] = cut if side < 0 else middle[found] - step
                right_start[found] = middle[found] + step if side < 0 else cut + 1
                done = np.zeros(len(searching), bool)
                done[np.flatnonzero(inside)[hit]] = True
                searching = searching[~done]
            step += 1
            reach = np.maximum(middle[searching] - low[searching], high[searching] - 1 - middle[searching])
            searching = searching[reach >= step]
        starts, ends = np.concatenate([low, right_start]), np.concatenate([left_end, high])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
        low, high = starts[starts < ends], ends[starts < ends]
    return cut_a, cut_b


def _distinct(group: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group: group, id, and how often it stands there."""
    keys, times = np.unique(group * width + ids, return_counts=True)
    return keys // width, keys % width, times


def align_block(texts: list[str], tokenizer: str, pieces: str) -> dict[str, np.ndarray]:
    """Tokens, groups and links of each text, and its different linked pairs of ids with their number.

    ``keys`` holds document number * (number of possible pairs) + pair, ascending.
    """
    first, second, bytes_a, bytes_b, names = _models(tokenizer, pieces)
    ids_b, n_b, same = second.encode(texts)
    used = same & np.fromiter(map(bool, texts), bool, len(texts))
    ids_b, n_b = ids_b[np.repeat(used, n_b)].astype(np.int64), np.where(used, n_b, 0)
    ids_a, n_a = first.encode([" " + text if use else "" for text, use in zip(texts, used)])
    ids_a = ids_a.astype(np.int64)
    doc_a = np.repeat(np.arange(len(texts)), n_a)
    last_a, last_b = np.cumsum(n_a)[used] - 1, np.cumsum(n_b)[used] - 1
    cut_a, cut_b = shared_ends(np.cumsum(bytes_a[ids_a]), np.cumsum(bytes_b[ids_b]), last_a + 1 - n_a[used], last_a)
    cut_a[last_a] = cut_b[last_b] = True  # A text's end is common to both.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    doc_of = doc_a[cut_a]
    in_a, in_b = np.bincount(group_a, minlength=len(doc_of)), np.bincount(group_b, minlength=len(doc_of))
    sums = lambda values: np.bincount(doc_of, values, len(texts)).astype(np.int64)

    # Ids in the order a1,a2|b1;a3|b2,b3 with the sign before each.
    start_a, start_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    before_b, through_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)
    order[np.arange(len(ids_a)) + before_b[group_a]] = ids_a + np.where(start_a, 0, len(bytes_a))
    order[np.arange(len(ids_b)) + through_a[group_b]] = (
        ids_b + 2 * len(bytes_a) + np.where(start_b, 0, len(bytes_b))
    )
    digests, at = [], 0
    for n in (n_a + n_b).tolist():
        joined = b"".join(map(names.__getitem__, order[at : at + n].tolist()))
        digests.append(sha256(joined[1:]).hexdigest() if n else "")
        at += n

    # Every different id of A in a group goes with every different id of B in it.
    groups, a, times_a = _distinct(group_a, ids_a, len(bytes_a))
    groups_b, b, times_b = _distinct(group_b, ids_b, len(bytes_b))
    different_b = np.bincount(groups_b, minlength=len(doc_of))
    partners = different_b[groups]
    with_b = grouped_ranges((np.cumsum(different_b) - different_b)[groups], partners)
    pair = np.repeat(a, partners) * len(bytes_b) + b[with_b]
    width = len(bytes_a) * len(bytes_b)
    key = np.repeat(doc_of[groups], partners) * width + pair
    by_key = np.argsort(key)
    key, times = key[by_key], (np.repeat(times_a, partners) * times_b[with_b])[by_key]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    keys = key[new]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": sums(None), "n_links": sums(in_a * in_b), "groups_sha256": digests,
        "n_pairs": np.bincount(keys // width, minlength=len(texts)), "pairs": keys % width,
        "times": np.add.reduceat(times, new) if len(new) else times,
    }


def _region(number: int, names: list, blocks: list[dict]) -> pa.RecordBatch:
    """Several blocks' documents as one row, with each different pair once."""
    together = {name: np.concatenate([block[name] for block in blocks]) for name in [*PER_DOCUMENT, "pairs", "times"]}
    pairs, place, holders = np.unique(together["pairs"], return_inverse=True, return_counts=True)
    row = {
        "region": number, "doc_id": names, **{name: together[name] for name in PER_DOCUMENT},
        "groups_sha256": [digest for block in blocks for digest in block["groups_sha256"]],
        # Places ascend within a document, so that their differences are small numbers.
        "gaps": np.diff(place, prepend=0).astype("<i4").tobytes(), "times": together["times"].astype("<i8").tobytes(),
        "pairs": pairs, "holders": holders,
    }
    kinds = {"region": pa.int64(), "groups_sha256": pa.list_(pa.string()), "gaps": pa.binary(), "times": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([value], kinds.get(name, pa.list_(pa.int64()))) for name, value in row.items()], names=list(row)
    )


def _documents(regions: pa.Table, answers: pa.Table, names: list[str]) -> pa.Table:
    """Look up the counts of a region's pairs and add them up for each document."""
    if not regions.num_rows:
        return pa.table({name: [] for name in names})
    row = regions.to_batches()[0]
    place = answers.column("place").to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
    count[place], best[place] = answers.column("n_docs").to_numpy(), answers.column("best").to_numpy()
    at = np.cumsum(np.frombuffer(row.column("gaps")[0].as_py(), "<i4"), dtype=np.int64)
    times = np.frombuffer(row.column("times")[0].as_py(), "<i8")
    ends = np.append(0, np.cumsum(row.column("n_pairs")[0].values.to_numpy()))
    total = lambda values: np.diff(np.append(0, np.cumsum(values))[ends])
    columns = {name: row.column(name)[0].values for name in row.schema.names if name in names}
    return pa.table(columns | {"n_best": total(times * best[at]), "count_sum": total(times * count[at])}).select(names)


def aligned_documents(
    docs: DataFrame, *, tokenizer: str, pieces: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document.

    ``tokenizer`` is a byte-level file of the tokenizers library (A), ``pieces`` a sentencepiece BPE
    model (B); A reads a space before each text, as B does by itself.  Texts are cut into groups
    wherever tokens of both end at the same byte, and all tokens of a group are linked.  A pair of
    ids counts in how many documents it is linked.

    Columns: doc_id; n_a and n_b tokens; n_groups; n_links; n_best, the links whose pair counts the
    most of all pairs of its A id, ties included; count_sum over the links; groups_sha256 of the ids,
    as in ``a1,a2|b1;a3|b2,b3``.  Strings of special tokens are ordinary text.  A text that is null,
    empty or changed by a tokenizer has no tokens and an empty digest.  Repeated rows are documents
    of their own; an empty table gives no rows; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        names, blocks, size = [], [], 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for block in text_blocks(texts, 1_500_000):
                blocks.append(align_block(texts[block], tokenizer, pieces))
                names += ids[block]
                size += sum(map(len, texts[block]))
                if size >= REGION_CHARS:
                    yield _region(number, names, blocks)
                    number, names, blocks, size = number + 1, [], [], 0
        if blocks:
            yield _region(number, names, blocks)

    source = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    # Parquet holds many rows in memory at a time, and a region is a row of tens of megabytes: each gets its own file.
    regions = stored(map_batches(source, align, REGIONS), "aligned-regions", compression="zstd", maxRecordsPerFile="1")
    linked = regions.select("region", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    linked = linked.select("region", "place", "pair.pairs", "pair.holders")
    n_pieces = SentencePieceProcessor(model_file=pieces).get_piece_size()
    # One row per pair of ids is left here; those of one A id are at most as many as B has pieces.
    totals = linked.groupBy("pairs").agg(F.sum("holders").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy(F.floor(F.col("pairs") / n_pieces)))
    totals = totals.withColumn("best", F.col("n_docs") == most)
    answers = linked.join(totals, "pairs").select(
        F.col("region").alias("of_region"), "place", "n_docs", "best"
    )
    names = [field.split()[0] for field in ALIGNED.split(", ")]
    return (
        regions.drop("pairs", "holders").groupBy("region").cogroup(answers.groupBy("of_region"))
        .applyInArrow(lambda region, counts: _documents(region, counts, names), ALIGNED)
    )


def corpus_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correspondence of a byte-level and a sentencepiece tokenizer in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return aligned_documents(docs, tokenizer=default_tokenizer(), pieces=default_pieces())
