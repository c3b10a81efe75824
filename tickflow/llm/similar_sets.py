"""Join documents whose sets of word shingles are nearly equal, and group them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.common import checkpointed, grouped_ranges, map_batches, stored, text_bytes
from tickflow.llm.components import connected_components
from tickflow.llm.words import LOWER, mixed, windows, word_hashes
from tickflow.tables import read_table


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer."""
    hashes = word_hashes(text.translate(LOWER))
    return np.unique(windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


class Signatures:
    """Hashes of which two sets of the required similarity have one in common.

    Ordering all elements at random, two sets have the same first element as often as the share of
    their union that they have in common.  A signature joins the first elements under several
    orders, so that sets with little in common hardly ever meet, however many share a passage.  There
    are so many signatures that sets just similar enough miss each other in all of them with a chance
    of one in 10^12; more similar ones with a smaller one.
    """

    def __init__(self, percent: int):
        share = min(percent, 99) / 100
        self.orders = min(8, max(3, int(np.log(0.3) / np.log(share))))
        self.count = int(np.ceil(np.log(1e-12) / np.log1p(-(share**self.orders))))
        factors = np.random.default_rng(29).integers(0, 2**63, self.orders * self.count, dtype=np.uint64)
        self.factors = factors * np.uint64(2) + np.uint64(1)

    def of(self, elements: np.ndarray, at_once: int = 1024) -> np.ndarray:
        """The signatures of a set that isn't empty."""
        first = np.full(len(self.factors), 2**64 - 1, np.uint64)
        for start in range(0, len(elements), at_once):
            placed = np.multiply.outer(self.factors, elements[start : start + at_once])
            np.minimum(first, placed.min(axis=1), out=first)
        found = np.arange(self.count, dtype=np.uint64)
        for same_order in first.reshape(self.orders, self.count):
            found = mixed(found + same_order)
        return found


def _describe(words: int, percent: int):
    """Per document: size and digest of its set, and its signatures."""

    def describe(batches):
        signatures = Signatures(percent)
        for batch in batches:
            sets = [shingles(text, words) for text in text_bytes(batch.column(1))]
            signs = [signatures.of(elements) if len(elements) else elements for elements in sets]
            offsets = np.cumsum([0, *map(len, signs)]).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *signs]).view(np.int64))
            digests = [hashlib.blake2b(e.tobytes(), digest_size=16).digest() if len(e) else None for e in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=["doc_id", "n_shingles", "digest", "signatures"],
            )

    return describe


def _meet(batches):
    """Signatures with their sets' ids a, each once per batch, and the links a - b found on the way.

    Within a batch, the sets of a common signature are linked with the first of them, and only that one
    goes on under the signature; links get keys of their own.  So a signature that very many sets have
    is met by few rows.
    """
    for batch in batches:
        lists = batch.column("signatures")
        ids = np.repeat(batch.column("first").to_numpy(), pa.compute.list_value_length(lists).to_numpy())
        keys = lists.flatten().to_numpy().view(np.uint64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.diff(keys, prepend=~keys[:1]) != 0
        leaders = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        keys = np.where(new, keys, mixed(keys + mixed(ids.view(np.uint64))))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids), pa.array(leaders)], names=["signature", "a", "b"])


class TokenGroups:
    """Sets in groups of similar ones, with the union of each group's elements.

    A set can be similar to a member only if it shares enough elements with the group's union, so
    only groups that pass this bound are opened.
    """

    def __init__(self, sets: list[np.ndarray], members: int = 16):
        # Sets with the same smallest elements are likely copies of one another and stand together.
        order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:4].tolist()))
        self.sets = sets
        self.groups = [order[i : i + members] for i in range(0, len(order), members)]
        owner = [np.unique(np.concatenate([sets[i] for i in group])) for group in self.groups]
        elements = np.concatenate(owner)
        by_element = np.argsort(elements, kind="stable")
        self.elements = elements[by_element]
        self.owners = np.repeat(np.arange(len(owner)), list(map(len, owner)))[by_element]

    def qualifying(self, query: np.ndarray, percent: int) -> list[int]:
        """Members of the groups whose union holds enough of ``query``."""
        low, high = (np.searchsorted(self.elements, query, side) for side in ("left", "right"))
        shared = np.bincount(self.owners[grouped_ranges(low, high - low)], minlength=len(self.groups))
        enough = np.flatnonzero(shared * 100 >= percent * len(query))
        return [i for group in enough.tolist() for i in self.groups[group]]


def _link(percent: int):
    """Links among the sets of one block, or between those of two blocks, enough to connect them."""

    def link(table: pa.Table) -> pa.Table:
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        sets = [np.frombuffer(data, np.uint64) for data in table["elements"].to_pylist()]
        groups, root, found = TokenGroups(sets), list(range(len(sets))), []

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        apart = table["low"][0].as_py() != table["high"][0].as_py()
        for i, query in enumerate(sets):
            for j in groups.qualifying(query, percent):
                smaller, larger = sorted((len(query), len(sets[j])))
                if j <= i or (apart and block[i] == block[j]) or smaller * 100 < percent * larger or top(i) == top(j):
                    continue
                common = len(np.intersect1d(query, sets[j], assume_unique=True))
                if common * 100 >= percent * (smaller + larger - common):
                    root[max(top(i), top(j))] = min(top(i), top(j))
                    found.append((ids[i], ids[j]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def similar_documents(
    docs: DataFrame, *, words: int, percent: int, block_shingles: int = 1_000_000
) -> DataFrame:
    """Group ``docs`` (doc_id, text) by the Jaccard similarity of their word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over pairs whose sets
    of distinct ``words``-word shingles overlap by ``percent`` of their union or more; 51 to 100.
    Case A-Z doesn't count; a text of fewer words is one shingle.

    Documents with equal sets are one class from the start.  Classes that share a signature form
    families; within a family, sets are compared through groups with the union of their elements.  A
    family of more than ``block_shingles`` shingles in all is compared block by block in separate tasks.

    Null, empty and blank texts have no shingles and link with nothing, nor do rows with a null id.
    Rows that repeat an id give a row each and are compared by one of their texts.  Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(
        map_batches(docs, _describe(words, percent), "doc_id long, n_shingles long, digest binary, signatures array<long>"),
        "shingle-sets",
    )
    usable = described.where("doc_id is not null and digest is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.any_value("signatures").alias("signatures"))
    met = map_batches(classes.select("first", "signatures"), _meet, "signature long, a long, b long")
    # Running over sorted rows, the smallest id of a signature is known without holding its rows.
    sorted_ids = Window.partitionBy("signature").orderBy("a").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meeting = met.select("a", F.least("b", F.first("a").over(sorted_ids)).alias("b"))
    families = checkpointed(connected_components(meeting))
    lengths = usable.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n_shingles"))
    blocks = F.least(F.ceil(F.sum("n_shingles") / block_shingles), F.count(F.lit(1)))
    sizes = families.join(lengths, "id").groupBy("component").agg(blocks.cast("int").alias("blocks"))
    dealt = families.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def elements(batches):
        for batch in batches:
            sets = [shingles(text, words).tobytes() for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sets, pa.binary())], names=[*batch.schema.names[:-1], "elements"])

    wanted = docs.join(dealt.withColumnRenamed("id", "doc_id"), "doc_id").dropDuplicates(["doc_id"])
    sets = map_batches(
        wanted.select("doc_id", "component", "block", "blocks", "text"), elements,
        "doc_id long, component long, block int, blocks int, elements binary",
    )
    sets = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = sets.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = sets.groupBy("component", "low", "high").applyInArrow(_link(percent), "a long, b long")
    groups = connected_components(links)
    named = usable.groupBy("digest").agg(F.min("doc_id").alias("first")).join(groups, F.col("first") == F.col("id"), "left")
    named = named.select("digest", F.coalesce("component", "first").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id")
    )


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group it belongs to by three-word shingles at 90 percent similarity."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=3, percent=90)
