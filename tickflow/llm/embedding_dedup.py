"""Find embeddings that point in nearly the same direction, with a forest of random-projection trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import checkpointed, map_batches, stored
from tickflow.llm.components import connected_components, local_roots
from tickflow.tables import read_table


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Equally long vectors of an Arrow list column, scaled to length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=0)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


@dataclass
class Tree:
    """At each level one random direction, and a threshold for each node reached there."""

    directions: np.ndarray
    thresholds: list[np.ndarray]

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, random: np.random.Generator) -> Tree:
        directions = random.normal(size=(depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        node, thresholds = np.zeros(len(sample), np.int64), []
        for level in range(depth):
            along = sample @ directions[level]
            cut = np.full(1 << level, np.median(along))
            for k in np.unique(node):
                # A random split near the middle, so that trees differ where the data are dense.
                cut[k] = np.quantile(along[node == k], random.uniform(0.35, 0.65))
            thresholds.append(cut)
            node = node * 2 + (along > cut[node])
        return cls(directions, thresholds)

    def leaves(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a row within ``spill`` of a threshold goes both ways."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        along = vectors @ self.directions.T
        for level, cut in enumerate(self.thresholds):
            above = along[row, level] - cut[node]
            left, right = above <= spill, above > -spill
            row = np.concatenate([row[left], row[right]])
            node = np.concatenate([node[left] * 2, node[right] * 2 + 1])
        return row, node


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the smallest number in both of two arrays padded with -1."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    for column in range(a.shape[1]):
        value = a[:, column]
        shared = (value >= 0) & (b == value[:, None]).any(axis=1)
        first[shared] = np.minimum(first[shared], value[shared])
    return first


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links among one leaf's rows, or between two blocks of them, that no earlier leaf has found."""
        vectors = unit_vectors(table["embedding"].combine_chunks())
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        leaf, blocks = table["leaf"][0].as_py(), (table["low"][0].as_py(), table["high"][0].as_py())
        block = table["block"].to_numpy()
        lists = table["leaves"].to_pylist()
        every = np.full((len(lists), max(map(len, lists))), -1, np.int64)
        for i, some in enumerate(lists):
            every[i, : len(some)] = some
        counts, a, b = np.zeros(len(ids), np.int64), [], []
        for start in range(0, len(ids), 512):
            near = vectors[start : start + 512] @ vectors.T >= least
            i, j = np.nonzero(near)
            i += start
            right = (i < j) & ((blocks[0] == blocks[1]) | (block[i] != block[j]))
            i, j = i[right], j[right]
            for part in range(0, len(i), 200_000):
                some = slice(part, part + 200_000)
                new = _first_shared(every[i[some]], every[j[some]]) == leaf
                x, y = i[some][new], j[some][new]
                np.add.at(counts, x, copies[y])
                np.add.at(counts, y, copies[x])
                a.append(x), b.append(y)
        roots = local_roots(len(ids), np.concatenate([[], *a]).astype(np.int64), np.concatenate([[], *b]).astype(np.int64))
        linked = counts > 0
        return pa.table({"vec_id": ids[linked], "root": ids[roots[linked]], "links": counts[linked]})

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, *, least: float = 0.98, trees: int = 8, spill: float = 0.03, leaf_rows: int = 2_000,
    block_rows: int = 4_000, sample_rows: int = 10_000, seed: int = 0,
) -> DataFrame:
    """Link rows of equal label whose cosine is at least ``least``: vec_id, n_links, component_id, kept.

    Each tree splits all vectors by random directions, with an overlap of ``spill`` on both sides of
    a split, down to about ``leaf_rows`` rows; rows that share a leaf are compared exactly.  Split
    points come from ``sample_rows`` rows, every row is placed in every tree.  Equal vectors are one
    row with a count until the end, and a leaf with more than ``block_rows`` rows is compared block
    by block in separate tasks.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows with a null
    label or id, link with nothing; vectors of different lengths don't link.  A repeated id counts as
    copies of it.  ``kept`` marks the row with the smallest id of each component.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0)).where("vec_id is not null and label is not null")
    same = F.transform("embedding", lambda x: x + F.lit(0.0))
    distinct = stored(
        usable.groupBy("label", same.alias("embedding")).agg(
            F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")
        ).withColumn("length", F.size("embedding")),
        "distinct-vectors",
    )
    forests = {}
    for row in distinct.groupBy("length").count().collect():
        depth = int(np.clip(np.ceil(np.log2(max(1, row["count"] / leaf_rows))), 0, 20))
        wanted = max(256, min(sample_rows, 4_000_000 // row["length"]))
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id", "label"), 11) / F.lit(float(2**53))
        some = distinct.where((F.col("length") == row["length"]) & (chance < wanted / row["count"])) if depth else None
        sample = some.select("embedding").toArrow()["embedding"].combine_chunks() if depth else None
        sample = unit_vectors(sample) if sample is not None and len(sample) else np.zeros((0, row["length"]))
        depth = depth if len(sample) else 0
        random = np.random.default_rng(seed)
        forests[row["length"]] = [Tree.grow(sample, depth, random) for _ in range(trees if depth else 1)]
    shared = spark.sparkContext.broadcast(forests)

    def place(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == length)))
                units = unit_vectors(own.column("embedding"))
                found = [tree.leaves(units, spill) for tree in shared.value[length]]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([(t << 20) + node for t, (_, node) in enumerate(found)])
                order = np.lexsort([leaf, row])
                offsets = np.searchsorted(row[order], np.arange(len(own) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "leaves"])

    schema = distinct.withColumn("leaves", F.array().cast("array<bigint>")).schema
    placed = map_batches(distinct, place, schema)
    in_leaf = placed.withColumn("leaf", F.explode("leaves"))
    key = ["label", "length", "leaf"]
    blocks = in_leaf.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = in_leaf.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = checkpointed(
        dealt.groupBy(*key, "low", "high").applyInArrow(_compare(least), "vec_id long, root long, links long")
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(counts, "vec_id", "left").join(components, distinct["vec_id"] == components["id"], "left")
    classes = classes.select(
        F.col("label").alias("__label"), F.col("embedding").alias("__vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("__links"),
        F.coalesce("component", distinct["vec_id"]).alias("__component"),
    )
    joined = rows.join(
        classes,
        (F.col("label") == F.col("__label")) & (same == F.col("__vector")) & F.col("vec_id").isNotNull(), "left",
    )
    component = F.coalesce("__component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("__links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates, its component and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
