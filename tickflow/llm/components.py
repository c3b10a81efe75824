"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (a, b) as (id, component), where component is the smallest id reachable.

    Alternates large-star and small-star steps: every node points its larger, then its smaller
    neighbours at the smallest one it knows, until nothing changes.  The number of steps grows with
    the logarithm of the graph's size, and neighbours are never gathered in one place.  Links with a
    null end are ignored.
    """
    links = links.where("a is not null and b is not null and a <> b")
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        links = checkpointed(small.select("col.a", F.col("col.low").alias("b")).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            break
        state = now
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b")).distinct()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a[i] - b[i], the smallest node reachable from each."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
