"""Prefix trie of conversations, built from its deepest turns upwards by cutting off last turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import map_batches, shuffle_partitions, stored

#: Bytes of the key that stands for a sequence of turns.
KEY = 16
#: At most so many different conversations are peeled together inside a task.
GROUP = 100
#: Turns that a task peels at once, whole groups at a time.
CHUNK_TURNS = 200_000
#: Consecutive ids whose text is put together before it is hashed.
ID_SLICE = 4096

SEQUENCES = "conv_id long, keys binary, sizes binary"
STATS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
NODES = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string, "
    "parent_conv_id long, keys binary, sizes binary"
)


def _sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: the key of its first 1, 2, ... turns and the bytes of each turn's text.

    Turns arrive sorted and their texts go no further than this step.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, sizes, done = None, [], [], []

        def close() -> None:
            done.append((current, b"".join(keys), np.array(sizes, ">i8").tobytes()))

        def flush() -> pa.RecordBatch:
            ids, all_keys, all_sizes = zip(*done)
            done.clear()
            columns = [pa.array(ids, pa.int64()), pa.array(all_keys, pa.binary()), pa.array(all_sizes, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "keys", "sizes"])

        for batch in batches:
            for conv, spoken, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    if current is not None:
                        close()
                    current, keys, sizes = conv, [], []
                if spoken:
                    role, text = role.encode(), text.encode()
                    before = keys[-1] if keys else b""
                    keys.append(blake2b(b"%b%d:%b%b" % (before, len(role), role, text), digest_size=KEY).digest())
                    sizes.append(len(text))
            if done:
                yield flush()
        if current is not None:
            close()
            yield flush()

    ordered = turns.repartition(shuffle_partitions(turns.sparkSession), "conv_id").sortWithinPartitions(
        "conv_id", "spoken", "turn", "role", "text"
    )
    return map_batches(ordered.select("conv_id", "spoken", "role", "text"), chain, SEQUENCES)


def _ended(sequences: DataFrame) -> DataFrame:
    """Equal conversations as one row: smallest id, number, and digest of all ids.

    The ids are joined in slices first, so that the task that hashes those of a very common
    conversation only reads a few long texts, in order and never all at once.
    """
    slices = sequences.groupBy(
        F.expr(f"substring(keys, -{KEY}, {KEY})").alias("key"), F.floor(F.col("conv_id") / ID_SLICE).alias("slice")
    ).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_ends"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, count, hashed = None, None, 0, None
        for batch in batches:
            rows = []
            for key, conv, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if hashed is not None:
                        rows.append((first, count, hashed.hexdigest()))
                    current, first, count, hashed = key, conv, 0, sha256()
                else:
                    hashed.update(b",")
                hashed.update(ids.encode())
                count += n
            if rows:
                yield _ended_batch(rows)
        if hashed is not None:
            yield _ended_batch([(first, count, hashed.hexdigest())])

    ordered = slices.repartition(shuffle_partitions(sequences.sparkSession), "key").sortWithinPartitions("key", "slice")
    return map_batches(ordered.select("key", "conv_id", "n_ends", "ids"), digest, "conv_id long, n_ends long, ends_sha256 string")


def _ended_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, counts, digests = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests)], names=["conv_id", "n_ends", "ends_sha256"]
    )


def peel(columns: dict[str, list], top: int) -> Iterator[dict[str, np.ndarray]]:
    """The nodes of different conversations at depth ``top`` and below, one depth at a time from the deepest.

    At each depth the conversations that end there join the nodes left over from the depth below,
    whose last turn has been cut off; equal ones become one node.  ``parent_conv_id`` is -1 at ``top``.
    """
    conv, ends = np.array(columns["conv_id"], np.int64), np.array(columns["n_ends"], np.int64)
    digests = np.array(columns["ends_sha256"], object)
    keys = pa.array([k[i : i + KEY] for k in columns["keys"] for i in range(0, len(k), KEY)], pa.binary(KEY))
    codes = keys.dictionary_encode().indices.to_numpy() if len(keys) else np.zeros(0, np.int32)
    sizes = np.frombuffer(b"".join(columns["sizes"]), ">i8").astype(np.int64)
    length = np.array([len(k) // KEY for k in columns["keys"]])
    first = np.cumsum(length) - length
    # Of the nodes one deeper: a conversation through each, and the node's sums.
    member, sums, smallest, below = np.zeros(0, np.int64), np.zeros((0, 4), np.int64), np.zeros(0, np.int64), None
    for depth in range(int(length.max()), top - 1, -1):
        ended = np.flatnonzero(length == depth)
        through = np.concatenate([member, ended])
        names = codes[first[through] + depth - 1] if depth else np.zeros(len(through), np.int32)
        _, at, node = np.unique(names, return_index=True, return_inverse=True)
        new = np.stack([ends[ended], np.zeros_like(ended), np.zeros_like(ended), np.zeros_like(ended)], 1)
        total = np.zeros((len(at), 4), np.int64)
        np.add.at(total, node, np.concatenate([sums, new]))
        low = np.full(len(at), np.iinfo(np.int64).max)
        np.minimum.at(low, node, np.concatenate([smallest, conv[ended]]))
        digest = np.full(len(at), None, object)
        digest[node[len(member) :]] = digests[ended]
        if below is not None:
            yield below | {"parent_conv_id": low[node[: len(member)]]}
        member, smallest = through[at], low
        n_convs, children, leaves, saved = total.T
        leaves = np.maximum(leaves, children == 0)
        if depth:
            saved = saved + (n_convs - 1) * sizes[first[member] + depth - 1]
        below = {
            "conv_id": low, "depth": np.full(len(at), depth), "n_convs": n_convs, "n_children": children,
            "n_leaves": leaves, "saved_bytes": saved, "ends_sha256": digest, "member": member,
        }
        # What each node adds to the one that is left when its last turn is cut off.
        sums = np.stack([n_convs, np.ones_like(children), leaves, saved], 1)
    yield below | {"parent_conv_id": np.full(len(below["conv_id"]), -1)}


def _lower_nodes(sequences: DataFrame, top: int) -> DataFrame:
    """All nodes from depth ``top`` down; those at ``top`` keep their keys and sizes to be peeled on."""

    def nodes(columns: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for level in peel(columns, top):
            member, depth = level.pop("member"), int(level["depth"][0])
            kept = [(columns["keys"][m][: KEY * top], columns["sizes"][m][: 8 * top]) for m in member] if depth == top else None
            keys, sizes = zip(*kept) if kept else ([None] * len(member),) * 2
            level |= {"keys": pa.array(keys, pa.binary()), "sizes": pa.array(sizes, pa.binary())}
            level["ends_sha256"] = pa.array(level["ends_sha256"], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in level.values()], names=list(level)).select(
                [*STATS, "parent_conv_id", "keys", "sizes"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_ends", "ends_sha256", "keys", "sizes"]
        waiting: dict[str, list] = {name: [] for name in names}
        group, turns = None, 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in names)):
                key = row[3][: KEY * top]
                if turns >= CHUNK_TURNS and key != group:
                    yield from nodes(waiting)
                    waiting, turns = {name: [] for name in names}, 0
                group, turns = key, turns + len(row[3]) // KEY
                for name, value in zip(names, row):
                    waiting[name].append(value)
        if waiting["conv_id"]:
            yield from nodes(waiting)

    deep = sequences.where(F.octet_length("keys") >= KEY * top).withColumn("__group", F.expr(f"substring(keys, 1, {KEY * top})"))
    together = deep.repartition(shuffle_partitions(sequences.sparkSession), "__group").sortWithinPartitions("__group")
    return map_batches(together.drop("__group"), run, NODES)


def _cut_depth(sequences: DataFrame) -> int:
    """The least depth from which on no node has more than GROUP different conversations."""
    depths = F.explode(F.sequence(F.lit(0), (F.octet_length("keys") / KEY).cast("int"))).alias("depth")
    prefixes = sequences.select("keys", depths).select(
        "depth", F.expr(f"substring(keys, greatest(1, {KEY} * depth - {KEY - 1}), if(depth = 0, 0, {KEY}))").alias("key")
    )
    crowded = prefixes.groupBy("depth", "key").count().where(F.col("count") > GROUP)
    deepest = crowded.agg(F.max("depth")).first()[0]
    return 0 if deepest is None else deepest + 1


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Every distinct beginning of conversations as a node, from the empty one (depth 0) on.

    Columns: conv_id, the smallest conversation that begins this way; depth in turns; parent_conv_id,
    conv_id of the node without the last turn; n_convs that begin this way; n_children; n_leaves below
    or at the node; saved_bytes, the text bytes below or at the node that need not be processed again
    for further conversations; ends_sha256 over the ids of the conversations that end here, in
    ascending order with commas between them.

    Conversations are peeled from the greatest depth: those that end there join what is left of
    deeper ones, the last turn is cut off, and equal rests become one node.  Where at most GROUP
    different conversations share a beginning, a task does this for all their depths at once; above,
    Spark regroups one depth after the other, so a beginning shared by very many is no single task's work.

    Turns are ordered by ``turn`` (null first), equal ones by role and text; repeated rows are turns of
    their own; a null role or text is empty.  ``conversations`` may name further ids, which have no
    turns if ``turns`` lacks them.  Rows with a null id are left out; a table without ids gives no
    rows; other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.lit(True).alias("spoken"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    if conversations is not None:
        silent = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), F.lit(False).alias("spoken"))
        rows = rows.unionByName(silent.distinct(), allowMissingColumns=True)
    everything = stored(_sequences(rows.where("conv_id is not null")), "conversations")
    sequences = stored(everything.join(_ended(everything), "conv_id"), "distinct-conversations")
    top = _cut_depth(sequences)
    lower = stored(_lower_nodes(sequences, top), "trie-nodes")
    finished = [lower.where(F.col("depth") > top)]
    level = lower.where(F.col("depth") == top)
    for depth in range(top - 1, -1, -1):
        above = stored(_level(sequences, level, depth), "trie-level")
        parents = above.select(F.col("keys").alias("__parent"), F.col("conv_id").alias("__parent_conv"))
        finished.append(
            level.join(parents, F.expr(f"substring(keys, 1, {KEY * depth})") == F.col("__parent")).withColumn(
                "parent_conv_id", F.col("__parent_conv")
            )
        )
        level = above
    nodes = reduce(DataFrame.unionByName, [part.select(*STATS, "parent_conv_id") for part in [*finished, level]])
    return nodes.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def _level(sequences: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth`` from the conversations that end there and the nodes one deeper."""
    none = F.lit(0).cast("long")
    ended = sequences.where(F.octet_length("keys") == KEY * depth).select(
        "conv_id", F.col("n_ends").alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"),
        none.alias("saved_bytes"), "ends_sha256", "keys", "sizes",
    )
    left = below.select(
        "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_bytes",
        F.lit(None).cast("string").alias("ends_sha256"), F.expr(f"substring(keys, 1, {KEY * depth})").alias("keys"),
        F.expr(f"substring(sizes, 1, {8 * depth})").alias("sizes"),
    )
    nodes = ended.unionByName(left).groupBy("keys", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
    )
    last = F.conv(F.hex(F.expr("substring(sizes, -8, 8)")), 16, 10).cast("long") if depth else none
    return nodes.select(
        "conv_id", F.lit(depth).cast("long").alias("depth"), "n_convs", "n_children",
        F.greatest("n_leaves", (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_bytes") + (F.col("n_convs") - 1) * last).alias("saved_bytes"), "ends_sha256",
        F.lit(None).cast("long").alias("parent_conv_id"), "keys", "sizes",
    )
