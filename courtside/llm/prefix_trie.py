"""The trie of all conversations' prefixes: which beginnings they share, and what sharing saves.

A node stands for a sequence of first turns; its members are the conversations that start with it. A
server that keeps the work done for a prefix, or a training set that stores it once, saves a node's
last turn for all members but one.

Subtree figures come from an Euler tour. Each node has an arc into it and one out of it; the arc in
leads to the first child, the arc out to the next sibling, or out of the parent. The tour is ranked
as a linked list, and a subtree's sum is the difference between the sums at its two arcs. No step
walks the trie level by level, so deep conversations need no more steps than short ones.

A prefix is known by two 64-bit hashes that grow turn by turn. Turns are sorted over all partitions, so
a conversation of any length is no single task's work, and neither are the children of one node.

Turns are ordered by number, null first, and equal numbers by content. Null roles and texts count as
empty. Rows without a conversation's id are left out. Without any conversation, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.ordinal import sequential_index
from courtside.llm.list_ranking import prefix_sums
from courtside.llm.storage import stored

KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
STEPS = "conv_id bigint, depth bigint, characters bigint, key_a bigint, key_b bigint, parent_a bigint, parent_b bigint"
#: Factors of the two growing hashes; odd, so that they have an inverse.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Nodes with more children than this are few enough to broadcast.
MANY_CHILDREN = 100_000


def powers(factor: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, factor, np.uint64)))


def prefix_steps(turns: DataFrame) -> DataFrame:
    """One row for each turn: the keys of the prefix that ends with it and of the one before."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", F.length(content[1]).cast("bigint").alias("characters"), *(F.xxhash64(*content, F.lit(k)).alias(f"turn_{k}") for k in "ab"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("turn_a"), F.col("turn_b")]
    names = [c.split(" ")[0] for c in STEPS.split(", ")]

    def hash_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, depth, carried = None, 0, [0, 0]
        for batch in (b for b in batches if b.num_rows):
            conv, n = batch["conv_id"].to_numpy(), batch.num_rows
            begins = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            start = np.repeat(begins, np.diff(np.append(begins, n)))
            if conv[0] != last:
                depth, carried = 0, [0, 0]
            places = np.arange(n)
            depths = places - start + 1 + np.where(start == 0, depth, 0)
            keys, parents = [], []
            for k, name in enumerate(("turn_a", "turn_b")):
                up, down = powers(FACTORS[k], n), powers(pow(FACTORS[k], -1, 1 << 64), n)
                parts = batch[name].to_numpy().view(np.uint64) * down[:n]
                sums = np.cumsum(parts)
                key = (sums - (sums - parts)[start]) * up[:n] + np.where(start == 0, np.uint64(carried[k]) * up[1:], np.uint64(0))
                parent = np.append(np.uint64(carried[k]), key[:-1])
                parent[begins[1:]] = 0
                carried[k] = int(key[-1])
                keys.append(key.view(np.int64))
                parents.append(parent.view(np.int64))
            last, depth = conv[-1], int(depths[-1])
            columns = [conv, depths, batch["characters"], *keys, *parents, np.full(n, TaskContext.get().partitionId())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*names, "part"])

    local = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(hash_in_partition, STEPS + ", part bigint"), "turns")

    # A conversation that goes on in the next partition hands on its depth and hashes there.
    ends = local.groupBy("part").agg(F.max(F.struct("conv_id", "depth", *KEY)).alias("end")).orderBy("part").collect()
    carried, state = {}, (None, 0, 0, 0)
    for part, end in ends:
        carried[part] = state
        grown = [end[2 + k] % (1 << 64) for k in (0, 1)]
        if end.conv_id == state[0]:
            grown = [(g + state[2 + k] * pow(FACTORS[k], end.depth, 1 << 64)) % (1 << 64) for k, g in enumerate(grown)]
        state = (end.conv_id, end.depth + (state[1] if end.conv_id == state[0] else 0), *grown)
    shared = turns.sparkSession.sparkContext.broadcast(carried)

    def add_carried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch[c].to_numpy().copy() for c in batch.schema.names}
            for part in np.unique(columns["part"]).tolist():
                conv, depth, *hashes = shared.value[part]
                here = np.flatnonzero((columns["part"] == part) & (columns["conv_id"] == conv)) if conv is not None else []
                if len(here):
                    local = columns["depth"][here].astype(np.uint64)
                    for k, (key, parent) in enumerate(zip(KEY, PARENT, strict=True)):
                        for name, exponent in ((key, local), (parent, local - np.uint64(1))):
                            more = np.uint64(hashes[k]) * np.power(np.uint64(FACTORS[k]), exponent)
                            columns[name][here] = (columns[name][here].view(np.uint64) + more).view(np.int64)
                    columns["depth"][here] += depth
            yield pa.RecordBatch.from_arrays([pa.array(columns[c]) for c in names], names=names)

    return stored(local.mapInArrow(add_carried, STEPS), "steps")


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of its conv_ids in ascending order, joined by commas.

    The ids are first joined in pieces by all tasks. A digest has to be taken in order, so one task
    reads a key's pieces, one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            a, b, conv = (batch[c].to_numpy() for c in (*KEY, "conv_id"))
            starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            ids = [*map(str, conv.tolist())]
            texts = [",".join(ids[s:e]) for s, e in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(conv[starts]), pa.array(texts)], names=[*KEY, "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids")), strict=True):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*KEY, "ends_sha256"])
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], names=[*KEY, "ends_sha256"])

    pieces = ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    pieces = pieces.mapInArrow(join, "key_a bigint, key_b bigint, conv_id bigint, ids string").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return pieces.select(*KEY, "ids").mapInArrow(digest, "key_a bigint, key_b bigint, ends_sha256 string")


def with_parents(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Each child with its parent's columns. The few parents with very many children are broadcast, so that
    their children stay where they are."""
    large = F.col("n_children") > MANY_CHILDREN
    few = F.broadcast(parents.filter(large).select(*PARENT, F.lit(True).alias("large")))
    split = children.join(few, PARENT, "left")
    with_large = split.filter("large").join(F.broadcast(parents.filter(large)), PARENT)
    return with_large.unionByName(split.filter("large is null").join(parents.filter(~large), PARENT)).drop("large")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of `turns` (conv_id, turn, role, text).

    `conversations` has the conv_id of all conversations, also of those without turns. A node is named
    by its smallest member (conv_id) and its depth; enter and exit are the places of its arcs in the tour.
    """
    steps = prefix_steps(turns)
    members = conversations.select("conv_id").filter("conv_id is not null").distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.select(*(F.lit(0).cast("bigint").alias(c) for c in (*KEY, *PARENT, "depth", "characters")), "conv_id", "n_convs")
    nodes = steps.groupBy(*KEY).agg(*(F.min(c).alias(c) for c in (*PARENT, "depth", "characters", "conv_id")), F.count("*").alias("n_convs"))
    nodes = stored(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    below = nodes.filter("depth > 0").select("node", *PARENT, "conv_id", "depth")
    children = stored(sequential_index(below, [F.col("conv_id")], "place", PARENT, "bigint"), "children")
    families = children.groupBy(*PARENT).agg(F.count("*").alias("n_children"), F.min_by("node", "place").alias("first_child"))
    nodes = stored(nodes.join(families.withColumnsRenamed(dict(zip(PARENT, KEY, strict=True))), KEY, "left"), "nodes")
    parents = nodes.filter("n_children > 0").select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT, strict=True)), "n_children", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    siblings = children.select(*PARENT, (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    children = stored(with_parents(children, parents).join(siblings, [*PARENT, "place"], "left"), "children")

    leaf, saved = F.col("n_children").isNull().cast("bigint"), (F.col("n_convs") - 1) * F.col("characters")
    into = nodes.select((2 * F.col("node")).alias("element"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("following"), leaf.alias("leaves"), saved.alias("saved"), "conv_id", "depth")
    none = [F.lit(0).cast("bigint").alias(c) for c in ("leaves", "saved")]
    out = children.select((2 * F.col("node") + 1).alias("element"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("following"), *none, "conv_id", "depth")
    end = nodes.filter("depth = 0").select((2 * F.col("node") + 1).alias("element"), F.lit(-1).cast("bigint").alias("following"), *none, "conv_id", "depth")
    tour = stored(into.unionByName(out).unionByName(end).withColumn("arcs", F.lit(1).cast("bigint")), "tour")
    sums = prefix_sums(tour, ["conv_id", "depth"], ["arcs", "leaves", "saved"])
    outward = F.col("element") % 2 == 1
    between = [F.sum(F.when(outward, F.col(c)).otherwise(-F.col(c))).alias(name) for c, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))]
    subtrees = sums.groupBy(F.shiftright("element", 1).alias("node")).agg(*between, F.min("arcs").alias("enter"), F.max("arcs").alias("exit"))

    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last")).select("conv_id", "last.key_a", "last.key_b")
    last = members.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(k, F.lit(0)).alias(k) for k in KEY))
    named = nodes.join(subtrees, "node").join(children.select("node", "parent_conv_id"), "node", "left").join(digests_of_ends(last), KEY, "left")
    return named.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "enter", "exit",
    )
