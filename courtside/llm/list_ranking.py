"""Prefix sums along a linked list whose elements are spread over a cluster.

Elements are shortened into chains, each of which becomes one element that carries its sum: first
all neighbours that lie in one partition, then random pairs of neighbours until few elements are
left. Those are summed in one task, and the sums are handed back to the elements, chain by chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored

#: Elements that one task may hold, and those with which joining pairs stops.
PARTITION = 500_000
FEW = 20_000


def chains(elements: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each element's chain head, its sum of the weights before it, and whether a chain ends there."""
    n = len(elements)
    order = np.argsort(elements)
    at = order[np.minimum(np.searchsorted(elements, following, sorter=order), n - 1)]
    here = elements[at] == following
    back = np.full(n, -1)
    back[at[here]] = np.flatnonzero(here)
    head = np.arange(n)
    before = np.where((back >= 0)[:, None], weights[back], 0)
    while len(open_ := np.flatnonzero(back >= 0)):
        to = back[open_]
        head[open_], before[open_], back[open_] = head[to], before[open_] + before[to], back[to]
    return head, before, ~here


def prefix_sums(links: DataFrame, near: list[str], sums: list[str]) -> DataFrame:
    """For each element of a list, the sum of the columns `sums` over all elements before it.

    `links` has bigint columns element, following (-1 after the last one) and `sums`. Elements with
    similar values of the columns `near` should be close in the list; this only saves work.
    """
    columns = ["element", "following", *sums]
    schema = ", ".join(f"{c} bigint" for c in ("element", "head", "following", *sums, *(f"{s}_after" for s in sums))) + ", tail boolean"

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            part = {c: np.concatenate([b[c].to_numpy() for b in rows]) for c in columns}
            weights = np.stack([part[s] for s in sums], axis=1)
            head, before, tail = chains(part["element"], part["following"], weights)
            values = [part["element"], part["element"][head], part["following"], *before.T, *(before + weights).T, tail]
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=[c.split(" ")[0] for c in schema.split(", ")])

    def heads(shortened: DataFrame) -> DataFrame:
        return shortened.filter("tail").select(F.col("head").alias("element"), "following", *(F.col(f"{s}_after").alias(s) for s in sums))

    parts = max(1, -(-links.count() // PARTITION))
    levels = [stored(links.repartitionByRange(parts, *near).select(columns).mapInArrow(shorten, schema), "chains")]
    left, turn = stored(heads(levels[0]), "links"), 0
    while left.count() > FEW:
        shorter, left, turn = *join_pairs(left, sums, turn), turn + 1
        levels.append(shorter)
    total = left.coalesce(1).mapInArrow(shorten, schema).select("element", *sums)
    for level in reversed(levels):
        ahead = total.select(F.col("element").alias("head"), *(F.col(s).alias(f"{s}_before") for s in sums))
        total = level.join(ahead, "head").select("element", *((F.col(s) + F.col(f"{s}_before")).alias(s) for s in sums))
    return total


def join_pairs(links: DataFrame, sums: list[str], turn: int) -> tuple[DataFrame, DataFrame]:
    """(elements with their heads, the shorter list): about a quarter of the elements joins the one before it."""
    def tossed(c: str) -> Column:
        return F.xxhash64(c, F.lit(turn)) % 2 == 0

    takes = tossed("element") & (F.col("following") >= 0) & ~tossed("following")
    takers = links.filter(takes).select(F.col("element").alias("head"), F.col("following").alias("element"), *(F.col(s).alias(f"{s}_before") for s in sums))
    joined = stored(links.withColumn("takes", takes).join(takers, "element", "left"), "pairs")
    head, before = F.coalesce("head", "element"), {s: F.coalesce(f"{s}_before", F.lit(0)) for s in sums}
    level = joined.select("element", head.alias("head"), *(c.alias(s) for s, c in before.items()))
    shorter = joined.filter("not takes").select(head.alias("element"), "following", *((F.col(s) + c).alias(s) for s, c in before.items()))
    return level, stored(shorter, "links")
