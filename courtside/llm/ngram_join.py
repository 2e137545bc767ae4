"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

A document's set holds its distinct runs of `size` words in lower case (the whole text if it is
shorter); two documents are linked when their sets' Jaccard similarity reaches 0.8.

All sets are sorted by one order, rare shingles first. Two similar sets then share at least k
shingles among the first n - ceil(0.8 n) + k of each. k is chosen for each document: a longer
prefix costs more index entries, but asks for more common ones before a pair is verified, which
pays where a document's shingles are frequent. A pair needs as many common entries as the
smaller of its two documents' k. Documents with equal sets are joined once, through the one with
the smallest id.

Documents with no words are linked with nothing. Documents with the same id count as one. A null
id is kept with a null component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.sizing import broadcast_if_small
from courtside.llm.links import similar_groups
from courtside.llm.storage import stored, temporary_tables
from courtside.llm.text import map_texts, mix, window_hashes, word_hashes

SHINGLE = 5
#: The similarity threshold, in hundredths.
PERCENT = 80
#: Most shared prefix entries that a pair can be asked for.
DEEPEST = 4
#: What one more common entry costs, in comparisons.
ENTRY_COST = 20
#: Documents of a large group that are compared at once, and shingles counted at once for it.
PART = 500
COLUMNS_AT_ONCE = 2048
#: Documents from whose shingles the frequent ones are learnt. They only set the order, never the result.
ORDER_SAMPLE = 5_000
ORDER_SHINGLES = 100_000


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """The text's distinct shingles as sorted hashes."""
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, max(len(words), 1))))


def prefix_base(n: int) -> int:
    """Entries of a set of n shingles of which a similar set must contain at least one."""
    return n - (PERCENT * n + 99) // 100 + 1


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of shingles that several documents of a sample share."""
    total = max(docs.count(), 1)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, ORDER_SAMPLE / total)))
    rows = (
        map_texts(sample, [], "shingle array<bigint>", lambda: lambda texts: [[shingles(t).view(np.int64) for t in texts]])
        .select(F.explode("shingle").alias("shingle")).groupBy("shingle").count().filter("count > 2")
        .orderBy(F.desc("count"), "shingle").limit(ORDER_SHINGLES).toPandas()
    )
    hashes, counts = rows["shingle"].to_numpy(np.int64).view(np.uint64), rows["count"].to_numpy(np.int64)
    by_hash = np.argsort(hashes)
    return hashes[by_hash], counts[by_hash]


def with_prefixes(docs: DataFrame) -> DataFrame:
    """doc_id, the set's size and signature, and its first entries in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def start():
        known, counts = shared.value

        def row(text):
            found = shingles(text)
            n = len(found)
            if not n:
                return 0, None, None
            signature = np.array([found.sum(), mix(found + np.uint64(1)).sum()]).tobytes()
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                found = found[np.argsort(np.where(known[at] == found, counts[at], 0), kind="stable")]
            return n, signature, found[: prefix_base(n) + DEEPEST - 1].view(np.int64)

        return lambda texts: list(zip(*map(row, texts), strict=True)) or [[], [], []]

    return map_texts(docs, ["doc_id"], "n_shingles bigint, signature binary, prefix array<bigint>", start)


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of document ids whose sets are similar, by their whole texts."""
    pairs = broadcast_if_small(pairs.select("a", "b"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    first = texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}).join(pairs, "a")
    needed = broadcast_if_small(pairs.select(F.col("b").alias("doc_id")).distinct())
    second = texts.join(needed, "doc_id", "left_semi").withColumnsRenamed({"doc_id": "b", "text": "text_b"})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, found = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                if (b := b.as_py()) != text:
                    text, found = b, shingles(b)
                other = shingles(a.as_py())
                common = len(np.intersect1d(found, other, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(found) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return first.join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def links_inside(sets: list[np.ndarray], components: np.ndarray) -> list[tuple[int, int]]:
    """Links (places in the lists) that join the components which have similar sets."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[count[column] > 1], column[count[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        here = (column >= first) & (column < first + COLUMNS_AT_ONCE)
        part = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        part[row[here], column[here] - first] = 1
        common += part @ part.T
    similar = 100 * common >= PERCENT * (sizes[:, None] + sizes[None] - common)
    group = np.unique(components, return_inverse=True)[1]
    links = []
    for a, b in zip(*np.nonzero(np.triu(similar, 1)), strict=True):
        if group[a] != group[b]:
            links.append((int(a), int(b)))
            group[group == group[b]] = group[a]
    return links


def compare_groups(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between components inside groups of documents (group, id, component).

    A large group is dealt out in parts of about PART documents, and each pair of parts is
    compared on its own. No pairs are written, only links that join components.
    """
    parts = rows.groupBy("group").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cells = rows.join(parts, "group").select("group", "id", "component", part.alias("part"), other)
    cells = cells.select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "component")
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    cells = texts.join(broadcast_if_small(cells), "id").repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, cell in groupby(rows, key=lambda row: row[:3]):
            _, _, _, ids, components, texts = zip(*((*row[:5], shingles(row[5])) for row in cell), strict=True)
            if len(set(components)) > 1:
                links = links_inside(list(texts), np.array(components))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array([ids[link[k]] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return cells.select("group", "low", "high", "id", "component", "text").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of every document."""
    sets = stored(with_prefixes(docs), "shingles")
    equal = sets.filter("signature is not null and doc_id is not null").groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    with temporary_tables(docs.sparkSession):
        entries = (
            sets.join(equal.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
            .select("doc_id", "n_shingles", F.posexplode("prefix").alias("place", "key"))
        )
        counts = entries.groupBy("key").agg(F.count("*").alias("documents")).filter("documents > 1")
        entries = stored(entries.join(counts, "key"), "prefixes")

        # k costs its entries and, shared among k, the comparisons that they suggest.
        n = F.col("n_shingles")
        base = n - F.ceil(PERCENT * n / 100) + 1
        inside = [F.col("place") < base + (k - 1) for k in range(1, DEEPEST + 1)]
        costs = [F.struct((F.sum(F.when(i, F.col("documents") - 1).otherwise(0)) / k + ENTRY_COST * k).alias("cost"), F.lit(k).alias("k")) for k, i in enumerate(inside, 1)]
        depths = entries.groupBy("doc_id").agg(F.least(*costs)["k"].alias("need"))
        blocks = entries.join(depths, "doc_id").filter(F.col("place") < base + F.col("need") - 1)
        blocks = blocks.select("key", F.col("doc_id").alias("id"), n.alias("size"), "need")
        groups = broadcast_if_small(similar_groups(blocks, lambda pairs: similar_pairs(pairs, docs), lambda rows: compare_groups(rows, docs)))

    named = equal.join(groups, F.col("first_id") == F.col("id"), "left").select("signature", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(named, "signature", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
