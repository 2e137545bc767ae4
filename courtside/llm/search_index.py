"""Exact BM25 search: an inverted index in shards, each of which is scored in full.

Each shard indexes some thousand documents. A query is scored in each shard with statistics of all
documents, and the shards' best results are merged, so the result is that of one large index.

The queries are documents themselves, and all distinct terms of their texts are searched. Such a
query shares terms with nearly every document, so bounds would rule out next to none; instead, terms
that many of a shard's documents have are scored by one matrix product for many queries. It is only
precise enough to find the candidates, whose scores are then added up term by term.

Terms are lower-case words. Null, empty and unmatched queries have no results. Equal scores are
ordered by document id. Documents with a null id are indexed and can be found; as queries they are
left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.text import word_hashes

K1, B = 1.2, 0.75
#: A shard is closed at this many tokens.
SHARD_TOKENS = 2_000_000
#: A term is common in a shard if at least one of so many documents has it.
COMMON = 24
#: Queries of one matrix product.
PRODUCT = 256
#: Relative error that the products of 32-bit numbers stay below.
ERROR = 1e-3
#: Terms of the queries that are searched in a shard at once.
TERMS_AT_ONCE = 1_000_000
SHARD = "shard bigint, doc_ids array<bigint>, lengths array<int>, terms array<bigint>, documents array<int>, doc_numbers binary, frequencies binary"


def build_index(docs: DataFrame) -> DataFrame:
    """One row for each shard: its documents, and its terms with their documents and frequencies."""

    def shard(number: int, ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.int32)
        words, doc = np.concatenate(texts), np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
        order = np.lexsort((doc, words))
        words, doc = words[order], doc[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1]))[: len(words)])
        frequency = np.diff(np.append(first, len(words))).astype(np.uint32)
        terms, documents = np.unique(words[first], return_counts=True)
        lists = [ids, lengths, terms.view(np.int64), documents.astype(np.int32)]
        arrays = [pa.array([x], pa.list_(t)) for x, t in zip(lists, (pa.int64(), pa.int32(), pa.int64(), pa.int32()), strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), *arrays, pa.array([doc[first].tobytes()], pa.binary()), pa.array([frequency.tobytes()], pa.binary())],
            names=["shard", "doc_ids", "lengths", "terms", "documents", "doc_numbers", "frequencies"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(word_hashes(text.as_py(), lower=True))
                size += len(texts[-1]) + 1  # a document counts even without words
                if size >= SHARD_TOKENS:
                    yield shard(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield shard(number, ids, texts)

    return stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(build, SHARD), "index")


def document_queries(docs: DataFrame, index: DataFrame, total: int) -> DataFrame:
    """query_id, terms and weights (their rarity) of all distinct terms of each text."""
    rarity = F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5))
    frequent = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.documents").alias("df"))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                terms = np.unique(word_hashes(text.as_py(), lower=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), doc_id, np.int64)), pa.array(terms.view(np.int64))], names=["query_id", "term"])

    words = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(columns, "query_id bigint, term bigint")
    rated = words.join(frequent, "term").select("query_id", F.struct("term", rarity.alias("weight")).alias("t"))
    return rated.groupBy("query_id").agg(F.sort_array(F.collect_list("t")).alias("terms")).select("query_id", "terms.term", "terms.weight")


def ranges(starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places from starts[a] to starts[a + 1] for each a of `at`, and the place in `at` of each."""
    counts = starts[at + 1] - starts[at]
    owner = np.repeat(np.arange(len(at)), counts)
    return np.arange(len(owner)) + (starts[at] - np.cumsum(counts) + counts)[owner], owner


class Shard:
    """A shard's postings with their BM25 contributions, before the terms' weights."""

    def __init__(self, row: dict[str, pa.Scalar], mean_length: float):
        ids = row["doc_ids"].values
        self.ids, self.named = ids.fill_null(0).to_numpy(), np.array(ids.is_valid())
        self.terms = row["terms"].values.to_numpy().view(np.uint64)
        documents = row["documents"].values.to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(documents)]).astype(np.int64)
        self.docs = np.frombuffer(row["doc_numbers"].as_buffer(), np.uint32).astype(np.int64)
        tf = np.frombuffer(row["frequencies"].as_buffer(), np.uint32).astype(np.float64)
        length = row["lengths"].values.to_numpy().astype(np.float64)[self.docs]
        self.values = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
        common = documents * COMMON >= len(self.ids)
        # The row of each term in the table of common terms, or -1.
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        rows = np.repeat(self.row, documents)
        self.table = np.zeros((int(common.sum()), len(self.ids)), np.float32)
        self.table[rows[rows >= 0], self.docs[rows >= 0]] = self.values[rows >= 0]
        # The same postings by document, each with its terms in ascending order.
        order = np.argsort(self.docs, kind="stable")
        self.doc_starts = np.searchsorted(self.docs[order], np.arange(len(self.ids) + 1))
        self.doc_terms = np.repeat(np.arange(len(self.terms)), documents)[order]
        self.doc_values = self.values[order]
        self.weights = np.zeros(len(self.terms))

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers and scores of the k best documents for each query (terms, weights), equal scores by id."""
        for first in range(0, len(queries), PRODUCT):
            known, weights = [], np.zeros((len(queries[first : first + PRODUCT]), len(self.table)), np.float32)
            for i, (terms, weight) in enumerate(queries[first : first + PRODUCT]):
                at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
                found = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
                at, weight = at[found], weight[found]
                known.append((at, weight))
                common = self.row[at] >= 0
                weights[i, self.row[at[common]]] = weight[common]
            for (at, weight), rough in zip(known, weights @ self.table, strict=True):
                yield self.best(at, weight, rough, k)

    def best(self, at: np.ndarray, weight: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents, given the rough scores of the common terms."""
        rare = self.row[at] < 0
        places, term = ranges(self.starts, at[rare])
        rough = rough + np.bincount(self.docs[places], self.values[places] * weight[rare][term], len(rough))
        least = np.partition(rough, -k)[-k] * (1 - 2 * ERROR) if len(rough) > k else 0.0
        found = np.flatnonzero((rough >= least) & (rough > 0))
        # Each document's terms are added in the same order in all shards, so equal texts get equal scores.
        self.weights[at] = weight
        places, place = ranges(self.doc_starts, found)
        scores = np.bincount(place, self.doc_values[places] * self.weights[self.doc_terms[places]], len(found))
        self.weights[at] = 0
        top = np.lexsort((self.ids[found], self.named[found], -scores))[:k]
        return found[top], scores[top]


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the k best documents for each of the query documents."""
    index = build_index(docs)
    total, tokens = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()
    mean_length = max((tokens or 0) / max(total or 0, 1), 1.0)
    asked = stored(document_queries(queries, index, total or 0), "queries")
    parts = max(1, -(-(asked.agg(F.sum(F.size("term"))).first()[0] or 0) // TERMS_AT_ONCE))
    blocks = asked.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")).agg(F.collect_list(F.struct("query_id", "term", "weight")).alias("queries"))
    blocks = stored(blocks.select("queries"), "query-blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                if row["shard"] != number:
                    number, shard = row["shard"], Shard(row, mean_length)
                asked = row["queries"].values
                ids, terms, weights = (asked.field(name) for name in ("query_id", "term", "weight"))
                texts = [(t.values.to_numpy().view(np.uint64), w.values.to_numpy()) for t, w in zip(terms, weights, strict=True)]
                found, scores = zip(*shard.search(texts, k), strict=True)
                doc = np.concatenate(found)
                columns = [np.repeat(ids.to_numpy(), [len(f) for f in found]), pa.array(shard.ids[doc], mask=~shard.named[doc]), np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "doc_id", "score"])

    # Every shard meets every block of queries; both are read where they are needed, not shuffled.
    met = index.hint("shuffle_replicate_nl").crossJoin(blocks)
    results = met.mapInArrow(run, "query_id bigint, doc_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return results.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
