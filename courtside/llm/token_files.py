"""Token ids of documents in compact files, in ascending order of document id.

The files are Parquet; each row is a block of whole documents in a row. Its ids are written in
64-bit words: four bits name a selector, which says how many ids of which width the other sixty
bits hold, from sixty ids of one bit to one id of sixty. An id that is wider still is an escape: its
word holds no value, and the next value of the column `escapes` stands for it. `offsets` counts the
ids before each STEP-th word, so a reader can start in the middle of a block, and all words with one
selector are decoded at once.

A document's place among all ids is not written, as no task knows it. Each block has its place within
its partition, and the reader adds the totals of the partitions before, one number for each.

A null or empty text is a document of one end token. Null ids come first, and rows with the same id are
ordered by a hash of their texts. An empty table gives files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.llm.bpe import read_specification
from courtside.llm.packing import word_ids

#: Ids in a word, by selector. Each takes 60 // count bits.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = len(COUNTS)
#: Words between two entries of `offsets`.
STEP = 128
#: A block is closed when it has this many ids.
BLOCK_IDS = 1 << 17

BLOCKS = "part int, ids_before bigint, doc_id array<bigint>, sizes array<bigint>, words binary, escapes binary, offsets array<bigint>"
TOKENS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escapes and offsets of unsigned integers."""
    n = len(ids)
    padded = np.concatenate([ids, np.zeros(COUNTS[0], ids.dtype)])
    selectors, greatest, width = np.full(n, ESCAPE, np.uint8), padded, 1
    for selector in reversed(range(ESCAPE)):  # the widest window that fits wins
        count = COUNTS[selector]
        greatest = np.maximum(greatest[: len(greatest) - count + width], greatest[count - width :])
        selectors[greatest[:n] < 1 << 60 // count] = selector
        width = count
    counts = np.array([*COUNTS, 1])
    firsts, at, steps = [], 0, counts[selectors].tolist()
    while at < n:
        firsts.append(at)
        at += steps[at]
    first = np.array(firsts, np.int64)
    selectors = selectors[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, count in enumerate(COUNTS):
        here = np.flatnonzero(selectors == selector)
        for k in range(count if len(here) else 0):
            words[here] |= padded[first[here] + k].astype(np.uint64) << np.uint64(k * (60 // count))
    return words, ids[first[selectors == ESCAPE]].astype(np.uint64), first[::STEP]


def decode(words: np.ndarray, escapes: np.ndarray, offsets: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids from place `start` up to `stop` of a block, from the words that hold them."""
    if start >= stop:
        return np.zeros(0, np.uint64)
    first, last = np.searchsorted(offsets, [start, stop - 1], side="right") - 1
    skipped = int((words[: first * STEP] >> np.uint64(60) == ESCAPE).sum()) if len(escapes) else 0
    words = words[first * STEP : (last + 1) * STEP]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    counts = np.array([*COUNTS, 1])[selectors]
    place = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS):
        here = selectors == selector
        values, at = words[here], place[here]
        for k in range(count if len(at) else 0):
            out[at + k] = values >> np.uint64(k * (60 // count)) & np.uint64((1 << 60 // count) - 1)
    escaped = place[selectors == ESCAPE]
    out[escaped] = escapes[skipped : skipped + len(escaped)]
    return out[start - offsets[first] : stop - offsets[first]]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise all documents, close each with `end_id`, and write them to a new folder `path`."""
    shared = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()
    types = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, before = word_ids(shared.value), TaskContext.get().partitionId(), 0
        names, coded, n = [], [], 0

        def block() -> pa.RecordBatch:
            words, escapes, offsets = encode(np.frombuffer(b"".join(coded), "<u4"))
            row = [part, before, names, [len(c) // 4 for c in coded], words.tobytes(), escapes.tobytes(), offsets]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types.types, strict=True)], schema=types)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(doc_id.as_py())
                coded.append(known.encode(text.as_py()) + end)
                n += len(coded[-1]) // 4
                if n >= BLOCK_IDS:
                    yield block()
                    before, names, coded, n = before + n, [], [], 0
        if names:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    texts.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of such a folder: start (ids of all documents before it), n_tokens, and its ids
    as little-endian unsigned 32-bit integers."""
    rows = spark.read.schema(BLOCKS).parquet(path)
    sizes = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, n: total + n)
    totals = rows.groupBy("part").agg(F.sum(sizes)).orderBy("part").collect()
    before = dict(zip([r[0] for r in totals], np.cumsum([0, *(r[1] for r in totals)]).tolist(), strict=False))
    shared = spark.sparkContext.broadcast(before)
    names = StructType.fromDDL(TOKENS).names

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
            words, escapes = (np.frombuffer(row[c], "<u8") for c in ("words", "escapes"))
            n = np.array(row["sizes"], np.int64)
            ends = np.cumsum(n)
            ids = decode(words, escapes, np.array(row["offsets"], np.int64), 0, int(ends[-1])).astype("<u4").tobytes()
            texts = [ids[4 * a : 4 * b] for a, b in zip((ends - n).tolist(), ends.tolist(), strict=True)]
            start = shared.value[row["part"]] + row["ids_before"] + ends - n
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_id"], pa.int64()), pa.array(start), pa.array(n), pa.array(texts, pa.binary())], names=names)

    return rows.mapInArrow(documents, TOKENS)
