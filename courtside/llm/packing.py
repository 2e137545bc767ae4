"""Packing documents into training sequences of equal length: concatenate and cut.

All documents' tokens, each document closed by an end token, form one long row that is cut every
`length` tokens. The first pass tokenises every document once, stores the ids, and counts the
tokens of each partition. Prefix sums over these counts (one number for each partition) tell
where each partition begins in the long row, so the second pass cuts every document on its own.
Sequences that span documents or partitions need no shuffle: they are the pieces with the same
sequence_id. Only the last sequence can be short.

A null or empty text is a document of one end token. Repeated rows are packed each. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from courtside.llm.bpe import WordIds, byte_letters, read_specification
from courtside.llm.storage import stored
from courtside.llm.text import map_texts

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@lru_cache(maxsize=2)
def word_ids(specification: str) -> WordIds:
    """The words' ids, with the library's own merges for each piece."""
    model, letters = Tokenizer.from_str(specification).model, byte_letters()
    return WordIds(specification, lambda piece: [t.id for t in model.tokenize("".join(map(letters.__getitem__, piece)))])


def tokenise(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Every document's ids with its end token, its partition, and the tokens before it there."""
    shared = docs.sparkSession.sparkContext.broadcast(read_specification(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def start():
        words, part, before = word_ids(shared.value), TaskContext.get().partitionId(), 0

        def columns(texts):
            nonlocal before
            ids = [words.encode(t) + end for t in texts]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            return [[part] * len(ids), starts, sizes, ids]

        return columns

    return map_texts(docs, ["doc_id"], "part int, part_start bigint, doc_tokens bigint, ids binary", start)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into sequences of `length` tokens; one row for each piece of a document.

    start is the number of the document's tokens before the piece, offset the piece's place in
    its sequence, and ids its tokens as little-endian unsigned 32-bit integers.
    """
    tokens = stored(tokenise(docs, tokenizer_file, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens")).orderBy("part").collect()
    before = dict(zip([r[0] for r in totals], np.cumsum([0, *(r[1] for r in totals)]).tolist(), strict=False))
    shared = docs.sparkSession.sparkContext.broadcast(before)
    names = StructType.fromDDL(PIECES).names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                first = np.array([shared.value[p] for p in part["part"].to_pylist()], np.int64) + part["part_start"].to_numpy()
                sizes = part["doc_tokens"].to_numpy()
                # A document has one piece in each sequence that it reaches into.
                pieces = (first + sizes - 1) // length - first // length + 1
                row = np.repeat(np.arange(len(sizes)), pieces)
                sequence = (first // length)[row] + np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
                begin = np.maximum(sequence * length, first[row])
                stop = np.minimum((sequence + 1) * length, (first + sizes)[row])
                start = begin - first[row]
                ids = part["ids"].to_pylist()
                cuts = [ids[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (stop - first[row]).tolist(), strict=True)]
                columns = [part["doc_id"].take(pa.array(row)), start, stop - begin, sizes[row], sequence, begin - sequence * length, pa.array(cuts, pa.binary())]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return tokens.mapInArrow(cut, PIECES)
