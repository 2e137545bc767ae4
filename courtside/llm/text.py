"""Words of whole texts as hashes, and the pass that computes columns from texts in batches.

A word is a run of bytes without ASCII white space (space and 0x09 to 0x0D). Hashes have 64
bits and are the same in every process, so they may be shuffled, joined and stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACES = b"\t\n\v\f\r "
ROWS_AT_ONCE = 500


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of the SplitMix generator)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _keys(n: int, seed: int) -> np.ndarray:
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15))


_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_KEYS = np.where(_IS_SPACE, np.uint64(0), _keys(256, 1 << 20))
_LOWER_KEYS = _BYTE_KEYS.copy()
_LOWER_KEYS[ord("A") : ord("Z") + 1] = _BYTE_KEYS[ord("a") : ord("z") + 1]
_PLACE_KEYS = _keys(4096, 1 << 30) | np.uint64(1)


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a text's bytes."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    """One hash for each word of a text, in order; `lower` reads A-Z as a-z."""
    raw = np.frombuffer(text or b"", np.uint8)
    starts, _ = word_bounds(raw)
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    place = np.arange(first, len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    longest = int(place.max()) + 1
    places = _PLACE_KEYS if longest <= len(_PLACE_KEYS) else _keys(longest, 1 << 30) | np.uint64(1)
    values = (_LOWER_KEYS if lower else _BYTE_KEYS)[raw[first:]] * places[place]
    return mix(np.add.reduceat(values, starts - first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _PLACE_KEYS[k]
    return mix(total)


def map_texts(
    docs: DataFrame,
    keep: list[str],
    fields: str,
    start: Callable[[], Callable[[list[bytes | None]], list]],
) -> DataFrame:
    """The columns `keep` of every row, and the columns `fields` computed from its text.

    `start` runs once in each task and returns a function from a list of texts (UTF-8 bytes,
    None for null) to one sequence of values for each field. Rows are handled a few hundred at
    a time, so memory does not depend on the number of rows in a partition. A field that has
    the name of a kept column replaces it.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col("text").cast("binary").alias("text_bytes"))
    out = StructType([*source.schema.fields[:-1], *new.fields])
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = columns_of(part.column(part.num_columns - 1).to_pylist())
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=out.names)

    return source.mapInArrow(run, out)
