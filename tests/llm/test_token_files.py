"""Token files: the word coding, and an exact round trip of documents through files."""

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm import token_files

ids = st.one_of(st.integers(0, 1), st.integers(0, 70_000), st.integers(0, 2**64 - 1))


@given(st.lists(ids, max_size=700), st.data())
def test_any_part_of_a_block_decodes(values, data):
    words, escapes, offsets = token_files.encode(np.array(values, np.uint64))
    assert len(escapes) == sum(v >= 2**60 for v in values)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    for a, b in ((0, len(values)), (start, stop)):
        assert token_files.decode(words, escapes, offsets, a, b).tolist() == values[a:b]


def test_narrow_ids_share_words():
    words, _, _ = token_files.encode(np.array([1] * 60 + [32_000] * 8, np.uint32))
    assert len(words) == 3


@pytest.mark.parametrize("block", [50, 1 << 17])
def test_documents_survive_the_round_trip_in_order(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    texts = {7: "The cat sat.", None: "no id", -3: None, 2: "", 5: "É " * 3000, 11: "x\ny", 4: " \t"}
    rows = [(i, t, "own") for i, t in texts.items()] + [(7, "The cat sat.", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    token_files.write_tokens(docs, f"{scratch}/tokens", file, end_id=2)
    found = sorted(token_files.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -3, 2, 4, 5, 7, 7, 11]
    start = 0
    for row in found:
        expected = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert crc32(row.ids) == crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{scratch}/none", file, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0
