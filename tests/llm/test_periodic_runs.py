"""Periodic runs against their definition, on short made-up sequences of few different words."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import periodic_runs
from courtside.llm.text import word_hashes


def runs_by_definition(words, least):
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period counts
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def lyndon_by_definition(text):
    lengths = []
    for i in range(len(text)):
        lengths.append(max(k for k in range(1, len(text) - i + 1) if all(text[i : i + k] < text[i + j : i + k] for j in range(1, k))))
    return lengths


letters = st.lists(st.integers(0, 2), min_size=1, max_size=40)
pieces = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)), min_size=1, max_size=6)


@settings(max_examples=300, deadline=None)
@given(letters)
def test_longest_lyndon_words(text):
    assert periodic_runs.lyndon_lengths(np.array(text)).tolist() == lyndon_by_definition(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, min_size=1, max_size=4), st.sampled_from([4, 5, 12]))
def test_runs_equal_their_definition(texts, least):
    texts = [[str(w) for piece, times in text for w in piece * times] for text in texts]
    found = periodic_runs.runs_of_texts([word_hashes(" ".join(t).encode()) for t in texts], least)
    assert [[tuple(r) for r in runs.tolist()] for runs in found] == [runs_by_definition(t, least) for t in texts]


def test_long_runs_and_small_portions(monkeypatch):
    monkeypatch.setattr(periodic_runs, "SORTED_AT_ONCE", 50)
    texts = [["a", "b", "c"] * 5000 + ["d"], [str(i) for i in range(100)], ["x"] * 40 + ["y"] + ["x"] * 40]
    found = periodic_runs.runs_of_texts([word_hashes(" ".join(t).encode()) for t in texts])
    assert [r.tolist() for r in found] == [[[0, 15000, 3]], [], [[0, 40, 1], [41, 40, 1]]]


def test_collapsed_documents(spark):
    texts = ["so it goes on \n" + "again and " * 9 + "then", "plain text", None, "", "é " * 12, "é " * 11]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(5, "é " * 11, "own")], "doc_id long, text string, runs string").repartition(2)
    rows = sorted(periodic_runs.collapse_runs(docs, ["doc_id"]).collect(), key=lambda r: r.doc_id)
    assert [r.collapsed for r in rows] == ["so it goes on again and then", "plain text", "", "", "é", *[" ".join("é" * 11)] * 2]
    assert [[tuple(run) for run in r.runs] for r in rows] == [[(4, 18, 2)], [], [], [], [(0, 12, 1)], [], []]
    assert [r.n_words for r in rows] == [23, 2, 0, 0, 12, 11, 11]
    assert periodic_runs.collapse_runs(docs.limit(0), ["doc_id"]).count() == 0
