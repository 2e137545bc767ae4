"""Search results against scoring every document."""

import math
from collections import Counter

from courtside.llm import search_index


def brute_force(texts, queries, k):
    words = {d: (t or "").lower().split() for d, t in texts.items()}
    df = Counter(w for ws in words.values() for w in set(ws))
    mean = sum(map(len, words.values())) / len(words)
    idf = {w: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    out = {}
    for q in queries:
        terms = set(words[q])
        scores = {}
        for d, ws in words.items():
            tf = Counter(ws)
            s = sum(idf[w] * tf[w] * 2.2 / (tf[w] + 1.2 * (0.25 + 0.75 * len(ws) / mean)) for w in terms)
            if s:
                scores[d] = s
        out[q] = sorted(scores.values(), reverse=True)[:k]
    return out


def test_whole_texts_are_searched_as_by_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search_index, "PRODUCT", 4)
    monkeypatch.setattr(search_index, "TERMS_AT_ONCE", 50)
    texts = {i: " ".join(f"w{(i * j * j + j) % (7 + i % 50)}x{i % 9}" for j in range(3 + i % 30)) for i in range(400)}
    texts |= {400: None, 401: "", 402: "only once here", 403: texts[20]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = search_index.search(docs, docs.filter("doc_id % 20 = 0"), k=7).collect()
    expected = brute_force(texts, [d for d in texts if d % 20 == 0], 7)
    found = {q: [r.score for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in expected}
    assert found.keys() == expected.keys()
    for q, scores in expected.items():
        assert len(found[q]) == len(scores)
        assert all(abs(a - b) < 1e-9 for a, b in zip(found[q], scores, strict=True))
    assert not found[400]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert search_index.search(docs, docs).count() == 0


def test_ids_of_any_kind_come_back_in_order_of_ties(spark):
    docs = spark.createDataFrame([(-7, "red fox"), (None, "red fox"), (0, "red fox"), (20, "red fox jumps"), (3, "blue"), (4, "")], "doc_id long, text string").repartition(2)
    rows = search_index.search(docs, docs.filter("doc_id = 20")).collect()
    assert [r.doc_id for r in sorted(rows, key=lambda r: r["rank"])] == [20, None, -7, 0]
