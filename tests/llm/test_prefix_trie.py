"""The conversation trie against plain Python, and list ranking. All turns here are made up."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtside.llm import list_ranking, prefix_trie


def trie_by_definition(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), children, sum(n not in parents for n in below), saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("few", [0, 20_000])
def test_trie_equals_its_definition(spark, monkeypatch, few):
    monkeypatch.setattr(list_ranking, "FEW", max(few, 5))
    monkeypatch.setattr(list_ranking, "PARTITION", 50)
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 5)
    draw = random.Random(few)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["", "é", "hello"])) for _ in range(draw.randint(1, 5))] for c in range(-5, 60)}
    conversations[70] = [("user", f"turn {i}") for i in range(300)]
    conversations[71] = [*conversations[70][:200], ("user", "other")]
    conversations[90] = []
    rows = [(c, t or None, role or None, text or None, "own") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "own")], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    found = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert {tuple(r)[:8] for r in found} == trie_by_definition(conversations)
    places = sorted(p for r in found for p in (r.enter, r.exit))
    assert places == list(range(2 * len(found)))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(turns, turns).count() == 0


def test_prefix_sums_along_a_scattered_list(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "FEW", 10)
    monkeypatch.setattr(list_ranking, "PARTITION", 40)
    order = random.Random(1).sample(range(1000), 150)
    rows = [(e, n, e % 7) for e, n in zip(order, [*order[1:], -1], strict=True)]
    sums = list_ranking.prefix_sums(spark.createDataFrame(rows, "element long, following long, w long"), ["element"], ["w"])
    assert dict(sums.collect()) == {e: sum(x % 7 for x in order[:i]) for i, e in enumerate(order)}
