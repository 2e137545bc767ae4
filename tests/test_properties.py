"""Properties: results do not depend on partitioning, and column rules agree with plain
Python versions of the same rules on many generated inputs (one Spark job per property)."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from courtside.functions import columns as C
from courtside.sources.landing import read_game_logs, table_path


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _py_minutes(text):
    if text is None or text == "":
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*", text)
    if not m:
        return None
    return int(m.group(1)) + int(m.group(2)) / 60


def test_minutes_rule_matches_python(spark):
    rnd = random.Random(7)
    pieces = ["", " ", "0", "7", "34", "05", "59", "75", "+3", "-2", "a", ":", "12:30"]
    texts = [None] + ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", C.minutes_played("t").alias("m")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _py_minutes(t), t


def test_rounding_matches_python_round_half_even(spark):
    rnd = random.Random(3)
    values = [rnd.randint(-100000, 100000) / 1000 for _ in range(300)] + [k / 1000 + 0.005 for k in range(0, 2000, 7)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.r for r in df.select("i", C.round_stat("v").alias("r")).collect()}
    for i, v in enumerate(values):
        assert got[i] == round(v * 100) / 100 + 0.0, v


def _py_contains(name, text):
    """'name contains text' with % (any run), _ (any one character) and backslash escapes."""
    out, i, t = [], 0, text.lower()
    while i < len(t):
        ch = t[i]
        if ch == "\\" and i + 1 < len(t):
            out.append(re.escape(t[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.search("".join(out), name, flags=re.S) is not None


def test_search_pattern_matches_python(spark):
    rnd = random.Random(5)
    alphabet = ["a", "b", "d", " ", "%", "_", "\\", "é", "A"]
    names = ["ada stone", "bob a", "a_b", "a%b", "abd", "éda b", "a\\b", "d d"]
    texts = []
    while len(texts) < 300:
        t = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 4)))
        if not (len(t) - len(t.rstrip("\\"))) % 2:  # no dangling trailing backslash
            texts.append(t)
    pairs = [(i, j, n, t) for i, t in enumerate(texts) for j, n in enumerate(names)]
    df = spark.createDataFrame(pairs, "i int, j int, n string, t string")
    got = {(r.i, r.j): r.m for r in df.select("i", "j", F.like(F.col("n"), C.search_pattern(F.col("t"))).alias("m")).collect()}
    for i, j, n, t in pairs:
        assert got[(i, j)] == _py_contains(n, t), (n, t)
