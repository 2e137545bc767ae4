"""Toxicity of whole texts by two Kneser-Ney models, one of toxic and one of ordinary documents.

The models spell words letter by letter. Each letter is predicted from up to seven before it, with
counts of the model's own class; what these counts leave to rare and unseen spellings goes by
shorter contexts, whose counts both classes share. An expression that is rare itself thus scores
by the stem that it has in common with others. A document is compared by its two log-likelihoods
per word, and this difference is turned into a probability on labelled documents kept apart.

The models are fitted on at most FIT_DOCUMENTS labelled documents of each class, scoring covers
all texts. Texts that are null or have no letters score like harmless ones. Labels that are null
or have no document are left out; without any labels every score is 0.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.calibration import Calibration, labelled_sample
from courtside.llm.storage import stored
from courtside.llm.text import map_texts

ORDER = 8
#: Labelled documents of each class that the models are fitted on.
FIT_DOCUMENTS = 5_000
DISCOUNT = 0.75
#: A word's log-likelihoods must differ by more than this to count; smaller differences are noise.
MARGIN = 2.0
REMEMBERED_WORDS = 400_000
LETTERS = r"[^\p{L}]+"
SPLIT = regex.compile(LETTERS)


@dataclass
class Comparison:
    """Log-likelihood of the toxic model less that of the ordinary one, for spellings and for contexts."""

    seen: dict[str, float]
    unseen: dict[str, float]

    def word(self, word: str) -> float:
        text, total = f"^{word}$", 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - ORDER) : end]
            total += self.seen[gram] if gram in self.seen else self.unseen.get(gram[:-1], 0.0)
        return total


def spelling_counts(docs: DataFrame) -> pd.DataFrame:
    """Counts of letters with their contexts in the toxic and the ordinary documents (text, toxic)."""
    words = docs.select("toxic", F.explode(F.split(F.lower("text"), LETTERS)).alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    grams = F.expr(f"explode(transform(sequence(2, length(word) + 2), i -> substring(concat('^', word, '$'), greatest(1, i - {ORDER - 1}), least(i, {ORDER}))))")
    return counts.select(grams.alias("gram"), "toxic", "ordinary").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).filter("toxic + ordinary > 1").toPandas()


def compare_models(counts: pd.DataFrame) -> Comparison:
    """Both classes' Kneser-Ney probabilities, as differences of their logarithms."""
    grams = counts["gram"].tolist()
    before = [defaultdict(set) for _ in range(2)]
    for g in grams:
        before[0][g[-2:]].add(g[-3:])
        before[1][g[-3:]].add(g[-4:])
    pair, triple = ({g: len(s) for g, s in b.items()} for b in before)
    pair_sum, triple_sum = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for table, sums in ((pair, pair_sum), (triple, triple_sum)):
        for g, n in table.items():
            sums[g[:-1]][0] += n
            sums[g[:-1]][1] += 1
    letters = len({g[-1] for g in grams}) + 1

    def backoff(gram: str) -> float:
        p = 1 / letters
        for part, table, sums in ((gram[-2:], pair, pair_sum), (gram[-3:], triple, triple_sum)):
            total, kinds = sums.get(part[:-1], (0, 0))
            if total:
                p = (max(table.get(part, 0) - DISCOUNT, 0) + DISCOUNT * kinds * p) / total
        return p

    contexts = defaultdict(lambda: [0, 0, 0, 0])
    rows = list(zip(grams, counts["toxic"].tolist(), counts["ordinary"].tolist(), strict=True))
    for g, t, o in rows:
        c = contexts[g[:-1]]
        c[0] += t
        c[1] += t > 0
        c[2] += o
        c[3] += o > 0

    def p(n: int, total: int, kinds: int, q: float) -> float:
        return (max(n - DISCOUNT, 0) + DISCOUNT * kinds * q) / total if total else q

    seen = {}
    for g, t, o in rows:
        c, q = contexts[g[:-1]], backoff(g)
        seen[g] = log(p(t, c[0], c[1], q) / p(o, c[2], c[3], q))
    # An unseen letter gets its shared probability times what the discounts set free.
    return Comparison(seen, {h: log(p(0, c[0], c[1], 1.0) / p(0, c[2], c[3], 1.0)) for h, c in contexts.items()})


@dataclass
class ToxicityModel:
    """Scores texts; made by fit_toxicity."""

    words: dict[str, float]
    comparison: Comparison
    calibration: Calibration | None = None

    def difference(self, text: bytes | None) -> float:
        """Log-likelihoods' difference per word. A word counts by what exceeds MARGIN."""
        words = [w for w in SPLIT.split((text or b"").decode().lower()) if w]
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        total = 0.0
        for word in words:
            value = known.get(word)
            if value is None:
                value = known[word] = max(self.comparison.word(word) - MARGIN, 0.0)
            total += value
        return total / max(len(words), 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents (doc_id, text) that have a label (doc_id, toxic)."""
    sample = stored(labelled_sample(docs, labels, "toxic", FIT_DOCUMENTS), "labelled")
    model = ToxicityModel({}, compare_models(spelling_counts(sample.filter("not aside").withColumnRenamed("label", "toxic"))))
    aside = differences(sample.filter("aside"), ["label"], model).toPandas()
    shares = {r["toxic"]: r["count"] for r in labels.filter("toxic in (0, 1)").groupBy("toxic").count().collect()}
    drawn = aside["label"].value_counts().to_dict()
    # The sample holds too many toxic documents; weights restore their share.
    scale = len(aside) / max(sum(shares.values()), 1)
    weights = {y: scale * shares.get(y, 0) / max(drawn.get(y, 0), 1) for y in (0, 1)}
    model.calibration = Calibration(aside["difference"].to_numpy(), aside["label"].to_numpy(), weights)
    return model


def differences(docs: DataFrame, keep: list[str], model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, keep, "difference double", lambda: lambda texts: [[shared.value.difference(t) for t in texts]])


def score_toxicity(docs: DataFrame, keep: list[str], model: ToxicityModel) -> DataFrame:
    """The columns `keep` and toxicity, the probability that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        return lambda texts: [model.calibration(np.array([model.difference(t) for t in texts], float))]

    return map_texts(docs, keep, "toxicity double", start)
