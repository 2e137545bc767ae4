"""Scoring texts with a maximum-entropy language model.

A token's probability is that of its class given the tokens before it, times its own share of the
class. Frequent words are classes of their own, all others share classes by their last letters. The
classes' softmax has hashed features: the last token, the one before it, both together, and the
position's bias. Each partition runs gradient steps over its documents from common weights; the
averaged result starts the next round, in which other documents have their turn, so that all
training documents are seen once. Word counts come from all training documents as well.

Tokens are the lower-case words of the text and one end. A null text counts as empty and has the end
only. Words not seen in training share what is set aside for one unseen word of their class. Repeated
rows are scored each. Without training documents all counts are 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.text import map_texts, mix, word_bounds, word_hashes

END = np.uint64(0x9E3779B97F4A7C15)
OWN_CLASSES = 32
SUFFIX_CLASSES = 32
CLASSES = OWN_CLASSES + SUFFIX_CLASSES
#: Words whose counts every task gets; the others' are joined.
SHARED_WORDS = 131_072
ROWS = 1 << 14
ROUNDS = 2
STEP = 0.5
TOKENS_AT_ONCE = 4096
#: Texts are split into words together, up to about so many bytes.
BYTES_AT_ONCE = 1 << 17
#: Rows with gradients of at most so many tokens are added up together.
FEW_VALUES = 8


def joined_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """tokens() of some short texts, or of one text of any length."""
    joined = b" ".join(texts)
    raw = np.frombuffer(joined.lower(), np.uint8)
    starts, ends = word_bounds(raw)
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    before = np.searchsorted(starts, text_starts)
    sizes = np.diff(before)
    last = raw[ends - 1].astype(np.uint64) * np.uint64(257) + raw[np.maximum(ends - 2, np.repeat(text_starts[:-1], sizes))]
    suffix = OWN_CLASSES + (mix(last) % np.uint64(SUFFIX_CLASSES)).astype(np.int64)
    return np.insert(word_hashes(joined, lower=True), before[1:], END), np.insert(suffix, before[1:], OWN_CLASSES), sizes + 1


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, the class that each one's last two letters give it, and each text's number of tokens."""
    texts = [t or b"" for t in texts]
    part = np.cumsum([len(t) for t in texts]) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    words, suffixes, sizes = zip(*(joined_tokens(texts[a:b]) for a, b in pairwise(cuts)), strict=True)
    return np.concatenate(words), np.concatenate(suffixes), np.concatenate(sizes)


def word_counts(docs: DataFrame) -> DataFrame:
    """word, suffix (its class by last letters) and n over all texts."""
    def columns(texts):
        words, suffixes, _ = tokens(texts)
        words, at, n = np.unique(words, return_index=True, return_counts=True)
        rows = {"word": words.view(np.int64), "suffix": suffixes[at], "n": n}
        # One list for the whole batch, in its first row.
        return [[rows[c].tolist(), *[[]] * (len(texts) - 1)] for c in ("word", "suffix", "n")]

    lists = map_texts(docs, [], "word array<bigint>, suffix array<int>, n array<bigint>", lambda: columns)
    rows = lists.select(F.explode(F.arrays_zip("word", "suffix", "n")).alias("r")).select("r.*")
    return stored(rows.groupBy("word").agg(F.min("suffix").alias("suffix"), F.sum("n").alias("n")), "word-counts")


@dataclass
class Vocabulary:
    """Shared words by hash, and the sizes of all classes."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray

    def classes(self, words: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its count (-1 for words that are not shared)."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        own = np.where(known, self.own[at], -1) if len(self.words) else np.full(len(words), -1)
        return np.where(own >= 0, own, suffixes), np.where(known, self.counts[at], -1) if len(self.words) else own


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toPandas()
    own = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), -1)
    sizes = np.zeros((CLASSES, 2))
    for r in counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["suffix"]] = r["n"], r["v"]
    total, distinct = sizes.sum(axis=0).astype(int).tolist()
    for c, (suffix, n) in enumerate(zip(top["suffix"][:OWN_CLASSES], top["n"][:OWN_CLASSES], strict=True)):
        sizes[suffix] -= n, 1
        sizes[c] += n, 1
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top["n"].to_numpy(np.int64)[order], own[order], total, distinct, sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))


def features(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the weights for each token, beside the first one for all: last token, the one before, and both.

    `first` is each token's place in its text; before its start there are only ends.
    """
    one = np.where(first > 0, np.roll(words, 1), END)
    two = np.where(first > 1, np.roll(words, 2), END)
    hashed = [mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(one * np.uint64(3) + two)]
    return np.stack([(1 + h % np.uint64(ROWS - 1)).astype(np.int64) for h in hashed], axis=1)


def probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    p = weights.take(rows[:, 0], axis=0)
    p += weights[0]
    for k in range(1, rows.shape[1]):
        p += weights.take(rows[:, k], axis=0)
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def sums_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in `rows`, and for each the sum of the values whose rows have it."""
    # The numbers fit 16 bits, which sort fastest.
    numbers = rows.astype(np.int16).ravel()
    order = np.argsort(numbers, kind="stable")
    ordered, owner = numbers[order], order // rows.shape[1]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(starts, len(ordered)))
    sums = values.take(owner[starts], axis=0)
    # Most numbers occur a few times only: all second values are taken at once, then all third ones.
    few = np.flatnonzero((counts > 1) & (counts <= FEW_VALUES))
    others = values.take(owner[starts[few] + 1], axis=0)
    for k in range(2, FEW_VALUES):
        more = np.flatnonzero(counts[few] > k)
        others[more] += values.take(owner[starts[few[more]] + k], axis=0)
    sums[few] += others
    many = counts > FEW_VALUES
    if many.any():
        places = np.cumsum(counts[many]) - counts[many]
        sums[many] = np.add.reduceat(values.take(owner[np.repeat(many, counts)], axis=0), places, axis=0)
    return ordered[starts], sums


def step(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step over some tokens, with a rate for each row by its past gradients."""
    error = probabilities(weights, rows)
    np.negative(error, out=error)
    error[np.arange(len(rows)), classes] += 1
    touched, sums = sums_by_row(error, rows)
    touched, gradient = np.append(0, touched), np.vstack([error.sum(axis=0), sums])
    squares[touched] += np.square(gradient).mean(axis=1)
    gradient *= STEP
    gradient /= np.sqrt(squares[touched] + 1)[:, None]
    weights[touched] += gradient


def batch_tokens(texts: list[bytes | None], known: Vocabulary):
    """Documents' numbers, feature rows, classes, counts and hashes of a batch's tokens."""
    words, suffixes, sizes = tokens(texts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    classes, counts = known.classes(words, suffixes)
    return np.repeat(np.arange(len(texts)), sizes), features(words, place), classes, counts, words


def train(docs: DataFrame, known: Vocabulary) -> np.ndarray:
    """Weights after ROUNDS rounds of averaged gradient steps; each document is in one round."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for turn in range(ROUNDS):
        shared = context.broadcast((known, weights))

        def learn(batches, shared=shared):
            known, start = shared.value
            own, squares, seen = start.copy(), np.zeros(ROWS, np.float32), 0
            for texts in batched((row["text"] for row in batches), 32):
                _, rows, classes, _, _ = batch_tokens(texts, known)
                for at in range(0, len(rows), TOKENS_AT_ONCE):
                    step(own, squares, rows[at : at + TOKENS_AT_ONCE], classes[at : at + TOKENS_AT_ONCE])
                seen += len(rows)
            # Partitions count by their tokens.
            yield own * np.float32(seen), seen

        part = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("turn")), F.lit(ROUNDS)) == turn).select(F.col("text").cast("binary").alias("text"))
        if not part.rdd.getNumPartitions():
            continue
        total, seen = part.rdd.mapPartitions(learn).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        weights = total / np.float32(seen) if seen else weights
    return weights


def score(docs: DataFrame, keep: list[str], training: Column) -> DataFrame:
    """The columns `keep` and, for every text, its token counts and log10 probabilities.

    `training` marks the documents to learn from. base_score is by smoothed word counts alone.
    """
    counts = word_counts(docs.filter(training))
    known = vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast((known, train(docs.filter(training), known)))

    def start():
        (known, weights), part, row = shared.value, TaskContext.get().partitionId() << 40, 0

        def columns(texts):
            nonlocal row
            doc, rows, classes, n, words = batch_tokens(texts, known)
            logs = -np.log10(known.class_total[classes])
            for at in range(0, len(rows), TOKENS_AT_ONCE):
                here = slice(at, at + TOKENS_AT_ONCE)
                p = probabilities(weights, rows[here])
                logs[here] += np.log10(np.maximum(p[np.arange(len(p)), classes[here]], 1e-30))
            shared_word = n >= 0

            def per_doc(values):
                return np.bincount(doc, values, len(texts))

            rare = np.split(words[~shared_word].view(np.int64), np.cumsum(np.bincount(doc[~shared_word], minlength=len(texts)))[:-1])
            keys = part + row + np.arange(len(texts))
            row += len(texts)
            return [keys, np.bincount(doc, minlength=len(texts)), per_doc(shared_word).astype(np.int64), per_doc(np.where(shared_word, np.log10(np.maximum(n, 0) + 0.5), 0)), per_doc(logs), rare]

        return columns

    rows = stored(map_texts(docs, keep, "row_key bigint, n_tokens bigint, n_shared bigint, shared_logs double, class_logs double, rare array<bigint>", start), "scores")
    rare = rows.select("row_key", F.explode("rare").alias("word")).groupBy("row_key", "word").agg(F.count("*").alias("times"))
    joined = rare.join(counts.select("word", "n"), "word", "left").groupBy("row_key").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
    )
    logs = F.col("shared_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return rows.join(joined, "row_key", "left").select(
        *keep, "n_tokens", (F.col("n_shared") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(known.total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(known.total + 0.5 * (known.distinct + 1)))).alias("base_score"), (logs + F.col("class_logs")).alias("score"),
    )
