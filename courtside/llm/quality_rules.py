"""Quality rules as weak supervision.

Each rule looks at counts of a text and votes "good" or "bad", or abstains. Expectation-
maximisation over the votes of all documents estimates how often each rule votes which way for
good and for bad documents, without labels. A document is kept when its posterior probability
of being good reaches a threshold, so that one failed rule alone need not reject it.

A text that is null, empty or only white space has no words; every count is 0 and it fails the
base rule. Repeated rows and ties get equal results. An empty table gives an empty result and a
model with its starting values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import SPACES, map_texts, window_hashes, word_hashes

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct_words long, n_echoes long, n_upper long, n_marks long, n_plain long, n_lines long"

_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words inside windows of `size` words that occur at least twice in the text."""
    windows = window_hashes(words, size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    change[at] += 1
    change[at + size] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS."""
    text = text or b""
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    size = len(text)
    return (
        len(words),
        len(text.translate(None, SPACES + _CONTINUATION)),
        size - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(np.unique(words)),
        int(np.count_nonzero(words[1:] == words[:-1])),
        size - len(text.translate(None, _UPPER)),
        size - len(text.translate(None, _MARKS)),
        len(text.translate(None, SPACES + _CONTINUATION + _PUNCTUATION)),
        len(lines),
    )


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` and the text counts of every document."""
    n = len(COUNTS.split(","))
    return map_texts(docs, keep, COUNTS, lambda: lambda texts: list(zip(*map(text_counts, texts), strict=True)) or [[]] * n)


@dataclass(frozen=True)
class Rule:
    """Votes "bad" above `bad`, "good" up to `good`, and abstains in between."""

    name: str
    value: Callable[[], Column]
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.value() > self.bad, 2).when(self.value() <= self.good, 1).otherwise(0)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: Limits of ordinary prose: share of characters, words or lines.
RULES = (
    Rule("symbols", lambda: _share("n_symbols", "word_chars"), 0.02, 0.08),
    Rule("punctuation", lambda: 1 - _share("n_plain", "word_chars"), 0.07, 0.12),
    Rule("capitals", lambda: _share("n_upper", "word_chars"), 0.10, 0.30),
    Rule("marks", lambda: _share("n_marks", "n_words"), 0.05, 0.25),
    Rule("echoed words", lambda: _share("n_echoes", "n_words"), 0.10, 0.25),
    Rule("repeated lines", lambda: _share("n_dup_lines", "n_lines"), 0.30, 0.60),
    Rule("few distinct words", lambda: 1 - _share("n_distinct_words", "n_words") - 0.1 * F.log10(F.greatest(F.col("n_words"), F.lit(1))), 0.25, 0.45),
)


@dataclass(frozen=True)
class RuleModel:
    """log_odds[rule][vote]: what a vote (0 abstains, 1 good, 2 bad) adds to the log odds of "good"."""

    prior: float
    log_odds: tuple[tuple[float, ...], ...]

    def posterior(self) -> Column:
        total = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for rule, odds in zip(RULES, self.log_odds, strict=True):
            total = total + F.element_at(F.array(*map(F.lit, odds)), rule.vote() + 1)
        return 1 / (1 + F.exp(-total))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> RuleModel:
    """Expectation-maximisation over distinct vote patterns (rows of `votes`) and their counts.

    It starts from the belief that rules are mostly right when they vote, and adds a few made-up
    votes of that kind, which keeps estimates of rarely used votes away from 0 and 1.
    """
    start = np.array([[0.30, 0.68, 0.02], [0.30, 0.40, 0.30]])  # of good and bad documents: abstain, good, bad
    rates = np.repeat(start[None], votes.shape[1], axis=0)
    prior = np.array([0.8, 0.2])
    for _ in range(rounds if len(votes) else 0):
        log = np.log(prior) + sum(np.log(rates[j][:, votes[:, j]]).T for j in range(votes.shape[1]))
        belief = np.exp(log - log.max(axis=1, keepdims=True))
        belief = belief / belief.sum(axis=1, keepdims=True) * counts[:, None]
        prior = (belief.sum(axis=0) + [8, 2]) / (counts.sum() + 10)
        for j in range(votes.shape[1]):
            seen = np.stack([belief[votes[:, j] == v].sum(axis=0) for v in range(3)], axis=1) + 10 * start
            rates[j] = seen / seen.sum(axis=1, keepdims=True)
    return RuleModel(float(prior[0]), tuple(tuple(map(float, np.log(r[0] / r[1]))) for r in rates))


def fit_rules(docs: DataFrame) -> RuleModel:
    """Estimate the rules' accuracies from the votes for all documents with enough words.

    Only the counts of distinct vote patterns, at most 3 to the power of the number of rules,
    reach the driver.
    """
    votes = [rule.vote().alias(f"vote_{j}") for j, rule in enumerate(RULES)]
    rows = with_counts(docs, []).filter(~base_failed()).select(*votes).groupBy(*(f"vote_{j}" for j in range(len(RULES)))).count().collect()
    table = np.array([tuple(r) for r in rows], np.int64).reshape(len(rows), len(RULES) + 1)
    return estimate(table[:, :-1], table[:, -1])


def base_failed() -> Column:
    """Too short, or more than a fifth of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """The columns `keep` of every document, its counts, base_failed, quality and kept.

    quality is the posterior probability of a good document; kept is false for base failures
    and below `threshold`.
    """
    model = fit_rules(docs)
    judged = with_counts(docs, keep).withColumns({"base_failed": base_failed(), "quality": model.posterior()})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
