"""Stretches of words that repeat with a period, such as looping text, and texts without the repeats.

A run is a stretch of words with smallest period q that no neighbouring word extends, at least
`least` words and two periods long. Every run contains a Lyndon word of length q, and that word is
the longest Lyndon word at its place, either when words are ordered by number or in reverse. So:

1. Suffixes are sorted into groups as in the first phase of Baier's suffix sorter. A suffix's group
   then stands for the longest Lyndon word that it starts with. This is done for both orders.
2. Each such word is a root. It is extended to both sides as far as the words repeat at its length,
   by comparing blocks of 2^k words by number (longest common extensions).

In a run of at least 12 words, every word lies in a sequence of six words that occurs twice in the
text. Other words are left out before sorting, which is most of an ordinary text.

Words are compared by 64-bit hashes. A null or empty text has no words and no runs. An empty table gives
an empty result, and repeated rows are handled each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from courtside.llm.text import map_texts, window_hashes, word_hashes

LEAST_WORDS = 12
FIELDS = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
#: Words of repeated stretches that are sorted at once, unless a single text has more.
SORTED_AT_ONCE = 500_000


def lyndon_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of a sequence of numbers.

    Groups lie side by side in `suffixes` in their order, and a group is named by where it begins.
    From the last group to the first, each member looks for the nearest suffix before it in a lower
    group. That suffix's word grows by the group's word, once for each member that found it.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    values = text[order]
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if n else np.zeros(0, np.int64)
    sizes = np.diff(np.append(begins, n))
    group_of, place_of = np.empty(n, np.int64), np.empty(n, np.int64)
    group_of[order], place_of[order] = np.repeat(begins, sizes), np.arange(n)
    size_of, word_of = np.zeros(n, np.int64), np.ones(n, np.int64)
    size_of[begins] = sizes
    suffixes, group, place, size, word = order.tolist(), group_of.tolist(), place_of.tolist(), size_of.tolist(), word_of.tolist()
    lower, lengths = [-1] * n, [1] * n

    def move(members: list[int], growth: int) -> None:
        """Give members of one group a group of their own right behind it, with a longer word."""
        old = group[members[0]]
        left = size[old] - len(members)
        if not left:
            word[old] += growth
            return
        new = old + left
        size[old], size[new], word[new] = left, len(members), word[old] + growth
        for k, member in enumerate(members, new):
            at, other = place[member], suffixes[k]
            suffixes[at], suffixes[k], place[other], place[member] = other, member, at, k
        for member in members:
            group[member] = new

    end = n
    while end:
        here = group[suffixes[end - 1]]
        length = word[here]
        found: dict[int, int] = {}
        for i in sorted(suffixes[here:end]) if end - here > 1 else (suffixes[here],):
            lengths[i] = length
            j = i - 1
            while j >= 0 and group[j] >= here:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                found[j] = found.get(j, 0) + 1
        if len(found) == 1:
            ((j, times),) = found.items()
            move([j], times * length)
        elif found:
            together: dict[tuple[int, int], list[int]] = {}
            for j, times in found.items():
                together.setdefault((times, group[j]), []).append(j)
            for times, old in sorted(together, reverse=True):
                move(together[times, old], times * length)
        end = here
    return np.array(lengths, np.int64)


class Extensions:
    """Longest common extensions within a sequence, by numbers for its blocks of 2^k places."""

    def __init__(self, text: np.ndarray):
        self.n, self.levels = len(text), [np.unique(text, return_inverse=True)[1]]
        while (size := 1 << len(self.levels)) <= self.n:
            last = self.levels[-1]
            pairs = last[: self.n - size + 1] * self.n + last[size // 2 : self.n - size // 2 + 1]
            distinct, numbers = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break
            self.levels.append(numbers)

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places from `a` on equal those from `b` on."""
        return self._extend(a, b, 1)

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many places before `a` equal those before `b`."""
        return self._extend(a, b, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), np.int64)
        # The longest repeated block may fit twice in a row, hence the highest level is tried again.
        for level in [len(self.levels) - 1, *reversed(range(len(self.levels)))]:
            numbers, size = self.levels[level], 1 << level
            x, y = (v + total if way > 0 else v - total - size for v in (a, b))
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(numbers))
            same = inside & (numbers[np.where(inside, x, 0)] == numbers[np.where(inside, y, 0)])
            total += same * size
        return total


def find_runs(text: np.ndarray, breaks: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period. No run holds one of the places `breaks`."""
    numbers = np.unique(text, return_inverse=True)[1]
    n, top = len(text), int(numbers.max(initial=0))
    walls = -1 - np.arange(len(breaks))  # lower than all words, and each lower than those before
    numbers[breaks] = walls
    extensions = Extensions(numbers)
    found = []
    for ordered in (numbers, np.where(numbers < 0, numbers, top - numbers)):
        period = lyndon_lengths(ordered)
        start = np.arange(n)
        after = np.minimum(start + period, n - 1)
        root = (numbers[start] == numbers[after]) & (start + period < n) | (start > 0) & (numbers[start - 1] == numbers[after - (start + period < n)])
        start, period = start[root], period[root]
        before, behind = extensions.back(start, start + period), extensions.ahead(start, start + period)
        found.append(np.stack([start - before, before + period + behind, period], axis=1))
    rows = np.unique(np.concatenate(found), axis=0)
    rows = rows[rows[:, 1] >= np.maximum(least, 2 * rows[:, 2])]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def repeated_stretches(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Where sequences of least // 2 words that occur twice lie, if at least `least` words long."""
    size = least // 2
    windows = window_hashes(words, size)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0, [False]]).astype(np.int8)))
    return [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True) if b - a >= least]


def runs_of_texts(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """The runs of each of several sequences of word hashes."""
    runs: list[list[np.ndarray]] = [[np.zeros((0, 3), np.int64)] for _ in texts]
    for stretches in _portions(texts, least):
        # All stretches are sorted as one sequence, with a break before each.
        sizes = np.array([b - a + 1 for _, a, b in stretches])
        begins = np.cumsum(sizes) - sizes
        joined = np.concatenate([np.append(np.uint64(0), texts[t][a:b]) for t, a, b in stretches])
        rows = find_runs(joined, begins, least)
        owner = np.searchsorted(begins, rows[:, 0], side="right") - 1
        rows[:, 0] += np.array([a for _, a, _ in stretches])[owner] - begins[owner] - 1
        cuts = np.searchsorted(owner, np.arange(len(stretches) + 1))
        for k in np.unique(owner).tolist():
            runs[stretches[k][0]].append(rows[cuts[k] : cuts[k + 1]])
    return [np.concatenate(r) for r in runs]


def _portions(texts: list[np.ndarray], least: int) -> Iterator[list[tuple[int, int, int]]]:
    waiting, n = [], 0
    for t, words in enumerate(texts):
        for a, b in repeated_stretches(words, least):
            if n and n + b - a > SORTED_AT_ONCE:
                yield waiting
                waiting, n = [], 0
            waiting.append((t, a, b))
            n += b - a
    if waiting:
        yield waiting


def collapse(text: bytes | None, runs: np.ndarray) -> bytes:
    """The text's words, joined by one space, without those that a run repeats."""
    words = (text or b"").split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.subtract.at(change, runs[:, 0] + runs[:, 1], 1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, keep: list[str], least: int = LEAST_WORDS) -> DataFrame:
    """The columns `keep`, n_words, the runs by start and period, and each text without repeats.

    `least` is the fewest words of a run, 4 or more.
    """
    def columns(texts: list[bytes | None]) -> list:
        words = [word_hashes(t) for t in texts]
        runs = runs_of_texts(words, least)
        rows = [[dict(zip(("start", "length", "period"), row, strict=True)) for row in r.tolist()] for r in runs]
        return [[len(w) for w in words], rows, [collapse(t, r) for t, r in zip(texts, runs, strict=True)]]

    return map_texts(docs, keep, FIELDS, lambda: columns)
