"""Language identification, also inside mixed texts.

The script of a word's first letter narrows its candidate languages to those written in it. Each
candidate scores the word by its three-letter pieces. A Viterbi path over the words, which pays a
penalty for each switch, labels spans of one language. The text's language is that of most letters.

The scores are learnt from at most FIT_DOCUMENTS documents of each language. A null text, or one
without letters, has no spans and the language "und". Without labelled documents every text is "und".
Repeated rows are labelled each, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.storage import stored
from courtside.llm.text import map_texts

FIT_DOCUMENTS = 2_000
UNKNOWN = "und"
SWITCH = 12.0
#: A word's score for a language lies at most this far below its best one.
FLOOR = 6.0
REMEMBERED_WORDS = 300_000
#: First code points of the ranges, and the script of each up to the next one.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
_STARTS = [start for start, _ in SCRIPTS]
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@lru_cache(maxsize=100_000)
def script(letter: str) -> str:
    return SCRIPTS[int(np.searchsorted(_STARTS, ord(letter), "right")) - 1][1]


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word (rows) with the highest total score less the switching penalties."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    if (gain - low).max() <= switch and gain.max() + (gain[-1] - low).max() <= switch:
        # No stretch is worth a switch, and no two languages that share the text are worth the one between them.
        return np.full(len(scores), best)
    came = np.empty(scores.shape, np.int16)
    total, stay = np.zeros(scores.shape[1]), np.arange(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(total.argmax())
        moved = total[top] - switch > total
        came[i] = np.where(moved, top, stay)
        total = np.where(moved, total[top] - switch, total) + row
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


@dataclass
class LanguageModel:
    """Logarithms of each piece's frequency by language, and the languages written in each script."""

    languages: list[str]
    pieces: dict[str, int]
    logs: np.ndarray  # a row for each piece, and a last one for all others
    written: dict[str, np.ndarray]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row for each word: how far each language's score lies below the best one's."""
        marked, rare, every = [f"^{w}$" for w in words], len(self.logs) - 1, np.ones(len(self.languages), bool)
        rows = [self.pieces.get(m[i : i + 3], rare) for m in marked for i in range(len(m) - 2)]
        total = np.add.reduceat(self.logs[rows], np.cumsum([0, *map(len, words[:-1])]), axis=0)
        total[~np.array([self.written.get(script(w[0]), every) for w in words])] = -np.inf
        return np.maximum(total - total.max(axis=1, keepdims=True), -FLOOR)

    def remember(self, words: set[str]) -> None:
        """Score the words that have no row in `scores` yet."""
        if self.scores is None or len(self.known) > REMEMBERED_WORDS:
            self.known, self.scores = {}, np.zeros((1024, len(self.languages)))
        if new := [w for w in words if w not in self.known]:
            start, end = len(self.known), len(self.known) + len(new)
            if end > len(self.scores):
                self.scores = np.resize(self.scores, (2 * end, len(self.languages)))
            self.scores[start:end] = self.score_words(new)
            self.known.update(zip(new, range(start, end), strict=True))

    def spans(self, text: bytes | None) -> list[tuple[int, int, str, int]]:
        """(first word, end, language, letters) of each span; words are runs of letters."""
        words = WORDS.findall((text or b"").decode().lower())
        if not words or not self.languages:
            return []
        self.remember(set(words))
        path = best_path(self.scores[[self.known[w] for w in words]])
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(words)]
        sizes = np.cumsum([0, *map(len, words)])
        return [(a, b, self.languages[path[a]], int(sizes[b] - sizes[a])) for a, b in pairwise(cuts)]


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from documents (doc_id, text, lang); those with a null lang are left out."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, np.zeros((1, 0)), {})
    share = F.lit(0.0)
    for language, n in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, FIT_DOCUMENTS / n)).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    words = chosen.select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}[\\p{L}\\p{M}]*', 0)")).alias("word")).groupBy("lang", "word").count()
    piece = F.explode(F.expr("transform(sequence(1, length(word)), i -> substring(concat('^', word, '$'), i, 3))")).alias("piece")
    pieces = stored(words.select("lang", "count", piece).groupBy("lang", "piece").agg(F.sum("count").alias("n")).filter("n > 1"), "letters").toPandas()

    languages = sorted(counts)
    grid = pieces.pivot_table(index="piece", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0)
    seen = grid.to_numpy(float).reshape(-1, len(languages))
    totals = seen.sum(axis=0) + 0.5 * (len(seen) + 1)
    logs = np.log((seen + 0.5) / totals)
    written: dict[str, np.ndarray] = {}
    for text, row in zip(grid.index, seen, strict=True):
        name = script(text[1])
        written[name] = written.get(name, 0) + row
    allowed = {name: n >= 0.01 * seen.sum(axis=0) for name, n in written.items()}
    return LanguageModel(
        languages, {piece: i for i, piece in enumerate(grid.index)}, np.vstack([logs, np.log(0.5 / totals)]), {name: a for name, a in allowed.items() if a.any()}
    )


def identify(docs: DataFrame, keep: list[str], model: LanguageModel) -> DataFrame:
    """The columns `keep`, the text's language, its share of the letters, and the spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def row(text):
        spans, letters = shared.value.spans(text), {}
        for _, _, language, n in spans:
            letters[language] = letters.get(language, 0) + n
        top = max(letters, key=letters.get, default=UNKNOWN)
        named = [{"first": a, "end": b, "language": language} for a, b, language, _ in spans]
        return top, letters.get(top, 0) / max(sum(letters.values()), 1), named

    fields = "language string, language_share double, spans array<struct<first: int, end: int, language: string>>"
    return map_texts(docs, keep, fields, lambda: lambda texts: list(zip(*map(row, texts), strict=True)) or [[], [], []])
