"""Exact, rounded means of the 20 dashboard stats.

Each stat is summed as an exact integer (seconds for minutes, millionths for percentages,
plain counts otherwise) and divided once in double arithmetic, so every mean is the double
nearest the exact mean whatever the partitioning or summation order. Means skip NULLs column
by column; a group with no value gets NULL. Percentages are means of per-game percentages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.columns import minutes_seconds, round_stat
from courtside.schema import PERCENT_STATS, STAT_COLS

_PCT_SCALE = 1_000_000


def _term(stat: str) -> tuple[Column, int]:
    """The exact integer term of a stat and the divisor that turns it back into the value."""
    if stat == "minutes_pg":
        return minutes_seconds("minutes"), 60
    if stat in PERCENT_STATS:
        return (F.col(stat) * F.lit(_PCT_SCALE)).cast("long"), _PCT_SCALE
    return F.col(stat).cast("long"), 1


def _sum_name(stat: str) -> str:
    return f"{stat}__sum"


def _count_name(stat: str) -> str:
    return f"{stat}__n"


def stat_terms() -> list[Column]:
    """Per-row integer terms, named like the sums, for pre-aggregation in stages."""
    return [_term(s)[0].alias(_sum_name(s)) for s in STAT_COLS] + [
        _term(s)[0].isNotNull().cast("long").alias(_count_name(s)) for s in STAT_COLS
    ]


def stat_sums() -> list[Column]:
    """Aggregate expressions: the exact sum and the non-NULL count of every stat."""
    out = []
    for s in STAT_COLS:
        term, _ = _term(s)
        out.append(F.sum(term).alias(_sum_name(s)))
        out.append(F.count(term).alias(_count_name(s)))
    return out


def sum_columns() -> list[str]:
    return [c for s in STAT_COLS for c in (_sum_name(s), _count_name(s))]


def stat_means() -> list[Column]:
    """The 20 rounded means, from the columns stat_sums produced."""
    out = []
    for s in STAT_COLS:
        _, scale = _term(s)
        n = F.col(_count_name(s))
        mean = F.col(_sum_name(s)).cast("double") / (n * F.lit(scale)).cast("double")
        out.append(F.when(n > 0, round_stat(mean)).alias(s))
    return out


def mean_stat(stat: str, sum_col: str | Column, count_col: str | Column) -> Column:
    """One rounded mean from an explicit sum and count column."""
    _, scale = _term(stat)
    n = F.col(count_col) if isinstance(count_col, str) else count_col
    s = F.col(sum_col) if isinstance(sum_col, str) else sum_col
    return F.when(n > 0, round_stat(s.cast("double") / (n * F.lit(scale)).cast("double")))
