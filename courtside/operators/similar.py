"""Players whose season averages are most alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.schema import STAT_COLS
from courtside.session import checkpoint_root

#: Players of a season that one task compares with as many others.
BLOCK_PLAYERS = 20_000
#: Players compared at a time inside a task.
STEP = 256
#: Others of which only the nearest is looked at to bound the distance of the n nearest.
GROUP = 16


def standard_scores(means: DataFrame) -> DataFrame:
    """season, person_id and `scores`: each stat less its season's mean, in standard deviations.

    A missing stat, and one that is the same for the whole season, scores 0.
    """
    seasons = means.groupBy("season").agg(
        F.count(F.lit(1)).alias("players"), *(f(s).alias(f"{s}_{name}") for s in STAT_COLS for f, name in ((F.avg, "mean"), (F.stddev_pop, "spread"), (F.min, "low"), (F.max, "high")))
    )
    scores = (F.when(F.col(f"{s}_low") < F.col(f"{s}_high"), (F.col(s) - F.col(f"{s}_mean")) / F.col(f"{s}_spread")) for s in STAT_COLS)
    # One row for each season.
    return means.join(F.broadcast(seasons), "season").select("season", "person_id", "players", F.array(*(F.coalesce(c, F.lit(0.0)) for c in scores)).alias("scores"))


def _nearest(n: int):
    def compare(asking: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The n nearest of `others` for each row of `asking`, equal distances by smaller id."""
        out = list(_steps(asking, others.sort_values("person_id"), n)) if len(asking) and len(others) else []
        return pd.concat(out) if out else pd.DataFrame({"season": [], "person_id": [], "similar_id": [], "distance": []})

    return compare


def _steps(asking: pd.DataFrame, others: pd.DataFrame, n: int) -> Iterator[pd.DataFrame]:
    """Matrix products give all distances nearly; those that can be among the n nearest are then computed exactly."""
    ids, scores = others["person_id"].to_numpy(), np.stack(others["scores"].to_list())
    near, norms = scores.astype(np.float32).T, (scores**2).sum(axis=1)
    for at in range(0, len(asking), STEP):
        part = asking.iloc[at : at + STEP]
        people, own = part["person_id"].to_numpy(), np.stack(part["scores"].to_list())
        squares = (-2 * own).astype(np.float32) @ near
        squares += norms.astype(np.float32)
        most = _bound(squares, n + 1)
        # More than single precision can be wrong by.
        most += 1e-5 * ((own**2).sum(axis=1) + norms.max())
        row, column = np.nonzero(squares <= most[:, None])
        other = people[row] != ids[column]
        row, column = row[other], column[other]
        exact = np.zeros(len(row))
        for mine, theirs in zip(own.T, scores.T):
            exact += (mine[row] - theirs[column]) ** 2
        order = np.lexsort((column, exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < n
        yield pd.DataFrame({"season": part["season"].iloc[0], "person_id": people[row[best]], "similar_id": ids[column[best]], "distance": np.sqrt(exact[best])})


def _bound(values: np.ndarray, n: int) -> np.ndarray:
    """For each row a number that at least n of its values do not exceed, and few more."""
    width = values.shape[1] // GROUP
    if width > n:
        values = values[:, : width * GROUP].reshape(len(values), GROUP, width).min(axis=1)
    return np.partition(values, min(n, values.shape[1]) - 1, axis=1)[:, min(n, values.shape[1]) - 1].astype(float)


def similar_players(means: DataFrame, n: int = 10) -> DataFrame:
    """The n players nearest to each player of a season, by the distance of their standardised averages.

    `means` has one row for each player and season. The result is exact: a season's players are cut into
    blocks, each pair of blocks is one task's work, and only the n nearest of each block leave it.
    """
    checkpoint_root(means.sparkSession)
    scores = standard_scores(means.checkpoint())
    blocks = F.ceil(F.col("players") / BLOCK_PLAYERS).cast("int")
    own = F.pmod(F.xxhash64("person_id"), blocks).cast("int")
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    asking = scores.select("season", "person_id", "scores", own.alias("a"), every.alias("b"))
    others = scores.select("season", "person_id", "scores", every.alias("a"), own.alias("b")).toDF("season", "person_id", "scores", "a", "b")
    keys = ["season", "a", "b"]
    near = asking.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(_nearest(n), "season string, person_id bigint, similar_id bigint, distance double")
    nearest_first = Window.partitionBy("season", "person_id").orderBy("distance", "similar_id")
    placed = near.withColumn("place", F.row_number().over(nearest_first)).filter(F.col("place") <= n)
    return placed.select("season", "person_id", "similar_id", "place", "distance")
