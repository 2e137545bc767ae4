"""Bringing the stored game logs up to date with the newest landings.

A load replaces or adds whole games. A merge also takes stat corrections of stored games: each value of
the newest landing replaces the stored one, but a missing value keeps it, as older landings lack some
fields. Late games are added, everything else stays, and a second run changes nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtside.functions.sizing import broadcast_if_small
from courtside.operators.validate import length_violations, stored_matches
from courtside.schema import GAME_LOG_COLUMNS, GAME_LOG_KEY, LENGTH_LIMITS, MAIN_LEAGUE
from courtside.session import checkpoint_root
from courtside.sources.table import SnapshotTable
from courtside.streaming.available import decide, listed_dates

#: Most rows of a batch (about 300 bytes each) that are broadcast to the stored rows.
BROADCAST_ROWS = 100_000
#: Games are told apart by as many hash values, so their broadcast list has a bound.
GAME_HASHES = 1 << 22


@dataclasses.dataclass
class MergeResult:
    """Counts of the run, the texts too long to store, and the version written (None if nothing changed)."""

    added: int
    corrected: int
    unchanged: int
    too_long: DataFrame
    version: int | None


def _merge_games(stored: DataFrame, batch: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """merge_rows() by a join of all rows."""
    values = [c for c in GAME_LOG_COLUMNS if c not in (*GAME_LOG_KEY, "created_at")]
    newest = broadcast_if_small(batch.select(*GAME_LOG_KEY, F.struct(*values).alias("new")), BROADCAST_ROWS)
    differs = reduce(lambda a, b: a | b, (F.col(f"new.{c}").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(c)) for c in values))
    corrected = F.col("new").isNotNull() & F.coalesce(differs, F.lit(False))
    merged = {c: F.coalesce(f"new.{c}", c) for c in values} | {"created_at": F.when(corrected, F.lit(loaded_at).cast("timestamp_ntz")).otherwise(F.col("created_at"))}
    kept = stored.join(newest, list(GAME_LOG_KEY), "left").select(
        *(merged.get(c, F.col(c)).alias(c) for c in GAME_LOG_COLUMNS), F.when(corrected, "corrected").otherwise("unchanged").alias("outcome")
    )
    added = batch.join(stored_matches(stored, batch), list(GAME_LOG_KEY), "left_anti")
    return kept.unionByName(added.withColumn("outcome", F.lit("added")))


def merge_rows(stored: DataFrame, batch: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    """The stored rows with the batch merged in, and `outcome`: added, corrected or unchanged.

    `batch` has one row for each key. A corrected row gets `loaded_at` as its created_at.

    Only games that are both stored and in the batch are joined, and sorted by date in each partition.
    All other rows pass in their own order, without a shuffle.
    """
    game = F.pmod(F.xxhash64("game_id"), F.lit(GAME_HASHES)).alias("game")
    both = broadcast_if_small(stored.select(game).distinct().join(batch.select(game).distinct(), "game", "left_semi"), GAME_HASHES)
    (old, old_shared), (new, new_shared) = (
        [rows.withColumn("game", game).join(both, "game", how).drop("game") for how in ("left_anti", "left_semi")] for rows in (stored, batch)
    )
    apart = old.withColumn("outcome", F.lit("unchanged")).unionByName(new.withColumn("outcome", F.lit("added")))
    return apart.unionByName(_merge_games(old_shared, new_shared, loaded_at).sortWithinPartitions("game_date", "game_id"))


def merge_corrections(games: DataFrame, payloads: DataFrame, table: SnapshotTable, loaded_at: _dt.datetime, league: str = MAIN_LEAGUE) -> MergeResult:
    """Merge all landed games of the league into `table`. Readers see the old or the new version.

    Rows with a text that is too long to store are set aside and reported.
    """
    checkpoint_root(table.spark)
    table.create_if_absent()
    landed = decide(payloads, listed_dates(games, league), loaded_at)[0].checkpoint()
    fits = reduce(lambda a, b: a & b, (F.coalesce(F.length(c) <= limit, F.lit(True)) for c, limit in LENGTH_LIMITS.items()))
    seen = Observation("merge")
    outcomes = ("added", "corrected", "unchanged")
    merged = merge_rows(table.read(), landed.filter(fits), loaded_at)
    path = table.write_batch(merged.observe(seen, *(F.count_if(F.col("outcome") == o).alias(o) for o in outcomes)))
    counts = [seen.get.get(o) or 0 for o in outcomes]
    version = None
    if counts[0] or counts[1]:
        latest = table.read_batch(path).agg(F.max("game_date")).first()[0]
        version = table.replace(path, "merge_corrections", latest.isoformat() if latest else None)
    return MergeResult(*counts, length_violations(landed), version)
