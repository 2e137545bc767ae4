"""Team totals, standings and ratings of landed games, and merging corrections. All games and numbers are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from courtside.operators import decode
from courtside.plans import corrections
from courtside.plans.corrections import merge_corrections
from courtside.schema import GAME_LOG_SCHEMA
from courtside.sources.table import SnapshotTable
from tests.landed import at, game_rows, games_df, line, payload, payloads_df

DAY1, DAY2 = dt.datetime(2026, 2, 1, 13), dt.datetime(2026, 2, 2, 13)


def lines_of(spark, games):
    rows = [(g, payload(home, away), at(22)) for g, home, away in games]
    return decode.flatten_box_scores(decode.decode(decode.newest_landings(payloads_df(spark, rows))))


def test_corrections_are_merged_once(spark, scratch):
    games = games_df(spark, game_rows("a", "2025-10-22") + game_rows("b", "2025-10-23"))
    table = SnapshotTable(spark, os.path.join(scratch, "logs"), GAME_LOG_SCHEMA)
    first = [("a", payload([line("a", "1", 1, 1, 2, points=4), line("a", "2", 1, 1, 2)], None), at(22))]
    done = merge_corrections(games, payloads_df(spark, first), table, DAY1)
    assert (done.added, done.corrected, done.unchanged) == (2, 0, 0)

    corrected = line("a", "1", 1, 1, 2, points=6, assists=None)
    late = [line("b", "1", 1, 1, 2), line("b", "2", 1, 1, 2, first_name="x" * 256)]
    payloads = payloads_df(spark, [*first, ("a", payload([corrected], None), at(25)), ("b", payload(late, None), at(25))])
    done = merge_corrections(games, payloads, table, DAY2)
    assert (done.added, done.corrected, done.unchanged) == (1, 1, 1)
    assert [(r.game_id, r.person_id, r.column_name) for r in done.too_long.collect()] == [("b", 2, "first_name")]
    rows = {(r.game_id, r.person_id): (r.points, r.assists, r.created_at) for r in table.read().collect()}
    assert rows == {("a", 1): (6, 4, DAY2), ("a", 2): (10, 4, DAY1), ("b", 1): (10, 4, DAY2)}

    version = table.version()
    done = merge_corrections(games, payloads, table, DAY2 + dt.timedelta(days=1))
    assert (done.added, done.corrected, done.unchanged, done.version) == (0, 0, 3, None) and table.version() == version


def test_a_large_batch_does_not_move_the_rows_of_other_games(spark, monkeypatch):
    """Neither side is broadcast, so a join of all stored rows would deal them out anew."""
    monkeypatch.setattr(corrections, "BROADCAST_ROWS", 0)

    def logs(keys, points):
        rows = [{"game_id": g, "person_id": p, "points": points} for g, p in keys]
        return spark.createDataFrame([tuple(r.get(c) for c in GAME_LOG_SCHEMA.names) for r in rows], GAME_LOG_SCHEMA)

    keys = [(f"{g:03d}", p) for g in range(60) for p in (2, 1, 1)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = corrections.merge_rows(logs(keys, 5).coalesce(1), logs([("007", 1), ("007", 3), ("new", 1)], 6), DAY1).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.game_id, r.person_id) for r in merged if r.game_id not in ("007", "new")] == [k for k in keys if k[0] != "007"]
    rest = [(r.game_id, r.person_id, r.points, r.outcome) for r in merged if r.game_id in ("007", "new")]
    assert sorted(rest) == [("007", 1, 6, "corrected"), ("007", 1, 6, "corrected"), ("007", 2, 5, "unchanged"), ("007", 3, 6, "added"), ("new", 1, 6, "added")]
