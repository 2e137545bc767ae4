"""Previews and projections of games to come. All games, players and numbers are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from courtside.operators import averages, outlook
from courtside.plans import outlook as jobs
from courtside.schema import GAME_INDEX_SCHEMA, GAME_LOG_SCHEMA, STAT_COLS
from tests.golden import CODES, golden_logs, row


def listing(game, date, home, away, league="00"):
    codes = {t: CODES.get(t) for t in (home, away)}
    return [(game, date, league, "22025", t, codes[t], None, f"{codes[home]} vs. {codes[away]}" if t == home else f"{codes[away]} @ {codes[home]}") for t in (home, away)]


def listed(spark, rows):
    return spark.createDataFrame(rows, GAME_INDEX_SCHEMA)


def test_only_clear_games_to_come_are_previewed(spark):
    games = listing("a", "2025-11-03", 3, 2) + listing("a", "2025-11-02T00:00", 3, 2) + listing("b", "TBD", 3, 2) + listing("c", "2025-11-03", 3, 2, "20")
    games += listing("d", "2025-11-03", 3, 2) + listing("d", "2025-11-03", 1, 2)  # two home teams
    games += listing("e", "2025-11-03", 3, 2)[:1] + listing("f", "2025-11-01", 3, 2)
    logs = golden_logs(spark)
    found = outlook.game_previews(logs, listed(spark, games), dt.date(2025, 11, 2)).collect()
    assert {(r.game_id, r.game_date.day, r.person_id, r.home_away, r.opponent) for r in found} == {
        ("a", 2, 10, "Home", "BBB"), ("a", 2, 30, "Home", "BBB"), ("a", 2, 20, "Away", "CCC"),
    }
    assert len(found) == 3 * len(STAT_COLS)
    ada = next(r for r in found if r.person_id == 10 and r.stat == "points")
    means = {"season_avg": averages.season_averages(logs), "last_5_avg": averages.last_n_averages(logs),
             "venue_avg": averages.home_away_averages(logs).filter("home_away = 'Home'"), "opponent_avg": averages.opponent_averages(logs).filter("opponent_tricode = 'BBB'")}
    for view, table in means.items():
        assert ada[view] == table.filter("person_id = 10").first().points
    away = next(r for r in found if r.person_id == 30 and r.stat == "points")
    assert (away.season_avg, away.opponent_avg) == (10.0, None)


def test_projections_learn_who_scores(spark):
    """Players with a level of their own, each game a draw around it: projections come closer than few games' means."""
    draw = np.random.default_rng(3)
    level = {p: 5 + 20 * draw.random() for p in range(1, 61)}
    first = dt.date(2025, 10, 21)
    rows = [
        row(game, 1, 1, 2, 1 + p % 2, p, None if p == 60 else "20:00", int(draw.poisson(level[p])), None, game_date=first + dt.timedelta(days=game * 20 % 150), assists=None)
        for game in range(8) for p in level
    ]
    logs = spark.createDataFrame(rows, GAME_LOG_SCHEMA)
    games = listed(spark, listing("n", "2026-05-01", 1, 2) + listing("o", "2025-10-25", 1, 2))
    found = {r.person_id: r for r in outlook.player_projections(logs, games).collect()}
    assert set(found) == set(level) and {r.game_id for r in found.values()} == {"n"}
    assert all(r.assists == 0.0 and abs(r.minutes - 20) < 0.01 for r in found.values())
    plain = {r.person_id: r.points for r in averages.season_averages(logs).collect()}
    error = {name: sum((of(p) - level[p]) ** 2 for p in level) / len(level) for name, of in (("projected", lambda p: found[p].points), ("plain", plain.get), ("same", lambda p: 15.0))}
    assert error["projected"] < 1.1 * error["plain"] and error["projected"] < error["same"] / 4


def test_projections_without_history(spark):
    logs = spark.createDataFrame([], GAME_LOG_SCHEMA)
    assert outlook.player_projections(logs, listed(spark, listing("n", "2026-05-01", 1, 2))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_projections_beat_plain_averages(spark, data_root, folder):
    errors = jobs.projection_errors(spark, os.path.join(data_root, folder)).collect()
    assert {r.stat for r in errors} == set(outlook.PROJECTED)
    assert all(r.games > 0 and r.projection_error < r.average_error for r in errors)
