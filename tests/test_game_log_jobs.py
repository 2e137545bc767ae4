"""The game-log and opponent jobs over a stored folder, with rows written out by hand for the small case."""

from __future__ import annotations

import datetime as dt

import pytest

from courtside.plans import dashboard
from tests.golden import golden_logs

GAMES = {n: f"{n:010d}" for n in range(1, 8)}
#: Home and away tricodes of each game. In game 6 no row shows the away team's.
SIDES = {1: ("AAA", "BBB"), 2: ("AAA", "BBB"), 3: ("CCC", "AAA"), 4: ("AAA", "CCC"), 5: ("BBB", "AAA"), 6: ("AAA", None), 7: ("BBB", "CCC")}
OPPONENTS = {
    (1, 10): "BBB", (2, 10): "BBB", (3, 10): "CCC", (4, 10): "CCC", (5, 10): "BBB", (6, 10): None, (7, 10): "BBB",
    (1, 20): "AAA", (2, 20): "AAA", (3, 30): "AAA", (4, 30): "AAA", (5, 20): "AAA", (7, 20): "CCC",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    golden_logs(spark).write.parquet(f"{path}/game_logs.parquet")
    return path


def test_player_games_since(spark, folder):
    rows = dashboard.player_games_since(spark, folder, person_id=10).collect()
    day = {2: 21, 3: 23, 4: 25, 5: 27, 6: 29, 7: 31}
    expected = [(7, "BBB", 7, 1), (6, None, None, 2), (5, "BBB", 31, 3), (4, "CCC", 0, 4), (3, "CCC", 11, 5), (2, "BBB", 20, 6)]
    assert sorted(map(tuple, rows), key=lambda r: r[-1]) == [(10, GAMES[g], dt.date(2025, 10, day[g]), o, p, k) for g, o, p, k in expected]


def test_games_vs_opponent(spark, folder):
    rows = dashboard.games_vs_opponent(spark, folder, team_id=2).collect()
    assert sorted((r.person_id, r.game_id, r.points, r.game_rank) for r in rows) == [(10, GAMES[2], 20, 6), (10, GAMES[5], 31, 3), (10, GAMES[7], 7, 1)]


def test_matchup_tricodes_and_opponents_of_every_row(spark, folder):
    sides = {(r.game_id, r.person_id): (r.home_team_tricode, r.away_team_tricode) for r in dashboard.matchup_tricodes(spark, folder).collect()}
    assert sides == {(GAMES[g], p): SIDES[g] for g, p in OPPONENTS}
    assert {(r.game_id, r.person_id): r.opponent_tricode for r in dashboard.opponent_tricode(spark, folder).collect()} == {(GAMES[g], p): o for (g, p), o in OPPONENTS.items()}


def test_game_log_columns(spark, folder):
    log = dashboard.game_log_columns(spark, folder)
    assert log.columns[:11] == ["person_id", "game_id", "game_date", "team", "opponent_tricode", "team_id", "home_team_id", "minutes", "points", "field_goals_made", "field_goals_attempted"]
    assert len(log.columns) == 27
    rows = {(r.game_id, r.person_id): tuple(r)[2:9] for r in log.collect()}
    assert len(rows) == 11
    assert rows[GAMES[7], 10] == (dt.date(2025, 10, 31), "CCC", "BBB", 3, 2, "12:45", 7)
    assert rows[GAMES[4], 30] == (dt.date(2025, 10, 25), "CCC", "AAA", 3, 1, "20:00", 10)


def test_game_log_report(spark, folder):
    report = dashboard.game_log_report(spark, folder)
    assert report.columns == [
        "person_id", "game_rank", "Date", "Team", "Opponent", "Points", "FGM", "FGA", "FG%", "3PM", "3PA", "3P%", "FTM", "FTA", "FT%",
        "OREB", "DREB", "REB", "AST", "STL", "BLK", "TO", "PF", "+/-", "Minutes",
    ]
    rows = {(r.person_id, r.game_rank): (r.Date.day, r.Team, r.Opponent, r.Points, r.Minutes) for r in report.collect()}
    assert rows[10, 1] == (31, "CCC", "BBB", 7, 12.75) and rows[10, 2] == (29, "AAA", None, None, None)
    assert rows[20, 1] == (31, "BBB", "CCC", 10, 20.0) and rows[30, 2] == (23, "CCC", "AAA", 10, 20.0)
