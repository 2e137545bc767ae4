"""The hand-sized case: every average view, the game log and the load summary for player 10."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.operators import averages, gamelog, report
from courtside.plans import ingest, loading
from tests.golden import golden_logs

SINCE = dt.date(2025, 10, 21)


def _one(df, **keys):
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == v)
    rows = df.filter(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_season_averages(spark):
    r = _one(averages.season_averages(golden_logs(spark), SINCE), person_id=10)
    assert (r.minutes_pg, r.points, r.field_goals_percentage) == (28.88, 13.8, 0.47)


def test_home_away_averages(spark):
    df = averages.home_away_averages(golden_logs(spark), SINCE)
    away = _one(df, person_id=10, home_away="Away")
    home = _one(df, person_id=10, home_away="Home")
    assert (away.minutes_pg, away.points, away.field_goals_percentage) == (27.0, 16.33, 0.62)
    assert (home.minutes_pg, home.points, home.field_goals_percentage) == (34.5, 10.0, 0.25)


def test_last_five(spark):
    r = _one(averages.last_n_averages(golden_logs(spark), SINCE), person_id=10)
    assert (r.games, r.minutes_pg, r.points, r.field_goals_percentage) == (5, 27.0, 12.25, 0.46)


def test_opponent_averages_round_half_to_even(spark):
    df = averages.opponent_averages(golden_logs(spark), SINCE)
    bbb = _one(df, person_id=10, opponent_tricode="BBB")
    ccc = _one(df, person_id=10, opponent_tricode="CCC")
    assert (bbb.games_played, bbb.minutes_pg, bbb.points, bbb.field_goals_percentage) == (3, 29.08, 19.33, 0.7)
    # 0.125 rounds to even: 0.12, where Spark's round() would give 0.13.
    assert (ccc.games_played, ccc.minutes_pg, ccc.points, ccc.field_goals_percentage) == (2, 28.25, 5.5, 0.12)


def test_game_log_order_and_opponents(spark):
    log = gamelog.player_game_log(golden_logs(spark), SINCE, person_id=10).orderBy("game_rank").collect()
    assert [r.game_id for r in log] == [f"{g:010d}" for g in (7, 6, 5, 4, 3, 2)]
    assert [r.opponent_tricode for r in log] == ["BBB", None, "BBB", "CCC", "CCC", "BBB"]
    assert [r.game_rank for r in log] == [1, 2, 3, 4, 5, 6]
    assert log[0].minutes_pg == 12.75 and log[3].minutes_pg is None


def test_player_filter_does_not_blind_the_opponent_rule(spark):
    everyone = gamelog.player_game_log(golden_logs(spark), SINCE).filter(F.col("person_id") == 10)
    one = gamelog.player_game_log(golden_logs(spark), SINCE, person_id=10)
    assert sorted(map(tuple, everyone.collect())) == sorted(map(tuple, one.collect()))


def test_opponents_faced_in_order(spark):
    rows = averages.opponents_faced(golden_logs(spark), SINCE).filter("person_id = 10").orderBy("opponent_order").collect()
    assert [(r.opponent_tricode, r.opponent_order) for r in rows] == [("BBB", 1), ("CCC", 2)]


def test_load_summary(spark):
    r = loading.load_summary(golden_logs(spark)).first()
    assert (r.total_records, r.unique_games, r.unique_players) == (13, 7, 3)


def test_stats_long_keeps_order_labels_and_nulls(spark):
    means = averages.season_averages(golden_logs(spark), SINCE)
    rows = report.stats_long(means).filter("person_id = 10").orderBy("stat_order").collect()
    assert [r.stat_order for r in rows] == list(range(1, 21))
    assert rows[0].label == "Minutes" and rows[-1].label == "+/-"
    assert rows[1].avg == 13.8
    assert rows[2].avg is None  # field goals made are NULL in every golden row


def test_dashboard_long_groups(spark):
    df = report.dashboard_averages_long(golden_logs(spark), SINCE).filter("person_id = 10 AND stat = 'points'")
    got = {(r.view, r.grp): (r.games, r.avg) for r in df.collect()}
    assert got == {
        ("season", ""): (6, 13.8),
        ("home_away", "Away"): (3, 16.33),
        ("home_away", "Home"): (3, 10.0),
        ("last_5", ""): (5, 12.25),
        ("opponent", "BBB"): (3, 19.33),
        ("opponent", "CCC"): (2, 5.5),
    }


def test_home_and_away_rows_add_up(spark):
    logs = golden_logs(spark)
    ha = report.dashboard_averages_long(logs, SINCE).filter("stat_order = 1")
    per_view = ha.groupBy("person_id", "view").agg(F.sum("games").alias("g"))
    season = per_view.filter("view = 'season'").select("person_id", F.col("g").alias("season"))
    split = per_view.filter("view = 'home_away'").select("person_id", F.col("g").alias("split"))
    assert season.join(split, "person_id").filter("season != split").count() == 0


def test_approx_summary_within_five_percent(spark, sf01):
    exact = ingest.load_summary(spark, sf01).first()
    approx = ingest.approx_load_summary(spark, sf01).first()
    assert approx.total_records == exact.total_records
    for field in ("unique_games", "unique_players"):
        assert abs(approx[field] - exact[field]) <= 0.05 * exact[field]
