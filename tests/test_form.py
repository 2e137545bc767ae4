"""Trends, league totals, teammate splits and suggestions on hand-sized tables with made-up players."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.functions import sizing
from courtside.operators import averages, form, similar, suggest
from courtside.schema import GAME_LOG_SCHEMA, STAT_COLS
from tests.golden import golden_logs, row


def test_trends_at_every_game(spark, monkeypatch):
    logs = golden_logs(spark)
    for block in (1000, 4, 5):  # small blocks cut a player's games apart
        monkeypatch.setattr(form, "BLOCK_GAMES", block)
        rows = {(r.person_id, r.game_id[-1]): r for r in form.player_trends(logs).collect()}
        assert [rows[10, str(g)].games for g in range(1, 8)] == [1, 2, 3, 4, 5, 5, 5]
        assert [rows[10, str(g)].points for g in range(1, 8)] == [50.0, 35.0, 27.0, 20.25, 22.4, 15.5, 12.25]
    newest = averages.last_n_averages(logs).filter("person_id = 10").first()
    assert newest.minutes_pg == rows[10, "7"].minutes_pg == 27.0


def test_stays_at_teams(spark, monkeypatch):
    days = [(1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (6, 1), (7, 3)]
    rows = [row(d, 10 + d, 1, 2, team, 10, "10:00" if d != 5 else None, d, None, team_tricode="OLD" if d == 4 else "NEW" if d == 5 else None) for d, team in days]
    rows += [row(8, None, 1, 2, 1, 10, "10:00", 1, None), row(9, 12, 1, 2, None, 10, "10:00", 1, None), row(1, 11, 1, 2, 2, 20, None, None, None)]
    logs = spark.createDataFrame(rows, GAME_LOG_SCHEMA)
    for block in (1000, 1, 2, 3):  # small blocks cut a player's games apart, also between teams
        monkeypatch.setattr(form, "BLOCK_GAMES", block)
        found = sorted((r.person_id, r.stint, r.team_id, r.team_tricode, r.first_date.day, r.last_date.day, r.games, r.minutes_pg, r.points) for r in form.player_stints(logs).collect())
        assert found == [
            (10, 1, 1, None, 11, 12, 2, 10.0, 1.5), (10, 2, 2, None, 13, 13, 1, 10.0, 3.0), (10, 3, 1, "NEW", 14, 16, 3, 10.0, 5.0),
            (10, 4, 3, None, 17, 17, 1, 10.0, 7.0), (20, 1, 2, "BBB", 11, 11, 1, None, None),
        ]


@pytest.mark.parametrize("block", [4000, 7])
def test_similar_players_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_PLAYERS", block)
    monkeypatch.setattr(similar, "STEP", 3)
    draw = np.random.default_rng(5)
    values = draw.normal(size=(40, len(STAT_COLS))).round(2)
    values[:, 3] = 7.0  # the same for everyone
    values[5:9] = values[4]  # equal players
    people = [("a", i, *(None if (i, j) == (2, 1) else float(v) for j, v in enumerate(r))) for i, r in enumerate(values)]
    few = [("b", i, *map(float, r)) for i, r in enumerate(values[:3])] + [("c", 1, *map(float, values[0]))]
    means = spark.createDataFrame(people + few, "season string, person_id long, " + ", ".join(f"{s} double" for s in STAT_COLS))
    found = {(r.season, r.person_id, r.place): (r.similar_id, r.distance) for r in similar.similar_players(means).collect()}

    values[2, 1] = np.nan
    spread = np.nanstd(values, axis=0)
    scores = np.nan_to_num((values - np.nanmean(values, axis=0)) / np.where(spread > 1e-9, spread, np.inf))
    for i, own in enumerate(scores):
        away = np.sqrt(((scores - own) ** 2).sum(axis=1)).round(9)
        wanted = sorted((d, j) for j, d in enumerate(away) if j != i)[:10]
        assert [found["a", i, place][0] for place in range(1, 11)] == [j for _, j in wanted]
        assert [found["a", i, place][1] for place in range(1, 11)] == pytest.approx([d for d, _ in wanted])
    assert len(found) == 400 + 6


def test_few_others_are_compared_exactly():
    values = np.random.default_rng(3).normal(size=(5, 4000)).astype(np.float32)
    bound = similar._bound(values, 11)
    at_most = (values <= bound[:, None]).sum(axis=1)
    assert (at_most >= 11).all() and (at_most < 100).all()
    assert (similar._bound(values[:, :4], 11) == values[:, :4].max(axis=1)).all()


def test_league_totals_share_ranks(spark):
    rows = [
        row(1, 20, 1, 2, 1, 1, "10:00", 5, Decimal("0.5"), field_goals_made=1, field_goals_attempted=3),
        row(2, 21, 1, 2, 1, 1, "0:30", 5, None, field_goals_made=1, field_goals_attempted=3),
        row(1, 20, 1, 2, 1, 2, None, 10, None, field_goals_made=2, field_goals_attempted=6),
        row(1, 20, 1, 2, 2, 3, "1:00", 7, None, field_goals_made=0, field_goals_attempted=0),
        row(1, None, 1, 2, 2, 3, "1:00", 90, None),
    ]
    found = {(r.person_id, r.stat): (r.total, r.league_rank) for r in form.league_player_totals(spark.createDataFrame(rows, GAME_LOG_SCHEMA)).collect()}
    assert len(found) == 60
    assert [found[p, "points"] for p in (1, 2, 3)] == [(10.0, 1), (10.0, 1), (7.0, 3)]
    assert [found[p, "field_goals_percentage"] for p in (1, 2, 3)] == [(1 / 3, 1), (1 / 3, 1), (None, None)]
    assert [found[p, "minutes_pg"] for p in (1, 2, 3)] == [(10.5, 1), (None, None), (1.0, 2)]


def test_splits_have_every_pair_of_a_team(spark):
    rows = [
        row(1, 20, 1, 2, 1, 1, "10:00", 5, None), row(1, 20, 1, 2, 1, 2, "10:00", 8, None),
        row(2, 21, 1, 2, 1, 1, "20:00", 6, None), row(2, 21, 1, 2, 1, 2, "0:00", 9, None),
        row(3, 22, 1, 2, 1, 3, "5:00", None, None), row(1, 20, 1, 2, 2, 4, "10:00", 5, None),
    ]
    found = {(r.person_id, r.teammate_id): (r.with_games, r.without_games, r.with_points, r.without_points) for r in form.teammate_splits(spark.createDataFrame(rows, GAME_LOG_SCHEMA)).collect()}
    assert found == {
        (1, 2): (1, 1, 5.0, 6.0), (2, 1): (1, 0, 8.0, None), (1, 3): (0, 2, None, 5.5),
        (3, 1): (0, 1, None, None), (2, 3): (0, 1, None, 8.0), (3, 2): (0, 1, None, None),
    }


def test_splits_sum_pairs_where_they_are_formed(spark):
    plan = form.teammate_splits(golden_logs(spark))._jdf.queryExecution().executedPlan().toString()
    formed = [line for line in plan.splitlines() if "explode(mates" in line]
    assert formed
    above = plan[: plan.index(formed[0])].splitlines()[-3:]
    assert any("HashAggregate" in line for line in above) and not any("Exchange" in line for line in above)


def test_common_keys_join_like_others(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aaaabbc")] + [(None, 9)], "k string, i int")
    lookup = spark.createDataFrame([("a", 4, "x"), ("b", 2, "y"), ("d", 0, "z")], "k string, n int, v string")
    for common in (0, 3, 9):
        assert sorted((r.i, r.v) for r in sizing.join_common_keys(rows, lookup, ["k"], "n", common).collect()) == [*((i, "x") for i in range(4)), (4, "y"), (5, "y")]


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(last[j] + 1, now[-1] + 1, last[j - 1] + (x != y)))
        last = now
    return last[-1]


words = st.text("abé ", min_size=1, max_size=14)


@settings(max_examples=8, deadline=None)
@given(st.sets(words, min_size=20, max_size=60), st.sets(words, min_size=20, max_size=60))
def test_closest_names_equal_a_comparison_with_all(spark, texts, names):
    found = suggest.closest_names(spark.createDataFrame([(t,) for t in texts], "folded string"), spark.createDataFrame([(n,) for n in names], "name string"))
    allowed = {t: 0 if len(t) <= 2 else 1 if len(t) <= 5 else 2 for t in texts}
    assert {tuple(r) for r in found.collect()} == {(t, n, d) for t in texts for n in names if (d := distance(t, n)) <= allowed[t]}


def test_folding():
    assert suggest.fold_text(" José\t \xa0ÁLVAREZ ") == "jose alvarez"
    assert suggest.fold_text("İ%_\\") == "i%_\\"
