"""Sorted outputs keep their order when collected; the union helper stacks by name."""

from __future__ import annotations

from courtside.operators.decode import union_batches
from tests.landed import at, line, payload, payloads_df
from courtside.plans import dashboard


def test_order_game_log(spark, sf001):
    rows = dashboard.order_game_log(spark, sf001).collect()
    keys = [(r.person_id, r.game_rank) for r in rows]
    assert keys == sorted(keys) and len(rows) > 0
    by_player = {}
    for r in rows:
        by_player.setdefault(r.person_id, []).append((r.game_date, r.game_id))
    for games in by_player.values():
        assert games == sorted(games, reverse=True)  # newest first, ties by game_id descending


def test_order_opponents(spark, sf001):
    rows = dashboard.order_opponents(spark, sf001).collect()
    assert [(r.person_id, r.opponent_order) for r in rows] == sorted((r.person_id, r.opponent_order) for r in rows)
    first = [r.opponent_tricode for r in rows if r.person_id == rows[0].person_id]
    assert first == sorted(first)


def test_union_batches_keeps_every_landing_and_fills_missing_fields(spark):
    gid = "0022500000001"
    old = payload([line(gid, "101", 1, 1, 2, points=10, starter_flag=1)], None)
    new = payload([{"person_id": "101", "game_id": gid}], [line(gid, "102", 2, 1, 2)])
    out = union_batches(payloads_df(spark, [(gid, old, at(23)), (gid, old, at(23)), (gid, new, at(24)), (gid, "{", at(25))]))
    got = sorted(((r.person_id, r.side, r.points, r.starter_flag) for r in out.collect()), key=str)
    assert got == [("101", "home", 10, 1), ("101", "home", 10, 1), ("101", "home", None, None), ("102", "away", 10, None)]
