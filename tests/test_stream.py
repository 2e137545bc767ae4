"""The run-to-completion stream load: restartable, no repeats, late landings picked up."""

from __future__ import annotations

import datetime as dt
import os

from courtside.operators.decode import newest_landings
from courtside.schema import GAME_LOG_SCHEMA
from courtside.sources.table import SnapshotTable
from courtside.streaming.available import REJECT_SCHEMA, load_available
from tests.landed import at, game_rows, games_df, line, payload, payloads_df, standard

LOADED_AT = dt.datetime(2026, 2, 1, 13, 0)


def _tables(spark, scratch):
    return (
        SnapshotTable(spark, os.path.join(scratch, "logs"), GAME_LOG_SCHEMA),
        SnapshotTable(spark, os.path.join(scratch, "rejects"), REJECT_SCHEMA),
    )


def test_stream_loads_once_and_restarts_cleanly(spark, scratch):
    games, payloads = standard(spark)
    landing = os.path.join(scratch, "landing")
    payloads.write.parquet(os.path.join(landing, "day1"))
    table, rejects = _tables(spark, scratch)
    ckpt = os.path.join(scratch, "ckpt")
    first = load_available(spark, landing, games, table, rejects, ckpt, LOADED_AT, file_glob="*.parquet")
    added = sorted((r.game_id, r.person_id) for r in first.added.collect())
    # g4 is listed but never landed; a future date is no filter for the stream.
    assert added == [("0022500000001", 101), ("0022500000001", 102), ("0022500000006", 601)]
    assert sorted((r.game_id, r.reason) for r in first.rejects.collect()) == [
        ("0022500000002", "corrupt"),
        ("0022500000009", "unlisted"),
    ]
    again = load_available(spark, landing, games, table, rejects, ckpt, LOADED_AT)
    assert again.added.count() == 0 and again.rejects.count() == 0
    assert table.read().count() == 3

    # A late landing for game 3 and a repeat of game 1 arrive in a new file.
    g3, g1 = "0022500000003", "0022500000001"
    late = payloads_df(
        spark,
        [
            (g3, payload([line(g3, "301", 1, 1, 2)], [line(g3, "302", 2, 1, 2, tricode="BBB")]), at(30)),
            (g1, payload([line(g1, "101", 1, 1, 2, points=55)], None), at(30)),
        ],
    )
    late.write.parquet(os.path.join(landing, "day2"))
    third = load_available(spark, landing, games, table, rejects, ckpt, LOADED_AT)
    assert sorted((r.game_id, r.person_id) for r in third.added.collect()) == [(g3, 301), (g3, 302)]
    stored = {(r.game_id, r.person_id): r for r in table.read().collect()}
    assert stored[(g1, 101)].points == 12  # a stored key is skipped, never rewritten
    assert stored[(g3, 301)].game_date == dt.date(2025, 10, 24)


def test_stream_game_listed_with_two_dates_keeps_one_row(spark, scratch):
    gid = "0022500000050"
    games = games_df(spark, game_rows(gid, "2025-10-22") + game_rows(gid, "2025-03-01", season="22024"))
    landing = os.path.join(scratch, "landing")
    payloads_df(spark, [(gid, payload([line(gid, "11", 1, 1, 2)], None), at(23))]).write.parquet(landing)
    table, rejects = _tables(spark, scratch)
    out = load_available(spark, landing, games, table, rejects, os.path.join(scratch, "ckpt"), LOADED_AT)
    rows = out.added.collect()
    assert len(rows) == 1 and rows[0].game_date == dt.date(2025, 10, 22)


def test_stream_batches_record_their_mark(spark, scratch):
    games, payloads = standard(spark)
    landing = os.path.join(scratch, "landing")
    payloads.write.parquet(landing)
    table, rejects = _tables(spark, scratch)
    load_available(spark, landing, games, table, rejects, os.path.join(scratch, "ckpt"), LOADED_AT)
    assert list(table.member_marks().values()) == ["2025-10-25"]


def test_rejected_games_are_decided_again(spark, scratch):
    late, mended = "0022500000071", "0022500000072"
    landing = os.path.join(scratch, "landing")
    good = {g: payload([line(g, "11", 1, 1, 2)], None) for g in (late, mended)}
    payloads_df(spark, [(late, good[late], at(23)), (mended, "{", at(23))]).write.parquet(os.path.join(landing, "day1"))
    table, rejects = _tables(spark, scratch)
    run = lambda games: load_available(spark, landing, games, table, rejects, os.path.join(scratch, "ckpt"), LOADED_AT)
    games = games_df(spark, game_rows(mended, "2025-10-22"))
    first = run(games)
    assert first.added.count() == 0
    assert sorted((r.game_id, r.reason) for r in rejects.read().collect()) == [(late, "unlisted"), (mended, "corrupt")]

    payloads_df(spark, [(mended, good[mended], at(24))]).write.parquet(os.path.join(landing, "day2"))
    second = run(games_df(spark, game_rows(mended, "2025-10-22") + game_rows(late, "2025-10-23")))
    assert sorted(r.game_id for r in second.added.collect()) == [late, mended]
    assert rejects.read().count() == 0


def test_newest_landing_wins_for_any_files_per_batch(spark, scratch):
    gid = "0022500000073"
    landing = os.path.join(scratch, "landing")
    for day, points in ((23, 1), (24, 9)):
        lines = [line(gid, "11", 1, 1, 2, points=points), line(gid, "11", 1, 1, 2, points=50)]
        payloads_df(spark, [(gid, payload(lines, None), at(day))]).write.parquet(os.path.join(landing, f"day{day}"))
    for files in (None, 1):
        own = os.path.join(scratch, f"files{files}")
        table, rejects = _tables(spark, own)
        out = load_available(
            spark, landing, games_df(spark, game_rows(gid, "2025-10-22")), table, rejects, os.path.join(own, "ckpt"), LOADED_AT, max_files_per_trigger=files
        )
        assert [r.points for r in out.added.collect()] == [9]
        assert [(r.game_id, r.person_id) for r in out.differing.collect()] == [(gid, 11)]


def test_equal_landing_times_are_settled_by_payload_text(spark, scratch):
    """Two games landed at once, and each payload has a line of the first game's player."""
    low, high = "0022500000080", "0022500000081"
    first = payload([line(low, "11", 1, 1, 2, points=1)], None, meta={"version": 9})
    other = payload([line(low, "11", 1, 1, 2, points=2)], None, meta={"version": 1})
    assert first > other
    landing = os.path.join(scratch, "landing")
    payloads_df(spark, [(low, first, at(23)), (high, other, at(23)), (high, "{}", at(22))]).write.parquet(landing)
    table, rejects = _tables(spark, scratch)
    games = games_df(spark, game_rows(low, "2025-10-22") + game_rows(high, "2025-10-22"))
    out = load_available(spark, landing, games, table, rejects, os.path.join(scratch, "ckpt"), LOADED_AT)
    assert [(r.game_id, r.points) for r in out.added.collect()] == [(low, 1)]
    assert [(r.game_id, r.person_id) for r in out.differing.collect()] == [(low, 11)]


def test_payload_texts_are_compared_only_among_ties(spark):
    rows = [("a", "x", at(1)), ("a", "y", at(2)), ("b", "1", at(2)), ("b", "2", at(2)), ("b", "9", at(1)), ("c", None, at(3)), ("d", "z", at(1)), ("d", "z", at(1))]
    found = newest_landings(payloads_df(spark, rows)).collect()
    assert sorted((r.game_id, r.landings, r.payload) for r in found) == [("a", 2, "y"), ("b", 3, "2"), ("c", 1, None), ("d", 2, "z")]
