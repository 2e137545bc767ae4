"""Batch loads on small landed inputs: selection, decoding, rejects, replace and append."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from courtside.operators import decode as dec
from courtside.operators import listing as lst
from courtside.plans import loading
from courtside.schema import GAME_LOG_COLUMNS, GAME_LOG_SCHEMA
from courtside.sources.table import SnapshotTable
from tests import golden
from tests.landed import at, game_rows, games_df, line, payload, payloads_df, standard

SETTINGS = loading.LoadSettings(as_of=dt.date(2026, 2, 1), loaded_at=dt.datetime(2026, 2, 1, 13, 0))


def _table(spark, scratch, name="t"):
    return SnapshotTable(spark, os.path.join(scratch, name), GAME_LOG_SCHEMA)


def test_newest_landing_wins_and_sides_combine(spark):
    games, payloads = standard(spark)
    decoded = dec.decode(dec.newest_landings(payloads))
    lines = dec.flatten_box_scores(decoded)
    g1 = lines.filter(F.col("requested_game_id") == "0022500000001").collect()
    assert sorted((r.person_id, r.points) for r in g1) == [("", 10), ("101", 12), ("102", 10)]
    g6 = lines.filter(F.col("requested_game_id") == "0022500000006").collect()
    assert sorted(r.side for r in g6) == ["away", "away"]  # the empty home side adds none


def test_read_box_scores_flags(spark):
    _, payloads = standard(spark)
    got = {r.game_id: (r.landings, r.parsed, r.home_players, r.away_players) for r in dec.read_box_scores(payloads).collect()}
    assert got["0022500000001"] == (2, True, 3, None)
    assert got["0022500000002"] == (2, False, None, None)
    assert got["0022500000006"] == (1, True, 0, 2)
    assert got["0022500000009"] == (2, False, None, None)


def test_failed_games(spark):
    games, payloads = standard(spark)
    selected = loading.selected_listing(games, SETTINGS)
    got = sorted((r.game_id, r.reason) for r in loading.failed_games(games, payloads, selected).collect())
    assert got == [("0022500000002", "corrupt"), ("0022500000003", "missing"), ("0022500000009", "unlisted")]


def test_player_and_game_id_filters(spark):
    rows = spark.createDataFrame(
        [("g", None), ("g", ""), ("g", "0"), ("g", "7"), (None, "8"), ("", "9"), (" ", "10")],
        "game_id string, person_id string",
    )
    players = dec.valid_player_rows(rows)
    assert sorted(r.person_id for r in players.collect()) == [7, 8, 9, 10]
    kept = dec.valid_game_rows(players)
    assert sorted(r.game_id for r in kept.collect()) == [" ", "g"]


def test_full_load_replaces_earlier_seasons(spark, scratch):
    table = _table(spark, scratch)
    old = golden.golden_logs(spark)
    table.replace(table.write_batch(old))
    games, payloads = standard(spark)
    result = loading.load_full(spark, games, payloads, table, SETTINGS)
    assert result.status == "loaded"
    rows = table.read().collect()
    assert sorted((r.game_id, r.person_id) for r in rows) == [
        ("0022500000001", 101),
        ("0022500000001", 102),
        ("0022500000006", 601),
    ]
    r101 = [r for r in rows if r.person_id == 101][0]
    assert r101.points == 12 and r101.game_date == dt.date(2025, 10, 22)
    assert r101.created_at == dt.datetime(2026, 2, 1, 13, 0)
    assert table.read().columns == GAME_LOG_COLUMNS
    s = result.summary.first()
    assert (s.total_records, s.unique_games, s.unique_players) == (3, 2, 3)
    stages = result.stages.first()
    assert (stages.fetched_rows, stages.player_rows, stages.valid_rows, stages.loaded_rows) == (5, 3, 3, 3)


def test_game_with_two_dates_is_rejected(spark, scratch):
    gid = "0022500000001"
    games = games_df(spark, game_rows(gid, "2025-10-22")[:1] + game_rows(gid, "2025-10-23")[1:])
    payloads = payloads_df(spark, [(gid, payload([line(gid, "101", 1, 1, 2)], None), at(24))])
    dates = lst.distinct_game_dates(loading.selected_listing(games, SETTINGS))
    assert dates.count() == 2
    table = _table(spark, scratch)
    table.replace(table.write_batch(golden.golden_logs(spark)))
    before = sorted(map(tuple, table.read().collect()))
    result = loading.load_full(spark, games, payloads, table, SETTINGS)
    assert result.status == "rejected"
    assert result.conflicts.first().batch_rows == 2
    assert sorted(map(tuple, table.read().collect())) == before


def test_overlong_text_is_rejected(spark, scratch):
    gid = "0022500000001"
    games = games_df(spark, game_rows(gid, "2025-10-22"))
    payloads = payloads_df(spark, [(gid, payload([line(gid, "101", 1, 1, 2, tricode="ABCDEFGHIJK")], None), at(24))])
    table = _table(spark, scratch)
    result = loading.load_full(spark, games, payloads, table, SETTINGS)
    assert result.status == "rejected"
    v = result.violations.first()
    assert (v.column_name, v.length) == ("team_tricode", 11)
    assert not table.exists()


def test_nothing_selected_stops_without_writing(spark, scratch):
    games = games_df(spark, game_rows("0022500000004", "2026-03-01"))
    payloads = payloads_df(spark, [])
    table = _table(spark, scratch)
    result = loading.load_full(spark, games, payloads, table, SETTINGS)
    assert result.status == "nothing_selected" and not table.exists()


def test_incremental_window_is_half_open(spark, scratch):
    mark = dt.date(2025, 10, 22)
    gids = {d: f"00225000001{d}" for d in (22, 23, 31)}
    rows = []
    for d, gid in gids.items():
        rows += game_rows(gid, f"2025-10-{d}")
    games = games_df(spark, rows)
    payloads = payloads_df(spark, [(gid, payload([line(gid, f"5{d}", 1, 1, 2)], None), at(d)) for d, gid in gids.items()])
    table = _table(spark, scratch)
    stored = spark.createDataFrame([golden.row(1, 22, 1, 2, 1, 10, "1:00", 1, None)], GAME_LOG_SCHEMA)
    table.replace(table.write_batch(stored))
    assert table.read().agg(F.max("game_date")).first()[0] == mark
    settings = loading.LoadSettings(as_of=dt.date(2025, 10, 31), loaded_at=SETTINGS.loaded_at)
    result = loading.load_incremental(spark, games, payloads, table, settings)
    assert result.status == "loaded"
    assert sorted(r.game_id for r in result.rows.collect()) == [gids[23]]
    assert table.read().count() == 2


def test_incremental_rejects_a_stored_key(spark, scratch):
    gid = "0022500000077"
    games = games_df(spark, game_rows(gid, "2025-10-25"))
    payloads = payloads_df(spark, [(gid, payload([line(gid, "10", 1, 1, 2)], None), at(26))])
    table = _table(spark, scratch)
    stored = spark.createDataFrame([golden.row(1, 20, 1, 2, 1, 10, "1:00", 1, None, game_id=gid)], GAME_LOG_SCHEMA)
    table.replace(table.write_batch(stored))
    result = loading.load_incremental(spark, games, payloads, table, SETTINGS)
    assert result.status == "rejected" and result.conflicts.first().stored
    assert table.read().count() == 1
    skipped = loading.load_incremental(spark, games, payloads, table, SETTINGS, on_conflict="skip")
    assert skipped.status == "no_valid_rows"


def test_full_load_equals_incremental_loads(spark, scratch):
    gids = {d: f"00225000002{d}" for d in (22, 24, 26)}
    rows = []
    for d, gid in gids.items():
        rows += game_rows(gid, f"2025-10-{d}")
    games = games_df(spark, rows)
    payloads = payloads_df(
        spark, [(gid, payload([line(gid, f"7{d}", 1, 1, 2)], [line(gid, f"8{d}", 2, 1, 2, tricode="BBB")]), at(d)) for d, gid in gids.items()]
    )
    full = _table(spark, scratch, "full")
    loading.load_full(spark, games, payloads, full, SETTINGS)
    inc = _table(spark, scratch, "inc")
    for as_of in (dt.date(2025, 10, 23), dt.date(2025, 10, 25), SETTINGS.as_of, SETTINGS.as_of):
        loading.load_incremental(spark, games, payloads, inc, loading.LoadSettings(as_of=as_of, loaded_at=SETTINGS.loaded_at, season_id="22025"))
    assert sorted(map(tuple, full.read().collect())) == sorted(map(tuple, inc.read().collect()))


def test_stage_counts(spark):
    games, payloads = standard(spark)
    r = loading.stage_counts(games, payloads, SETTINGS, 3).first()
    assert (r.listing_rows, r.completed_rows, r.games) == (10, 8, 4)
    assert (r.fetched_rows, r.player_rows, r.valid_rows, r.loaded_rows) == (5, 3, 3, 3)


def test_create_if_absent_never_touches_existing(spark, scratch):
    table = _table(spark, scratch)
    assert table.create_if_absent()
    assert table.read().count() == 0 and table.read().schema == GAME_LOG_SCHEMA
    table.replace(table.write_batch(golden.golden_logs(spark)))
    assert not table.create_if_absent()
    assert table.read().count() == 13


def test_adopted_files_are_read_not_copied(spark, scratch):
    src = os.path.join(scratch, "given")
    golden.golden_logs(spark).write.parquet(src)
    table = _table(spark, scratch)
    table.adopt(src)
    assert table.version() == (1, [src])
    assert table.read().count() == 13


def test_compact_keeps_rows_and_sorts_files(spark, scratch):
    table = _table(spark, scratch)
    rows = golden.golden_logs(spark)
    table.replace(table.write_batch(rows))
    table.append(table.write_batch(rows.filter("person_id = 20").withColumn("game_id", F.concat("game_id", F.lit("b")))))
    before = sorted(map(tuple, table.read().collect()))
    version = table.compact(2, ("game_date", "game_id"))
    assert table.version()[0] == version and len(table.version()[1]) == 1
    assert sorted(map(tuple, table.read().collect())) == before


def test_commit_from_a_stale_version_is_refused(spark, scratch):
    table = _table(spark, scratch)
    first = table.write_batch(golden.golden_logs(spark))
    table.replace(first)
    other = SnapshotTable(spark, table.root, GAME_LOG_SCHEMA)
    other.append(other.write_batch(golden.golden_logs(spark).limit(1)))
    try:
        table._commit([first], 1, "late writer")
        raise AssertionError("a stale commit was accepted")
    except RuntimeError:
        pass
    assert table.read().count() == 14


def test_payload_with_trailing_newline_parses(spark):
    gid = "0022500000031"
    body = payload([line(gid, "5", 1, 1, 2)], None)
    rows = payloads_df(spark, [(gid, body + "\n", at(24)), ("0022500000032", body + " x", at(24))])
    got = {r.game_id: r.parsed for r in dec.read_box_scores(rows).collect()}
    assert got == {gid: True, "0022500000032": False}


def test_incremental_into_a_missing_table_takes_the_whole_season(spark, scratch):
    games, payloads = standard(spark)
    table = _table(spark, scratch)
    assert not table.exists()
    window = lst.load_window(table.read(), SETTINGS.as_of).first()
    assert window.start_date is None and window.end_date == SETTINGS.as_of
    result = loading.load_incremental(spark, games, payloads, table, SETTINGS)
    assert result.status == "loaded" and table.read().count() == 3
    # The table now has a mark; the same run again selects nothing after it.
    again = loading.load_incremental(spark, games, payloads, table, SETTINGS)
    assert again.status == "nothing_selected" and table.read().count() == 3


def test_observed_stage_counts_equal_the_report_job(spark, scratch):
    games, payloads = standard(spark)
    result = loading.load_full(spark, games, payloads, _table(spark, scratch), SETTINGS)
    assert result.stages.collect() == loading.stage_counts(games, payloads, SETTINGS, 3).collect()


def test_mark_comes_from_metadata_after_a_load(spark, scratch):
    games, payloads = standard(spark)
    table = _table(spark, scratch)
    loading.load_full(spark, games, payloads, table, SETTINGS)
    assert list(table.member_marks().values()) == ["2025-10-25"]
    assert loading.table_mark(table).first().mark == dt.date(2025, 10, 25)
    adopted = _table(spark, scratch, "adopted")
    adopted.adopt(table.version()[1][0])
    assert list(adopted.member_marks().values()) == [None]
    assert loading.table_mark(adopted).first().mark == dt.date(2025, 10, 25)  # scanned instead


def test_validity_does_not_depend_on_field_types(spark):
    """Deliberately odd payloads, made up for this test."""
    one = '{"home_team_player_traditional": [{"person_id": 7, "team_id": "1", "points": %s, "field_goals_percentage": 0.5}]}'
    cases = {
        "whole": (one % "12.0", True, 1), "text": (one % '"12"', True, 1), "large": (one % "99999999999", True, 1), "part": (one % "1.5", True, 1),
        "side": ('{"home_team_player_traditional": {"person_id": 7}}', True, None), "two": ("{}{}", False, None), "rest": ("{} x }", False, None),
        "list": ("[{}]", False, None), "space": (" {} \n", True, None), "null": (None, False, None), "cut": ('{"a": 1', False, None), "quoted": ('"{}"', False, None),
    }
    payloads = payloads_df(spark, [(k, v[0], at(23)) for k, v in cases.items()])
    got = {r.game_id: (r.parsed, r.home_players) for r in dec.read_box_scores(payloads).collect()}
    assert got == {k: v[1:] for k, v in cases.items()}
    lines = dec.flatten_box_scores(dec.decode(dec.newest_landings(payloads))).collect()
    assert {r.requested_game_id: (r.person_id, r.team_id, r.points) for r in lines} == {
        "whole": ("7", 1, 12), "text": ("7", 1, 12), "large": ("7", 1, None), "part": ("7", 1, None),
    }


def test_full_load_stops_cleanly_without_payloads(spark, scratch):
    games, payloads = standard(spark)
    for name, landed, chosen in (
        ("none", payloads.limit(0), SETTINGS),
        ("others", payloads_df(spark, [("x", "{}", at(23))]), SETTINGS),
        ("nothing selected", payloads, loading.LoadSettings(as_of=dt.date(2025, 10, 2), loaded_at=SETTINGS.loaded_at)),
    ):
        table = _table(spark, scratch, name.replace(" ", ""))
        table.create_if_absent()
        before = table.version()
        result = loading.load_full(spark, games, landed, table, chosen)
        assert result.status == ("nothing_selected" if name == "nothing selected" else "no_valid_rows")
        stages = result.stages.collect()
        assert len(stages) == 1 and stages[0].valid_rows == 0 and stages[0].listing_rows > 0
        assert result.rows.count() == 0 and table.version() == before
