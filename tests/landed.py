"""Small landed inputs built by the tests: a game list and box-score payloads.

All names, ids and numbers are made up for the tests; one payload is deliberately truncated
and one is not JSON at all.
"""

from __future__ import annotations

import datetime as dt
import json

from courtside.schema import GAME_INDEX_SCHEMA, PAYLOAD_ROW_SCHEMA

UTC = dt.timezone.utc


def line(game_id, person_id, team_id, home, away, tricode="AAA", points=10, minutes="20:00", **extra):
    out = {
        "game_id": game_id,
        "away_team_id": away,
        "home_team_id": home,
        "team_id": team_id,
        "team_name": f"Team {tricode}",
        "team_city": "City",
        "team_tricode": tricode,
        "team_slug": (tricode or "").lower(),
        "person_id": person_id,
        "first_name": "P",
        "family_name": f"N{person_id}",
        "name_i": "P. N",
        "player_slug": f"p-{person_id}",
        "position": "F",
        "comment": "",
        "jersey_num": "1",
        "minutes": minutes,
        "field_goals_made": 3,
        "field_goals_attempted": 6,
        "field_goals_percentage": 0.5,
        "three_pointers_made": 1,
        "three_pointers_attempted": 2,
        "three_pointers_percentage": 0.5,
        "free_throws_made": 1,
        "free_throws_attempted": 1,
        "free_throws_percentage": 1.0,
        "rebounds_offensive": 1,
        "rebounds_defensive": 2,
        "rebounds_total": 3,
        "assists": 4,
        "steals": 1,
        "blocks": 0,
        "turnovers": 2,
        "fouls_personal": 3,
        "points": points,
        "plus_minus_points": 5,
    }
    out.update(extra)
    return out


def payload(home_lines, away_lines, **extra) -> str:
    body = {"meta": {"version": 3}, "home_team_player_traditional": home_lines, "away_team_player_traditional": away_lines}
    body.update(extra)
    return json.dumps(body)


def game_rows(gid, date_text, home=1, away=2, league="00", season="22025"):
    return [
        (gid, date_text, league, season, home, "AAA", "Team AAA", "AAA vs. BBB"),
        (gid, date_text, league, season, away, "BBB", "Team BBB", "BBB @ AAA"),
    ]


def at(day, hour=12):
    return dt.datetime(2025, 10, day, hour, 0, tzinfo=UTC)


def games_df(spark, rows):
    return spark.createDataFrame(rows, GAME_INDEX_SCHEMA)


def payloads_df(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA)


def standard(spark):
    """Five listed games and their landings.

    g1: two landings, the newer corrects a stat; home side has a team-total line; away NULL.
    g2: newest landing truncated (corrupt). g3: listed, never landed. g4: dated after as_of.
    g9: landed but listed nowhere. g6: a side that is an empty array.
    """
    g1, g2, g3, g4, g6, g9 = (f"00225000000{i:02d}" for i in (1, 2, 3, 4, 6, 9))
    games = (
        game_rows(g1, "2025-10-22")
        + game_rows(g2, "2025-10-23")
        + game_rows(g3, "2025-10-24T00:00:00")
        + game_rows(g4, "2026-03-01")
        + game_rows(g6, "2025-10-25")
        + game_rows("0022400000001", "2025-03-01", season="22024")
    )
    good = payload(
        [line(g1, "101", 1, 1, 2, points=12), line(g1, "102", 1, 1, 2), line(g1, "", 1, 1, 2, first_name=None)],
        None,
    )
    older = payload([line(g1, "101", 1, 1, 2, points=99)], None)
    payloads = [
        (g1, older, at(22, 23)),
        (g1, good, at(23, 1)),
        (g2, payload([line(g2, "201", 1, 1, 2)], []), at(24)),
        (g2, '{"home_team_player_traditional": [{"game_id": "002', at(25)),
        (g6, payload([], [line(g6, "601", 2, 1, 2, tricode="BBB"), line(g6, "0", 2, 1, 2)]), at(26)),
        (g9, payload([line(g9, "901", 1, 1, 2)], None), at(26)),
        (g9, "<html>Service Unavailable</html>", at(27)),
    ]
    return games_df(spark, games), payloads_df(spark, payloads)
