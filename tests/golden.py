"""A hand-sized game-log table: player 10 (Ada Stone) over seven October 2025 games.

Teams 1, 2 and 3 have codes AAA, BBB and CCC. The names and numbers are made up for the
tests. Game 6 has no other player's row, so its opponent is unknown; game 7 is on the road.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from courtside.schema import GAME_LOG_COLUMNS, GAME_LOG_SCHEMA

CODES = {1: "AAA", 2: "BBB", 3: "CCC"}
NAMES = {10: ("Ada", "Stone"), 20: ("Bo", "Reed"), 30: ("Cy", "Lane")}

# game, day, home, away, player 10's team, minutes, points, fg pct, other (player, team)
GAMES = [
    (1, 20, 1, 2, 1, "30:00", 50, Decimal("0.8"), (20, 2)),
    (2, 21, 1, 2, 1, "34:30", 20, Decimal("0.5"), (20, 2)),
    (3, 23, 3, 1, 1, "28:15", 11, Decimal("0.25"), (30, 3)),
    (4, 25, 1, 3, 1, "", 0, Decimal("0"), (30, 3)),
    (5, 27, 2, 1, 1, "40:00", 31, Decimal("0.6"), (20, 2)),
    (6, 29, 1, 2, 1, None, None, None, None),
    (7, 31, 2, 3, 3, "12:45", 7, Decimal("1.0"), (20, 2)),
]


def row(game, day, home, away, team, person, minutes, points, fg_pct, position="F", **extra):
    first, family = NAMES.get(person, ("P", str(person)))
    values = dict.fromkeys(GAME_LOG_COLUMNS)
    values.update(
        game_id=f"{game:010d}",
        game_date=dt.date(2025, 10, day) if day else None,
        away_team_id=away,
        home_team_id=home,
        team_id=team,
        team_name=f"Team {CODES.get(team)}",
        team_tricode=CODES.get(team),
        person_id=person,
        first_name=first,
        family_name=family,
        position=position,
        minutes=minutes,
        points=points,
        field_goals_percentage=fg_pct,
        created_at=dt.datetime(2025, 11, 1, 12, 0, 0),
    )
    values.update(extra)
    return tuple(values[c] for c in GAME_LOG_COLUMNS)


def golden_rows():
    rows = []
    for game, day, home, away, team, minutes, points, pct, other in GAMES:
        rows.append(row(game, day, home, away, team, 10, minutes, points, pct))
        if other:
            person, other_team = other
            rows.append(row(game, day, home, away, other_team, person, "20:00", 10, Decimal("0.5"), position=""))
    return rows


def golden_logs(spark):
    return spark.createDataFrame(golden_rows(), GAME_LOG_SCHEMA)
