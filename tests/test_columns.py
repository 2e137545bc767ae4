"""Scalar rules on small hand-made inputs, including the odd values seen in landed data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.functions import columns as C


def _values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_game_date(spark):
    got = _values(spark, ["2025-10-21", "bad", "2025-02-30", "2025-10-21T00:00:00", "TBD", "", None, "2025-1-5"], C.parse_game_date)
    assert got == [dt.date(2025, 10, 21), None, None, dt.date(2025, 10, 21), None, None, None, dt.date(2025, 1, 5)]


def test_season_label(spark):
    days = [dt.date(2025, 9, 30), dt.date(2025, 10, 1), dt.date(2000, 1, 1), None]
    assert _values(spark, days, C.season_label, "date") == ["2024-25", "2025-26", "1999-00", None]


def test_minutes_played(spark):
    texts = ["34:30", "5:75", "", None, "12", "1:2:3", " 34:12", "0:00", "34:12:00", "ab:cd"]
    assert _values(spark, texts, C.minutes_played) == [34.5, 6.25, None, None, None, None, 34.2, 0.0, None, None]


def test_minutes_seconds_are_exact(spark):
    assert _values(spark, ["34:30", "5:75", "x"], C.minutes_seconds) == [2070, 375, None]


def test_minutes_strict_raises(spark):
    df = spark.createDataFrame([("12",)], "x string")
    with pytest.raises(Exception):
        df.select(C.minutes_played_strict("x")).collect()
    ok = spark.createDataFrame([("34:30",), ("",), (None,)], "x string")
    assert [r[0] for r in ok.select(C.minutes_played_strict("x")).collect()] == [34.5, None, None]


def test_round_stat_ties_to_even(spark):
    got = _values(spark, [0.125, 0.545, 0.575, 1.015, 0.375, -0.001, None], C.round_stat, "double")
    assert got == [0.12, 0.55, 0.57, 1.01, 0.38, 0.0, None]
    assert str(got[5]) == "0.0"  # no negative zero


def test_home_away_flag_null_ids_are_away(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (1, None)], "team_id bigint, home_team_id bigint")
    assert [r[0] for r in df.select(C.home_away_flag()).collect()] == ["Home", "Away", "Away", "Away"]


def test_player_label(spark):
    df = spark.createDataFrame(
        [("Ada", "Stone", "AAA", "F"), ("Ada", "Stone", "AAA", ""), ("Ada", "Stone", "AAA", None), ("Ada", "Stone", None, "G")],
        "first_name string, family_name string, team_tricode string, position string",
    )
    assert [r[0] for r in df.select(C.player_label()).collect()] == [
        "Ada Stone (AAA, F)",
        "Ada Stone (AAA)",
        "Ada Stone (AAA)",
        "Ada Stone (, G)",
    ]


def test_search_name_null_part_is_null(spark):
    df = spark.createDataFrame([("Ada", "Stone"), ("Ada", None), ("ÉLA", "D'Or-Smith Jr.")], "first_name string, family_name string")
    assert [r[0] for r in df.select(C.search_name()).collect()] == ["ada stone", None, "éla d'or-smith jr."]


@pytest.mark.parametrize(
    "text,hits",
    [
        ("A ST", True),  # case never matters
        ("a_a", True),  # '_' is any one character
        ("%", True),  # '%' is any run
        ("\\a", True),  # backslash makes the next character literal
        ("a\\_a", False),  # an escaped '_' is a literal underscore
        ("stone ", False),  # white space is not trimmed
        ("adastone", False),
    ],
)
def test_search_pattern(spark, text, hits):
    df = spark.createDataFrame([("ada stone",)], "n string")
    got = df.filter(F.like(F.col("n"), C.search_pattern(F.lit(text)))).count()
    assert got == (1 if hits else 0)


def test_whole_number_ids(spark):
    got = _values(spark, [None, "", "0", "00", "123", " 45 ", "-3", "x1"], C.whole_number_id)
    assert got == [None, None, None, None, 123, 45, None, None]
