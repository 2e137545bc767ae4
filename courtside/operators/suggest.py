"""Suggestions for name searches that find nobody: the players whose names are closest.

Texts and names are compared folded: lower case, no accents, single spaces. Two strings within k edits
of each other become equal after deleting up to k characters from each, and so do their first PREFIX
characters. So texts and names are joined on what such deletions leave, and only those pairs are compared.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import not_blank
from courtside.functions.sizing import broadcast_if_small
from courtside.operators.search import answered_texts, player_label_table
from courtside.session import checkpoint_root

PREFIX = 10
#: Characters with Unicode's White_Space property.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_text(text: str) -> str:
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return SPACES.sub(" ", text).strip(" ")


def folded(texts: DataFrame, column: str) -> DataFrame:
    """`texts` with `folded`. Spark has no function for canonical decomposition, so this runs in Python, on distinct texts."""
    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(fold_text)

    return texts.withColumn("folded", fold(column))


def allowed_edits(text: str) -> Column:
    return F.when(F.length(text) <= 2, 0).when(F.length(text) <= 5, 1).otherwise(2)


def deletions(text: str, edits: Column) -> Column:
    """What is left of the start of a text after deleting up to `edits` (0 to 2) characters.

    Deleting leaves no single characters: texts that allow edits have three characters or more.
    """
    def shorter(s: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(s))
        return F.when(F.length(s) > 2, F.transform(places, lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))).otherwise(F.array().cast("array<string>"))

    start = F.substring(text, 1, PREFIX)
    once = shorter(start)
    twice = F.flatten(F.transform(once, shorter))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.array(start), F.when(edits >= 1, once).otherwise(none), F.when(edits >= 2, twice).otherwise(none)))


def player_names(logs: DataFrame) -> DataFrame:
    """(person_id, name): every folded full name and family name that a player is stored under."""
    names = logs.filter("first_name is not null and family_name is not null").select("person_id", "first_name", "family_name").distinct()
    both = F.array(F.concat("first_name", F.lit(" "), "family_name"), F.col("family_name"))
    return folded(names.select("person_id", F.explode(both).alias("name")), "name").select("person_id", F.col("folded").alias("name")).distinct()


def closest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(folded, name, distance) of all names within the edits that each folded text allows."""
    asked = texts.select("folded", allowed_edits("folded").alias("edits")).select("folded", "edits", F.explode(deletions("folded", F.col("edits"))).alias("left"))
    stored = names.select("name").distinct().select("name", F.explode(deletions("name", F.lit(2))).alias("left"))
    pairs = asked.join(stored, "left").filter(F.abs(F.length("folded") - F.length("name")) <= F.col("edits")).select("folded", "name", "edits").distinct()
    return pairs.select("folded", "name", F.expr("levenshtein(folded, name, edits)").alias("distance")).filter("distance >= 0")


def suggest_players(logs: DataFrame, searches: DataFrame) -> DataFrame:
    """For each logged search without a result, all players at the least distance, if that is allowed.

    Repeated texts are answered once.
    """
    checkpoint_root(logs.sparkSession)
    found = broadcast_if_small(answered_texts(logs, searches))
    lost = searches.filter(not_blank("search_text")).select("search_id", "search_text").join(found, "search_text", "left_anti")
    texts = folded(lost.select("search_text").distinct(), "search_text").filter("folded != ''").checkpoint()
    names = player_names(logs).checkpoint()
    near = closest_names(texts.select("folded").distinct(), names).join(names, "name").groupBy("folded", "person_id").agg(F.min("distance").alias("distance")).checkpoint()
    least = near.groupBy("folded").agg(F.min("distance").alias("distance"))
    people = near.join(least, ["folded", "distance"]).join(player_label_table(logs), "person_id")
    answers = broadcast_if_small(texts.join(people, "folded").select("search_text", "person_id", "distance", "label"))
    return lost.join(answers, "search_text").select("search_id", "person_id", "distance", "label")
