"""Column expressions: every scalar rule of the engine as a native Spark expression.

All of them stay inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed date: four-digit year, month and day of one or two digits; trailing text ignored.
_DATE_PREFIX = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"

# Minutes as "M:SS": two whole numbers, optionally signed, white space around each allowed.
_MINUTES = r"^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_game_date(text: str | Column) -> Column:
    """Landed date text to a date; NULL for 'TBD', empty, impossible dates like 2025-02-30."""
    prefix = F.regexp_extract(_col(text), _DATE_PREFIX, 1)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "yyyy-M-d")


def season_label(d: str | Column) -> Column:
    """Season name such as 2025-26; the season rolls over on 1 October. NULL stays NULL."""
    d = _col(d)
    y = F.year(d) - (F.month(d) < 10).cast("int")
    return F.when(d.isNotNull(), F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100))))


def minutes_seconds(minutes: str | Column) -> Column:
    """Played time in whole seconds (60 * m + s), or NULL when the text is not 'M:SS'.

    Averages use these integer seconds so that a mean of minutes is exact.
    """
    m = _col(minutes)
    ok = m.rlike(_MINUTES)
    mins = F.regexp_extract(m, _MINUTES, 1).try_cast("long")
    secs = F.regexp_extract(m, _MINUTES, 2).try_cast("long")
    return F.when(ok, mins * 60 + secs)


def minutes_played(minutes: str | Column) -> Column:
    """Decimal minutes m + s / 60 from 'M:SS' text; NULL for NULL, empty or malformed text."""
    m = _col(minutes)
    ok = m.rlike(_MINUTES)
    mins = F.regexp_extract(m, _MINUTES, 1).try_cast("long")
    secs = F.regexp_extract(m, _MINUTES, 2).try_cast("long")
    return F.when(ok, mins.cast("double") + secs.cast("double") / F.lit(60.0))


def minutes_played_strict(minutes: str | Column) -> Column:
    """As minutes_played, but malformed non-empty text raises instead of giving NULL."""
    m = _col(minutes)
    bad = m.isNotNull() & (m != "") & ~m.rlike(_MINUTES)
    return F.when(bad, F.raise_error(F.concat(F.lit("malformed minutes: "), m))).otherwise(
        minutes_played(m)
    )


def round_stat(x: str | Column) -> Column:
    """Two decimals, ties to even on x * 100 in double arithmetic; -0.0 becomes 0.0."""
    return F.rint(_col(x).cast("double") * 100) / 100 + F.lit(0.0)


def search_name(first: str | Column = "first_name", family: str | Column = "family_name") -> Column:
    """Lower-case 'first family'; NULL when either part is NULL (concat, not concat_ws)."""
    return F.lower(F.concat(_col(first), F.lit(" "), _col(family)))


def default_position(position: str | Column = "position") -> Column:
    return F.coalesce(_col(position), F.lit(""))


def player_label(
    first: str | Column = "first_name",
    family: str | Column = "family_name",
    tricode: str | Column = "team_tricode",
    position: str | Column = "position",
) -> Column:
    """'First Family (TRI, POS)', or 'First Family (TRI)' for an empty position.

    A NULL part prints as empty text.
    """
    pos = default_position(position)
    return F.concat(
        F.coalesce(_col(first), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(family), F.lit("")),
        F.lit(" ("),
        F.coalesce(_col(tricode), F.lit("")),
        F.when(pos != "", F.concat(F.lit(", "), pos)).otherwise(F.lit("")),
        F.lit(")"),
    )


def is_home(team_id: str | Column = "team_id", home_team_id: str | Column = "home_team_id") -> Column:
    """True only when both ids are present and equal."""
    return F.coalesce(_col(team_id) == _col(home_team_id), F.lit(False))


def home_away_flag(team_id: str | Column = "team_id", home_team_id: str | Column = "home_team_id") -> Column:
    return F.when(is_home(team_id, home_team_id), F.lit("Home")).otherwise(F.lit("Away"))


def search_pattern(text: str | Column) -> Column:
    """LIKE pattern for 'name contains text': '%' and '_' stay wildcards, '\\x' is a literal x.

    The text is wrapped in '%' first, then each backslash pair is normalised: an escaped
    '%', '_' or backslash keeps its escape, any other escaped character is written plainly
    (Spark's LIKE refuses an escape before an ordinary character).
    """
    wrapped = F.concat(F.lit("%"), F.lower(_col(text)), F.lit("%"))
    return F.regexp_replace(wrapped, r"\\([^%_\\])|(\\[%_\\])", "$1$2")


def not_blank(text: str | Column) -> Column:
    """A search runs only for non-NULL, non-empty text."""
    t = _col(text)
    return t.isNotNull() & (t != "")


def whole_number_id(text: str | Column) -> Column:
    """person_id text as a bigint when it is a whole number other than 0, else NULL."""
    v = F.trim(_col(text)).try_cast("long")
    return F.when(_col(text).rlike(r"^\s*[0-9]+\s*$") & (v != 0), v)
