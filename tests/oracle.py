"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, row for row."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("game_logs", "game_index", "box_score_payloads", "player_searches")


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v + 0.0)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, _dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, folder: str, max_show: int = 5):
    """Same column names and the same multiset of rows (order ignored)."""
    cols, expected = duck(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:max_show]}; extra e.g. {list(extra)[:max_show]}"
    )
    return sum(want.values())
