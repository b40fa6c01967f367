"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["coins", "feeds", "price_ticks", "listing_responses", "history_responses",
          "snapshot_messages", "history_docs", "delivered_messages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_rows(df: DataFrame) -> list[dict]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            sel.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            sel.append(q)
    out = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return [dict(zip(names, r)) for r in out]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, con, sql: str, key: list[str] | None, rel: float = 1e-6,
                ignore: tuple[str, ...] = ()) -> int:
    """Assert equal rows (as multisets when key is None); returns the row count."""
    got = _spark_rows(df)
    want = _duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not got:
        return 0
    cols = [c for c in want[0] if c not in ignore]
    assert set(cols) <= set(got[0]), f"columns {sorted(got[0])} lack {sorted(set(cols) - set(got[0]))}"
    k = key or cols

    def sort_key(r):
        return tuple((v is None, str(v)) for v in (r[c] for c in k))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    bad = []
    for g, w in zip(got, want):
        for c in cols:
            if not _close(g[c], w[c], rel):
                bad.append((c, {x: g[x] for x in k}, g[c], w[c]))
    assert not bad, f"{len(bad)} differing values, first: {bad[:5]}"
    return len(got)
