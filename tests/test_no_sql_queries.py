"""Queries without reference SQL, checked by brute force, exact counts or parsed round trips."""

import json
import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteflow.plans import history as history_plans
from quoteflow.plans import ticks as tick_plans
from tests.conftest import data_root
from tests.oracle import duck

STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")


def strict_epoch(text):
    if text is None or not STRICT.match(text):
        return None
    try:
        t = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp() // 1)


def folder(name):
    return os.path.join(data_root(), name)


def test_active_snapshots_within_five_percent(spark):
    path = folder("sf0.1")
    exact = dict(duck(path).sql(
        "SELECT coin_id, count(DISTINCT (feed, floor(epoch(ts) / 300))) FROM price_ticks "
        "WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY coin_id").fetchall())
    got = tick_plans.active_snapshots_approx(spark, path).collect()
    assert {r.coin_id for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_snapshots - exact[r.coin_id]) <= 0.05 * exact[r.coin_id]


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_forecast_records_parse_to_the_forecast(spark, name):
    path = folder(name)
    fc = history_plans.one_shot_forecast(spark, path).collect()
    records = {r.feed: r for r in history_plans.forecast_records(spark, path).collect()}
    by_feed = {}
    for r in fc:
        by_feed.setdefault(r.feed, []).append(r)
    for feed, rec in records.items():
        body = json.loads(rec.record)
        rows = by_feed.get(feed, [])
        target = rows[0].target_ts if rows else None
        if rows and rows[0].all_assets and target is not None:
            assert body["timestamp"] == rec.label
            assert set(body) == {"timestamp"} | {r.slug for r in rows}
            for r in rows:
                assert abs(body[r.slug]["price"] - r.prediction) <= 1e-9 * max(1, abs(r.prediction))
        else:
            assert body == {}


def _docs(path):
    seen, docs = set(), []
    for d in pq.read_table(os.path.join(path, "history_docs.parquet")).to_pylist():
        if d["doc_id"] not in seen:
            seen.add(d["doc_id"])
            docs.append(d)
    return docs


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_retention_equals_step_by_step_eviction(spark, name):
    path = folder(name)
    held = {}
    for d in sorted(_docs(path), key=lambda d: (d["inserted_at"], d["doc_id"])):
        h = held.setdefault(d["feed"], [])
        if len(h) >= 50:
            h.remove(min(h, key=lambda x: (x["timestamp"], x["inserted_at"], x["doc_id"])))
        h.append(d)
    want = sorted(d["doc_id"] for h in held.values() for d in h)
    got = sorted(r.doc_id for r in history_plans.history_retention(spark, path).collect())
    assert got == want


def _good_messages(path):
    seen, out = set(), []
    for m in pq.read_table(os.path.join(path, "snapshot_messages.parquet")).to_pylist():
        ident = (m["topic"], m["partition"], m["offset"])
        if ident in seen or m["key"] is None or m["value"] is None:
            seen.add(ident)
            continue
        seen.add(ident)
        try:
            obj = json.loads(m["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("timestamp"), str):
            out.append(m | {"feed": m["key"].decode("utf-8"), "obj": obj})
    return out


def test_wide_snapshots_round_trip_to_scan(spark, sf001):
    wide = history_plans.wide_snapshots(spark, sf001)
    slugs = [c for c in wide.columns if c not in ("doc_id", "feed", "timestamp")]
    back = wide.select("doc_id", F.explode(F.array(*[F.struct(F.lit(s).alias("slug"), F.col(s).alias("e"))
                                                     for s in slugs])).alias("c")).where("c.e IS NOT NULL")
    got = sorted((r.doc_id, r.c.slug, r.c.e.symbol, r.c.e.price) for r in back.collect())
    scan = history_plans.scan_history(spark, sf001).where("symbol IS NOT NULL OR price IS NOT NULL")
    want = sorted((r.doc_id, r.slug, r.symbol, r.price) for r in scan.collect())
    assert got == want


def test_consensus_is_a_median_within_one_percent_of_rank(spark):
    path = folder("sf0.1")
    con = duck(path)
    prices = {}
    for coin, b, p in con.sql(
            "SELECT coin_id, b, price FROM (SELECT *, row_number() OVER (PARTITION BY feed, coin_id, b "
            "ORDER BY ts DESC, tick_id DESC) AS rn FROM (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) AS b "
            "FROM price_ticks WHERE price IS NOT NULL AND NOT isnan(price))) WHERE rn = 1").fetchall():
        prices.setdefault((coin, b), []).append(p)
    rows = tick_plans.feed_consensus_price(spark, path).collect()
    assert rows
    assert len(rows) == sum(len(v) for v in prices.values() if len(v) >= 2)
    for r in rows[:2000]:
        vs = sorted(prices[(r.coin_id, int(r.bucket_start.replace(tzinfo=timezone.utc).timestamp()) // 300)])
        n = len(vs)
        rank = max(1, math.ceil(0.5 * n))
        slack = max(1, math.floor(0.01 * n))
        assert vs[max(0, rank - 1 - slack)] <= r.consensus <= vs[min(n, rank + slack) - 1]
        assert r.n_feeds == n
