"""Properties: eviction for any arrival order, shift invariance of fits, repartitioning."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.operators import history as H
from quoteflow.operators.trend import fit_trend
from quoteflow.plans import ticks as tick_plans
from quoteflow.sources import read_table
from quoteflow.sources.tables import TABLE_SCHEMAS
from tests.conftest import data_root

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up history documents: a feed id, a time text drawn from a few minutes (so texts repeat),
# and an insert order.
docs_strategy = st.lists(
    st.tuples(st.sampled_from(["f1", "f2"]), st.integers(min_value=0, max_value=30)),
    min_size=1, max_size=120,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=docs_strategy, cap=st.integers(min_value=1, max_value=6))
def test_retention_equals_eviction_for_any_arrival_order(spark, docs, cap):
    rows = []
    for i, (feed, minute) in enumerate(docs):
        text = (BASE + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        rows.append((f"d{i:04d}", feed, "live", BASE + dt.timedelta(seconds=i), text, []))
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["history_docs"])
    held = {}
    for doc_id, feed, _, inserted, text, _ in rows:
        h = held.setdefault(feed, [])
        if len(h) >= cap:
            h.remove(min(h, key=lambda d: (d[1], d[2])))
        h.append((doc_id, text, inserted))
    want = sorted(d[0] for h in held.values() for d in h)
    got = sorted(r.doc_id for r in H.retained(df, cap).collect())
    assert got == want


def test_copies_of_a_document_are_not_gathered(spark):
    # Made-up documents: one of them was delivered 5,000 times.
    rows = [(f"d{i}", "f1", "live", BASE + dt.timedelta(seconds=i), f"2024-01-01T00:0{i}:00.000Z", [("a", "A", 1.0)])
            for i in [0, 1] + [2] * 5000]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["history_docs"])
    arrival = [F.col("inserted_at").desc(), F.col("doc_id").desc()]
    assert [len(r._top) for r in H._top_by_text(df, "feed", "timestamp", arrival, 2).collect()] == [2]
    assert sorted(r.doc_id for r in H.retained(df, 2).collect()) == ["d1", "d2"]


def test_shifting_time_leaves_slopes_and_predictions_unchanged(spark):
    pts = read_table(spark, os.path.join(data_root(), "sf0.01"), "price_ticks").where(
        "price IS NOT NULL AND NOT isnan(price)").select(
        "feed", "coin_id", F.unix_seconds("ts").alias("epoch_s"), "price")
    shift = 86_400 * 365
    a = {(r.feed, r.coin_id): r for r in fit_trend(pts, ["feed", "coin_id"]).collect()}
    b = {(r.feed, r.coin_id): r for r in fit_trend(
        pts.withColumn("epoch_s", F.col("epoch_s") + shift), ["feed", "coin_id"]).collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        s = b[k]
        assert (r.slope is None) == (s.slope is None)
        if r.slope is not None:
            assert abs(r.slope - s.slope) <= 1e-6 * max(1e-12, abs(r.slope)) + 1e-12
            at = r.mean_epoch + 300
            p1 = r.mean_price + r.slope * (at - r.mean_epoch)
            p2 = s.mean_price + s.slope * (at + shift - s.mean_epoch)
            assert abs(p1 - p2) <= 1e-6 * max(1.0, abs(p1))


def test_board_survives_repartitioning(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    land = str(tmp_path)
    ticks = read_table(spark, src, "price_ticks")
    ticks.repartition(13, "tick_id").write.parquet(os.path.join(land, "price_ticks.parquet"))

    def rows(folder):
        df = tick_plans.board_history(spark, folder)
        return sorted((r.feed, r.coin_id, r.bucket_start, r.previous, round(r.next_prediction or 0, 6))
                      for r in df.collect())

    assert rows(land) == rows(src)
