"""As-of joins, gap repair and the stored price model, by brute force and by what must hold for them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quoteflow.operators.asof import latest_before
from quoteflow.operators.stored import gap_documents, gap_prices
from quoteflow.plans import ticks as tick_plans
from quoteflow.sources import read_table


@pytest.mark.parametrize("block_s", [1, 7, 10_000])
def test_latest_event_equals_a_search(spark, block_s):
    rng, start = random.Random(5), datetime(2024, 5, 6)
    at = lambda: start + timedelta(seconds=rng.randrange(100) / 2)
    events = [(rng.choice("aaaab"), at(), i, rng.choice([None, 1.0, 2.0])) for i in range(120)]
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), at()) for i in range(150)] + [(-1, "a", start - timedelta(days=9)), (-2, "a", start + timedelta(days=9))]
    found = latest_before(spark.createDataFrame(rows, "id long, k string, at timestamp"),
                          spark.createDataFrame(events, "k string, at timestamp, n long, price double"), ["k"], "at", "n", block_s).collect()
    assert len(found) == len(rows)
    for r in found:
        want = max(((t, n, p) for k, t, n, p in events if k == r.k and t <= r.at), default=None)
        assert (r.event and (r.event["at"], r.event["n"], r.event["price"])) == want


def test_repaired_history_has_no_gaps_left_to_fill(spark, sf001):
    docs, ticks, feeds, coins = (read_table(spark, sf001, t) for t in ("history_docs", "price_ticks", "feeds", "coins"))
    few = docs.where(F.crc32("timestamp") % 3 > 0)
    prices = gap_prices(few, ticks, feeds, coins).cache()
    repairs = gap_documents(prices)
    assert prices.count() > gap_prices(docs, ticks, feeds, coins).count()
    assert repairs.count() == repairs.select("doc_id").distinct().count() == prices.select("feed", "snapshot_ts").distinct().count()
    assert gap_prices(few.unionByName(repairs), ticks, feeds, coins).count() == 0


def test_price_model_beats_the_trend_and_ignores_later_ticks(spark, sf001, tmp_path):
    found = tick_plans.trained_price_model(spark, sf001).cache()
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.col("actual"))
    scored = found.where("actual > 0 AND trend_prediction IS NOT NULL AND model_prediction IS NOT NULL")
    model, trend, n = scored.agg(error("model_prediction"), error("trend_prediction"), F.count("*")).first()
    assert n > 1000 and model <= trend
    assert found.where("trend_prediction IS NOT NULL AND model_prediction IS NULL").isEmpty()
    since = found.agg(F.max("bucket_start") - F.expr("INTERVAL 3 DAYS")).first()[0]
    later = read_table(spark, sf001, "price_ticks").withColumn("price", F.when(F.col("ts") >= since, F.col("price") * 3).otherwise(F.col("price")))
    later.write.parquet(f"{tmp_path}/price_ticks.parquet")
    key = ["feed", "coin_id", "bucket_start"]
    values = lambda rows: {tuple(r[c] for c in key): r.model_prediction for r in rows.where(F.col("bucket_start") <= since).collect()}
    before, after = values(found), values(tick_plans.trained_price_model(spark, str(tmp_path)))
    assert before.keys() == after.keys() and all(
        after[k] == (v and pytest.approx(v, rel=1e-9)) for k, v in before.items())


def test_price_model_without_an_earlier_week(spark, sf001, tmp_path):
    ticks = read_table(spark, sf001, "price_ticks")
    ticks.where(F.col("ts") < ticks.agg(F.min("ts") + F.expr("INTERVAL 2 DAYS")).first()[0]).write.parquet(f"{tmp_path}/price_ticks.parquet")
    found = tick_plans.trained_price_model(spark, str(tmp_path))
    assert found.count() > 0 and found.where("model_prediction IS NOT NULL").isEmpty()
