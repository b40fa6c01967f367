"""Forecast ranges hold nine of ten prices, stay narrow, and depend on earlier ticks only."""

import pytest
from pyspark.sql import functions as F

from quoteflow.plans import ticks as tick_plans
from quoteflow.sources import read_table

KEY = ["feed", "coin_id", "bucket_start"]


@pytest.fixture(scope="module")
def ranges(spark, sf001):
    return tick_plans.forecast_ranges(spark, sf001).cache()


def test_nine_of_ten_prices_lie_within(spark, sf001, ranges):
    week = tick_plans.trained_price_model(spark, sf001).where("trend_prediction IS NOT NULL")
    assert ranges.count() == week.join(ranges.where("low <= high"), KEY, "left_semi").count() == week.count()
    within, width, error, n = ranges.where("actual > 0").agg(
        F.avg(F.expr("CAST(actual BETWEEN low AND high AS double)")), F.avg(F.expr("(high - low) / actual")),
        F.avg(F.expr("abs(prediction - actual) / actual")), F.count("*")).first()
    assert n > 1000 and 0.87 <= within <= 0.93 and width <= 3 * error


def test_later_ticks_change_no_range(spark, sf001, ranges, tmp_path):
    since = ranges.agg(F.max("bucket_start") - F.expr("INTERVAL 3 DAYS")).first()[0]
    changed = F.when(F.col("ts") >= since, F.col("price") * 3).otherwise(F.col("price"))
    read_table(spark, sf001, "price_ticks").withColumn("price", changed).write.parquet(f"{tmp_path}/price_ticks.parquet")
    values = lambda rows: {tuple(r[c] for c in KEY): (r.low, r.high) for r in rows.where(F.col("bucket_start") <= since).collect()}
    assert values(ranges) == values(tick_plans.forecast_ranges(spark, str(tmp_path)))


def test_nothing_learned_gives_no_range(spark, sf001, tmp_path):
    ticks = read_table(spark, sf001, "price_ticks")
    ticks.where(F.col("ts") < ticks.agg(F.min("ts") + F.expr("INTERVAL 2 DAYS")).first()[0]).write.parquet(f"{tmp_path}/price_ticks.parquet")
    found = tick_plans.forecast_ranges(spark, str(tmp_path))
    assert found.count() > 0 and found.where("low IS NOT NULL OR high IS NOT NULL").isEmpty()
