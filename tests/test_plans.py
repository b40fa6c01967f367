"""Physical-plan properties that keep the queries cheap at scale."""

import os
from quoteflow.operators.history import history_retention
from quoteflow.plans import ticks as tick_plans
from quoteflow.sources import read_table
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def folder():
    return os.path.join(data_root(), "sf0.001")


def test_tick_queries_prune_columns_push_filters_and_stay_in_the_jvm(spark):
    for fn in (tick_plans.board_history, tick_plans.resample_ticks, tick_plans.rolling_forecast,
               tick_plans.cross_feed_spread, tick_plans.late_bucket_revisions):
        p = plan(fn(spark, folder()))
        assert "PythonUDF" not in p and "EvalPython" not in p and "FlatMapGroupsInPandas" not in p
        assert "volume" not in p.split("ReadSchema")[1].split("\n")[0]
        assert "IsNotNull(price)" in p


def test_lookback_filter_reaches_the_scan(spark):
    p = plan(tick_plans.lookback_ticks(spark, folder()))
    assert "GreaterThanOrEqual(ts" in p and "LessThanOrEqual(ts" in p


def test_retention_limits_each_feed_before_the_shuffle(spark):
    p = plan(history_retention(read_table(spark, folder(), "history_docs")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_raw_ticks_are_partially_aggregated_before_any_shuffle(spark):
    p = plan(tick_plans.resample_ticks(spark, folder()))
    first_exchange = p.rfind("Exchange")
    assert first_exchange > 0
    assert "Aggregate" in p[first_exchange:]


def test_boards_read_raw_ticks_once_and_order_only_steps_over_a_feed(spark):
    for fn in (tick_plans.board_history, tick_plans.latest_board, tick_plans.rolling_forecast, tick_plans.dense_snapshot_grid):
        found = fn(spark, folder())
        found.collect()  # shuffles are reused while the query runs
        final = plan(found).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1
        # Windows over a whole feed see distinct steps, so right below them is a distinct (feed, bucket).
        whole = [part for part in final.split("Window [")[1:] if "coin_id" not in part.split("\n")[0]]
        assert whole and all("bucket" in part.split("\n")[0] for part in whole)


def test_retention_reads_no_quotes(spark):
    p = plan(history_retention(read_table(spark, folder(), "history_docs")))
    assert "quotes" not in p
