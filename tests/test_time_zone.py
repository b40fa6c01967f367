"""Results do not depend on the session time zone: time text carries Z, days and labels are UTC."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.plans import history as history_plans
from quoteflow.plans import ticks as tick_plans
from tests.conftest import data_root

QUERIES = [
    tick_plans.board_times, tick_plans.resample_ticks, history_plans.history_stats,
    history_plans.forecast_records,
]


def _rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DateType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_rows_in_another_session_zone(spark, fn):
    path = os.path.join(data_root(), "sf0.01")
    utc = _rows(fn(spark, path))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        other = _rows(fn(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc and utc
