"""The topic lag stream counts every message once, however late a copy comes."""

import random

from pyspark.sql import functions as F

from quoteflow.operators.offsets import unseen
from quoteflow.sources import read_table
from quoteflow.streaming.common import stream_table
from quoteflow.streaming.lag import run_lag_job, topic_lag


def test_ranges_remember_every_offset():
    rng = random.Random(2)
    for _ in range(50):
        seen, ranges = set(), []
        for _ in range(20):
            offsets = sorted(rng.sample(range(60), rng.randrange(15)))
            new, ranges = unseen(ranges, offsets)
            assert new == [o for o in offsets if o not in seen]
            seen.update(offsets)
            assert [o for a, b in ranges for o in range(a, b + 1)] == sorted(seen)
            assert all(b + 1 < c for (_, b), (c, _) in zip(ranges, ranges[1:]))


def test_late_copies_change_nothing(spark, odd, tmp_path):
    messages = read_table(spark, odd, "delivered_messages")
    landed, out = f"{tmp_path}/delivered_messages.parquet", f"{tmp_path}/out"

    def run():
        run_lag_job(stream_table(spark, str(tmp_path), "delivered_messages", 1), out, f"{out}/_checkpoint")
        return sorted(map(str, topic_lag(spark, out).collect()))

    half = F.col("offset") % 2 == 0
    messages.where(half).coalesce(1).write.parquet(landed)
    assert run()
    messages.where(~half).coalesce(1).write.mode("append").parquet(landed)
    whole = run()
    messages.where(F.col("offset") % 3 == 0).coalesce(1).write.mode("append").parquet(landed)
    assert run() == whole
    assert topic_lag(spark, out).agg(F.sum("n_messages")).first()[0] == messages.select("topic", "partition", "offset").distinct().count()
