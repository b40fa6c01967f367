import random

import pytest
from quoteflow.sources import read_table
from quoteflow.streaming.common import run_available, stream_table


def _messages(n, seed):
    rng = random.Random(seed)
    return [(rng.randrange(2), k, f"2024-05-{rng.randrange(10, 29)}T00:{k % 60:02}", rng.choice([None, 300 * k]), {"a": float(k), "b": 1.0})
            for k in range(n)]


def test_tables_stream_from_a_file_address(spark, odd, tmp_path):
    read_table(spark, odd, "feeds").repartition(3).write.parquet(f"{tmp_path}/feeds.parquet")
    query = stream_table(spark, f"file:{tmp_path}", "feeds").writeStream.format("memory").queryName("landed_feeds").trigger(
        availableNow=True).start()
    run_available(query)
    assert spark.table("landed_feeds").count() == read_table(spark, odd, "feeds").count() > 0
    with pytest.raises(FileNotFoundError):
        stream_table(spark, f"{tmp_path}/none", "feeds")
