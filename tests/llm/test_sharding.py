import zlib
from collections import defaultdict

from quoteflow.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size int, virtual_slot int"


def _docs(spark, rows):
    """Rows of (doc_id, text), with other columns whose names the result uses."""
    return spark.createDataFrame([(*r, "x", -1, -1) for r in rows], SCHEMA)


def _bytes(slots):
    held = defaultdict(int)
    for r in slots:
        held[r.shard] += r["size"]
    return held


def test_shards_are_equal_in_bytes_and_rows_have_no_gaps(spark):
    rows = [(i, "é" * (i * 131 % 997)) for i in range(900)] + [(1000, None), (1001, ""), (1002, "w " * 9000), (None, "no id"), (5, "again"), (5, "again")]
    measured = sharding.measure(_docs(spark, rows), slots=300)
    slots = sharding.plan_map(measured, shards=7)
    found = sharding.number_in_shards(measured, slots).collect()
    assert sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    places, held = defaultdict(list), defaultdict(int)
    for r in found:
        places[r.shard].append(r.row)
        held[r.shard] += r["size"]
    assert set(places) == set(range(7)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(held.values()) - min(held.values()) < 0.02 * sum(held.values()) / 7
    assert held == _bytes(slots.collect())


def test_a_new_map_moves_only_what_it_must(spark, tmp_path):
    measured = sharding.measure(_docs(spark, [(i, "x" * (i % 90)) for i in range(5000)]), slots=512)
    maps = f"{tmp_path}/maps"
    sharding.save_map(sharding.plan_map(measured, shards=8), maps, version=1)
    first = {r.virtual_slot: r for r in sharding.read_map(spark, maps).collect()}
    sharding.save_map(sharding.plan_map(measured, 9, sharding.read_map(spark, maps)), maps, version=2)
    second = {r.virtual_slot: r for r in sharding.read_map(spark, maps).collect()}
    assert {r.virtual_slot: r for r in sharding.read_map(spark, maps, 1).collect()} == first
    moved = [s for s in first if first[s].shard != second[s].shard]
    total = sum(r["size"] for r in first.values())
    assert sum(first[s]["size"] for s in moved) < 1.3 * total / 9  # a ninth must go to the new shard
    held = _bytes(second.values())
    assert set(held) == set(range(9)) and max(held.values()) - min(held.values()) < 0.02 * total / 9
    fewer = _bytes(sharding.plan_map(measured, 4, sharding.read_map(spark, maps)).collect())
    assert set(fewer) == set(range(4)) and max(fewer.values()) - min(fewer.values()) < 0.02 * total / 4


def test_whole_documents_are_written_to_their_shards(spark, tmp_path):
    docs = _docs(spark, [(i, f"text {i}") for i in range(50)] + [(None, "no id"), (60, None)])
    measured = sharding.measure(docs)
    slots = sharding.plan_map(measured, shards=3)
    sharding.write_shards(docs, slots, f"{tmp_path}/shards")
    want = {(r.doc_id, r.shard) for r in sharding.number_in_shards(measured, slots).collect()}
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert {(r.doc_id, r._shard) for r in back.collect()} == want
    assert sorted(back.drop("_shard").collect(), key=str) == sorted(docs.collect(), key=str)


def test_no_documents(spark):
    measured = sharding.measure(_docs(spark, []))
    assert sharding.number_in_shards(measured, sharding.plan_map(measured, shards=3)).count() == 0
