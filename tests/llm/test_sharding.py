import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import jobs, sharding

SHAPE = {"a": {"a1": {0: 1.0, 1: 3.0}, "a2": {2: 2.0}}, "b": {"b1": {3: 2.0}, "b2": {4: 0.0}}}


def shards(spark, tree, n=20_000):
    return {r.doc_id: (r.region, r.rack, r.shard) for r in sharding.place(spark.range(n).withColumnRenamed("id", "doc_id"), tree).collect()}


def test_shares_follow_weights(spark):
    got = shards(spark, SHAPE)
    count = Counter(s for _, _, s in got.values())
    assert set(count) == {0, 1, 2, 3}
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 2)):
        assert count[shard] == pytest.approx(20_000 * weight / 8, rel=0.06)
    assert all(s in SHAPE[g][r] for g, r, s in got.values())


def test_rows_move_only_into_subtrees_that_gain_weight(spark):
    before = shards(spark, SHAPE)
    heavier = {**SHAPE, "a": {**SHAPE["a"], "a2": {2: 4.0}}}
    moved = [(before[k], now) for k, now in shards(spark, heavier).items() if before[k] != now]
    # Rows enter region a, or rack a2 within it; between the shards of rack a1 nothing moves.
    assert moved and all((new[0], old[0]) == ("a", "b") or new[1] == "a2" for old, new in moved)
    grown = shards(spark, sharding.with_own_region(SHAPE, 9))
    moved = [now for k, now in grown.items() if before[k] != now]
    assert {s for _, _, s in moved} == {9} and len(moved) == pytest.approx(20_000 / 9, rel=0.06)


def test_documents_in_shards(spark, tmp_path):
    texts = [None, "", "é☃", "x" * 300_000, "same", "same"]
    rows = [(i, texts[i % 6], 5, "r") for i in range(3000)] + [(None, "n", 1, None)] * 500 + [(7, "again", 1, "r")] * 700
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, region string").repartition(6)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.sharded_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    slots, place = defaultdict(list), {}
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and r.grown_shard in (r.shard, 8) and place.setdefault(r.doc_id, r.shard) == r.shard
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert any(r.grown_shard == 8 for r in got)


def test_sharded_files_hold_every_row(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("shard"))
    sharding.write_shards(docs, sharding.even_tree(5), f"{tmp_path}/out", rows_per_file=30)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert {(r.doc_id, r.shard) for r in back.collect()} == {(k, s) for k, (_, _, s) in shards(spark, sharding.even_tree(5), 500).items()}
    assert sharding.number_slots(sharding.place(docs.limit(0), SHAPE)).count() == 0
