"""Virtual slots: balance, gapless places and maps that change little."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from roomcast.context import fresh_path
from roomcast.llm import sharding
from roomcast.llm.sharding import (
    SlotMap, assign_shards, plan_map, read_map, rebalance, slot_of, slot_totals, write_map,
)


def load(slot_map, sizes, shards):
    out = [0] * shards
    for slot, shard in enumerate(slot_map.shards):
        out[shard] += sizes[slot]
    return out


def test_planned_shards_are_near_equal():
    sizes = [(i * 37) % 101 + 1 for i in range(4096)]
    loads = load(plan_map(sizes, 16), sizes, 16)
    assert max(loads) - min(loads) <= 101


def test_rebalance_fills_a_new_shard_and_moves_little():
    sizes = [10] * 400
    before = plan_map(sizes, 4)
    after = rebalance(before, sizes, 5)
    moved = [(a, b) for a, b in zip(before.shards, after.shards) if a != b]
    assert after.version == before.version + 1
    assert len(moved) == 80 and {b for _, b in moved} == {4}
    assert load(after, sizes, 5) == [800] * 5


def test_rebalance_leaves_even_shards_alone():
    even = SlotMap(3, (0, 1, 0, 1))
    assert rebalance(even, [5, 5, 5, 5], 2).shards == even.shards


def test_places_have_no_gaps(spark):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(7, "again"), (7, "again"), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    got = assign_shards(docs, shards=4).collect()
    assert len(got) == len(rows)
    places, load_of = defaultdict(list), defaultdict(int)
    for r in got:
        assert r["size"] == len(r["text"] or "") + 1
        places[r["shard"]].append(r["slot"])
        load_of[r["shard"]] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load_of.values()) - min(load_of.values()) < 60


def test_full_slots_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_ROWS", 10)
    docs = spark.range(3000).select(F.when(F.col("id") > 1000, F.col("id")).alias("doc_id"), F.col("id").cast("string").alias("text"), F.lit(1).alias("part"))
    places = defaultdict(list)
    for r in assign_shards(docs, shards=4, slots=8).collect():
        assert r["part"] == 1  # a column of the documents
        places[r["shard"]].append(r["slot"])
    assert sum(map(len, places.values())) == 3000
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_written_map_keeps_documents_in_place(spark):
    path = fresh_path(spark, "test-map")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sized = docs.select(slot_of(F.col("doc_id")).alias("vslot"), F.lit(5).alias("size"), F.lit(1).alias("rows"))
    write_map(spark, plan_map(slot_totals(sized)[0], 4), path)
    first = read_map(spark, path)
    grown = assign_shards(docs, shards=5, map_path=path)
    slots = {r["doc_id"]: r["v"] for r in docs.select("doc_id", slot_of(F.col("doc_id")).alias("v")).collect()}
    assert read_map(spark, path).version == 2 and read_map(spark, path, 1) == first
    moved = [r for r in grown.collect() if first.shards[slots[r["doc_id"]]] != r["shard"]]
    assert {r["shard"] for r in moved} == {4} and abs(len(moved) - 600) < 20


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
