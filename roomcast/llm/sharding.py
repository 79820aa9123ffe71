"""Placement of documents in shards through a fixed number of virtual slots.

A document's slot follows from its id alone and never changes.  Which shard serves a
slot is written in a small versioned map, planned from the bytes that each slot holds
and edited, slot by slot, when shards are added or grow uneven.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.context import cut_lineage, fresh_path

#: Virtual slots; fixed for the life of a corpus, since a document's slot depends on it.
SLOTS = 4096
SHARDS = 16
#: Documents that are numbered together, about; fuller slots are numbered in parts.
PART_ROWS = 4096


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: ``shards[i]`` serves slot ``i``."""

    version: int
    shards: tuple[int, ...]


def slot_of(doc_id: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a document."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def plan_map(slot_bytes: list[int], shards: int) -> SlotMap:
    """A first map: the slots, heaviest first, each to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    served = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(loads)
        served[slot] = shard
        heapq.heappush(loads, (load + slot_bytes[slot], shard))
    return SlotMap(1, tuple(served))


def rebalance(current: SlotMap, slot_bytes: list[int], shards: int) -> SlotMap:
    """The next version: slots move from the fullest shard to the emptiest while that evens them out.

    Only moved slots change their shard.  ``shards`` may exceed the number in use, to
    add empty ones.
    """
    loads, held, served = [0] * shards, [set() for _ in range(shards)], list(current.shards)
    for slot, shard in enumerate(served):
        loads[shard] += slot_bytes[slot]
        held[shard].add(slot)
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        fitting = [s for s in held[full] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return SlotMap(current.version + 1, tuple(served))
        slot = min(fitting, key=lambda s: (abs(gap - 2 * slot_bytes[s]), s))
        held[full].remove(slot)
        held[empty].add(slot)
        served[slot] = empty
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]


def write_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add a version to the map table at ``path``; earlier versions stay."""
    rows = [(slot_map.version, slot, shard) for slot, shard in enumerate(slot_map.shards)]
    spark.createDataFrame(rows, "version int, slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A version of the map table at ``path``, the latest unless one is named."""
    table = spark.read.parquet(path)
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, tuple(r["shard"] for r in rows))


def slot_totals(sized: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every slot; ``sized`` has ``vslot``, ``size`` and ``rows``."""
    size, rows = [0] * slots, [0] * slots
    for r in sized.groupBy("vslot").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        size[r["vslot"]], rows[r["vslot"]] = r["size"], r["rows"]
    return size, rows


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, the place of the row in its shard from 0 without gaps.

    The shards hold near equal bytes.  The map is written to ``map_path``, or a fresh
    path in the session's shared folder; where ``map_path`` has versions already, the
    latest is rebalanced and keeps most documents where they are.

    * Null and empty texts count one byte.  Rows without ``doc_id`` share a slot, as
      do rows that repeat one.
    * Columns of ``docs`` named like the three new ones are replaced.
    * An empty table gives an empty table and a map of empty slots.

    Slots are fixed in number and grow with the corpus, so each is numbered in parts of
    about ``PART_ROWS`` documents that follow one another.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot", "vslot", "_part")
    parts = -(-docs.count() // (slots * PART_ROWS)) or 1
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id", "text"), F.lit(parts))
    sized = docs.withColumns({"vslot": slot_of(F.col("doc_id"), slots), "_part": part, "size": text_size(F.col("text"))})
    held = cut_lineage(sized.groupBy("vslot", "_part").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")))
    size, rows = slot_totals(held, slots)
    if map_path is None:
        map_path, slot_map = fresh_path(spark, "slot-map"), plan_map(size, shards)
    else:
        slot_map = rebalance(read_map(spark, map_path), size, shards)
    write_map(spark, slot_map, map_path)

    start, places = [0] * shards, []
    for slot, shard in enumerate(slot_map.shards):
        places.append((slot, shard, start[shard]))
        start[shard] += rows[slot]
    # One row for each slot, however large the corpus.
    places = F.broadcast(spark.createDataFrame(places, "vslot int, shard int, first long"))
    earlier = Window.partitionBy("vslot").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(places, "vslot").select(
        "vslot", "_part", "shard", (F.col("first") + F.col("before")).alias("first"))
    within = Window.partitionBy("vslot", "_part").orderBy("doc_id", "size")
    return (
        sized.withColumn("slot", F.row_number().over(within).cast("long"))
        .join(starts, ["vslot", "_part"])
        .withColumn("slot", F.col("slot") - 1 + F.col("first"))
        .drop("vslot", "_part", "first")
    )


def run_shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document below ``root``, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    slim = docs.select("doc_id", "text", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(slim).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
