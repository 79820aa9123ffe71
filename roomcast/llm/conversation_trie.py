"""The prefix trie of branched conversations, without writing their texts out.

A branched conversation starts with the first turns of another one and goes on with its
own.  Every sequence of turns has a fingerprint, a hash product in which the parts of a
sequence can be exchanged: that of a branch follows from the products of the borrowed
head and of its own turns.  Equal fingerprints are one node of the trie.  Sums over the
subtrees run up the trie in steps of doubling length, so deep tries take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from roomcast.context import cut_lineage

#: Fingerprints are polynomials in BASE over the turns' hashes, modulo a prime.
MODULUS = (1 << 127) - 1
BASE = 0x2B992DDFA23249D6A7C15F39CC0605CE
#: The fingerprint of no turns.
ROOT = (1).to_bytes(16, "big")
#: Conversation ids are written into one string for each block of 2 ** BLOCK_BITS ids.
BLOCK_BITS = 12

PREFIXES = "conv_id long, part int, place long, node binary, parent binary, turn_ref binary, chars long, spent long"


@lru_cache(maxsize=1 << 16)
def power(places: int) -> int:
    return pow(BASE, places, MODULUS)


def number_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, fingerprint and characters so far of every turn; rows arrive in order.

    Counting starts anew in each partition, also within a conversation.
    """
    part = TaskContext.get().partitionId()
    before = None
    for batch in batches:
        ids, refs, chars = (batch[c].to_pylist() for c in ("conv_id", "turn_ref", "chars"))
        places, nodes, parents, spents = [], [], [], []
        for conv_id, ref, size in zip(ids, refs, chars):
            if conv_id != before:
                before, place, value, node, spent = conv_id, 0, 1, ROOT, 0
            parents.append(node)
            value = (value * BASE + int.from_bytes(ref[:15], "big")) % MODULUS
            place, node, spent = place + 1, value.to_bytes(16, "big"), spent + size
            places.append(place)
            nodes.append(node)
            spents.append(spent)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), batch["turn_ref"], batch["chars"], pa.array(spents, pa.int64())],
            ["conv_id", "part", "place", "node", "parent", "turn_ref", "chars", "spent"],
        )


@F.pandas_udf(BinaryType())
def regrown(node: pd.Series, old: pd.Series, new: pd.Series, places: pd.Series) -> pd.Series:
    """The fingerprints once the sequence up to ``places`` turns before their end is ``new`` instead of ``old``."""
    return pd.Series([
        n if a == b else ((int.from_bytes(n, "big") + (int.from_bytes(b, "big") - int.from_bytes(a, "big")) * power(k)) % MODULUS)
        .to_bytes(16, "big")
        for n, a, b, k in zip(node, old, new, places)
    ], dtype=object)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Place and fingerprint of every turn within its own conversation.

    Conversations are dealt out by ranges of their turns, so one that holds a large
    share of all turns lies in several partitions, whose products are then put together.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn_ref"),
        F.length(text).cast("long").alias("chars"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "turn_ref"]
    placed = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(number_turns, PREFIXES))
    pieces = placed.groupBy("conv_id", "part").agg(F.max("place").alias("places"), F.max("spent").alias("spent"), F.max_by("node", "place").alias("node"))
    # Only a conversation that a border between partitions cuts has several pieces: at most two rows for each partition.
    cut = pieces.withColumn("pieces", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))).where("pieces > 1")
    carried, last = [], None
    for piece in sorted(cut.drop("pieces").collect()):
        if last and last[0] == piece.conv_id:
            carried.append((piece.conv_id, piece.part, *last[1:]))
        else:
            last = (piece.conv_id, 0, 0, ROOT)
        node = int.from_bytes(piece.node, "big") + (int.from_bytes(last[3], "big") - 1) * power(piece.places)
        last = (piece.conv_id, last[1] + piece.places, last[2] + piece.spent, (node % MODULUS).to_bytes(16, "big"))
    if not carried:
        return placed.drop("part")
    earlier = turns.sparkSession.createDataFrame(carried, "conv_id long, part int, places long, more long, start binary")
    start, root = F.coalesce("start", F.lit(ROOT)), F.lit(ROOT)
    return cut_lineage(placed.join(F.broadcast(earlier), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("places", F.lit(0))).alias("place"),
        regrown("node", root, start, "place").alias("node"), regrown("parent", root, start, F.col("place") - 1).alias("parent"),
        "turn_ref", "chars", (F.col("spent") + F.coalesce("more", F.lit(0))).alias("spent"),
    ))


def grafts(prefixes: DataFrame, branches: DataFrame) -> DataFrame:
    """For every conversation: how many own turns go, and what stands in their place."""
    sizes = prefixes.groupBy("conv_id").agg(F.max("place").alias("size"))
    branches = branches.where("conv_id <> base_id").groupBy("conv_id").agg(F.min(F.struct("base_id", "head")).alias("b"))
    plan = sizes.join(branches.select("conv_id", "b.*"), "conv_id", "left").join(
        sizes.select(F.col("conv_id").alias("base_id"), F.col("size").alias("base_size")), "base_id", "left"
    ).select(
        "conv_id", "base_id", "size", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long").alias("skip"),
        F.greatest(F.least(F.col("head"), F.coalesce("base_size", F.lit(0))), F.lit(0)).cast("long").alias("taken"),
    )

    def upto(owner: str, place: str, name: str) -> DataFrame:
        return prefixes.select(
            F.col("conv_id").alias(owner), F.col("place").alias(place), F.col("node").alias(f"{name}_node"), F.col("spent").alias(f"{name}_spent")
        )

    plan = plan.join(upto("base_id", "taken", "head"), ["base_id", "taken"], "left").join(
        upto("conv_id", "skip", "own"), ["conv_id", "skip"], "left"
    )
    return cut_lineage(plan.na.fill(0, ["taken", "head_spent", "own_spent"]).withColumns(
        {c: F.coalesce(c, F.lit(ROOT)) for c in ("head_node", "own_node")}
    ))


def subtree_sums(tree: DataFrame, sums: dict[str, Column], lowest: str) -> DataFrame:
    """``tree`` with ``sums`` and the least ``lowest`` taken over each node's subtree.

    After each round a node has gathered twice as many levels, and points twice as far up.
    """
    state = cut_lineage(tree.select("*", F.col("parent").alias("up"), *[c.alias(n) for n, c in sums.items()]))
    deepest, reach = state.agg(F.max("depth")).first()[0] or 0, 1
    while reach <= deepest:
        gains = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            *[F.sum(n).alias(f"more_{n}") for n in sums], F.min(lowest).alias("lower")
        )
        # A node without a pointer looks itself up, which spreads such nodes evenly.
        above = state.select(F.col("node").alias("seen"), F.col("up").alias("further"))
        state = cut_lineage(
            state.withColumn("seen", F.coalesce("up", "node")).join(above, "seen", "left").join(gains, "node", "left").withColumns(
                {n: F.col(n) + F.coalesce(f"more_{n}", F.lit(0)) for n in sums}
                | {lowest: F.least(lowest, "lower"), "up": F.when(F.col("up").isNotNull(), F.col("further"))}
            ).select(*state.columns)
        )
        reach *= 2
    return state.drop("up")


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, joined by commas; the blocks of a node arrive one after the other."""
    node, total = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [total.hexdigest()]})

    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key != node:
                if total:
                    done.append(row())
                node, total = key, hashlib.sha256(ids.encode())
            else:
                total.update(b"," + ids.encode())
        yield from done
    if total:
        yield row()


def conversation_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, as the nodes of a trie.

    ``turns(conv_id, turn, role, text)`` are ordered by ``turn``.  ``branches(conv_id,
    base_id, head)`` says that a conversation starts with the first ``head`` turns of
    ``base_id`` (as they stand in ``turns``) and goes on with its own after its first
    ``head``.  The result has one row for each node:

    * ``conv_id``: the smallest conversation that starts this way; ``depth``: turns so far;
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start this way, nodes
      below, and childless nodes in the subtree;
    * ``saved_tokens``: characters that the subtree stores once instead of once for each
      conversation;
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending and
      joined by commas.

    A null role or text counts as empty.  Null turns come first; equal ones are ordered by
    role and then by a hash of their text, and repeated rows are turns of their own.  Rows
    without ``conv_id`` are left out.  A shorter base gives all it has, an absent one
    nothing.  Of several branches of one conversation that with the smallest base counts;
    branches from itself or of unknown conversations change nothing.  An empty table has no
    nodes.  Should two different beginnings ever share a fingerprint, the job fails.
    """
    prefixes = turn_prefixes(turns)
    plan = grafts(prefixes, branches)
    after = F.col("place") - F.col("skip")
    # The turns that a conversation keeps, moved to the end of its borrowed head.
    kept = cut_lineage(prefixes.join(plan, "conv_id").where("place > skip").select(
        regrown("node", "own_node", "head_node", after).alias("node"), regrown("parent", "own_node", "head_node", after - 1).alias("parent"),
        (after + F.col("taken")).alias("depth"), "turn_ref", "chars",
        (F.col("spent") - F.col("own_spent") + F.col("head_spent")).alias("spent"), F.when(F.col("place") == F.col("size"), F.col("conv_id")).alias("ended"),
    ))
    heads = prefixes.join(plan.groupBy(F.col("base_id").alias("conv_id")).agg(F.max("taken").alias("upto")), "conv_id").where("place <= upto").select(
        "node", "parent", F.col("place").alias("depth"), "turn_ref", "chars", "spent"
    )
    bare = plan.where("size <= skip").select(F.col("head_node").alias("node"), F.col("conv_id").alias("ended"))
    root = turns.sparkSession.range(1).select(F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("spent"))

    rows = kept
    for more in (heads, bare, root):
        rows = rows.unionByName(more, allowMissingColumns=True)
    same = (F.min("parent").eqNullSafe(F.max("parent"))) & (F.min("turn_ref").eqNullSafe(F.max("turn_ref")))
    nodes = cut_lineage(rows.groupBy("node").agg(
        F.min("parent").alias("parent"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.max("spent").alias("spent"),
        F.count("ended").alias("ends"), F.min("ended").alias("conv_id"),
        F.when(~same, F.raise_error(F.lit("two beginnings share a fingerprint; choose another BASE"))).cast("string").alias("clash"),
    ).where("clash is null").drop("clash"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = subtree_sums(
        nodes.join(children, "node", "left").na.fill(0, ["n_children"]),
        {"n_convs": F.col("ends"), "told": F.col("ends") * F.col("spent"), "stored": F.col("chars"), "n_leaves": (F.col("n_children") == 0).cast("long")},
        "conv_id",
    )
    block = F.shiftright("ended", BLOCK_BITS).alias("block")
    ids = kept.where("ended is not null").select("node", "ended").unionByName(bare).groupBy("node", block).agg(
        F.array_join(F.sort_array(F.collect_list("ended")).cast("array<string>"), ",").alias("ids")
    )
    ends = ids.repartition("node").sortWithinPartitions("node", "block").mapInArrow(digest_ids, "node binary, ends_sha256 string")
    above = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return tree.where("n_convs > 0").join(above, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        # Each conversation's characters from this node on, less those that the subtree stores.
        (F.col("told") - F.col("n_convs") * (F.col("spent") - F.col("chars")) - F.col("stored")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
