"""Near-duplicate documents by SimHash fingerprints, linked at a few differing bits.

Two 64-bit fingerprints that differ in at most three bits agree, up to one bit, in one
of their two halves.  Each half is therefore indexed under its 32 variants with one bit
left open: fingerprints that share a variant are the only ones to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.context import cut_lineage
from roomcast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16
#: Buckets up to this many fingerprints report every close pair, larger ones a spanning forest.
SMALL_BUCKET = 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, each counted as often as it occurs.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else iter([b" ".join(tokens)])
    total = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (the 64 bits as a signed long) of every row of ``docs``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], dtype="<u8")
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "fp": pa.array(bits.view("<i8"))})

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return kept.mapInArrow(add, "doc_id long, text_hash long, fp long")


def _close_in_bucket(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what ``max_bits`` joins within one large bucket, one for each fingerprint at most."""
    left = fps
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier[-1]) <= max_bits
            centre, found = frontier.pop(), left[near]
            if len(found):
                yield found, np.full(len(found), centre)
                frontier.extend(found)
                left = left[~near]


def bucket_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys; ``keys`` are sorted."""
    starts = np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    left = [np.empty(0, dtype=fps.dtype)]
    right = [np.empty(0, dtype=fps.dtype)]
    for step in range(1, SMALL_BUCKET):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(i):
            break
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        left.append(fps[i])
        right.append(fps[i + step])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        for a, b in _close_in_bucket(fps[start : start + size], max_bits):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp`` that join all within ``max_bits`` bits.

    Every half is indexed with one bit open, which finds all links up to three bits.
    The rows of a variant meet in one task, sorted; what a task holds at a time is one
    Arrow batch and the variant that it breaks.
    """
    if max_bits > 3:
        raise ValueError("halves with one open bit find links of at most three bits")
    keys = [
        F.shiftrightunsigned("fp", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF & ~(1 << bit)))
        .bitwiseOR(F.lit((32 * half + bit) << 32).cast("long"))
        for half in (0, 1)
        for bit in range(32)
    ]

    def links_of(keys: list[np.ndarray], fps: list[np.ndarray]) -> pa.RecordBatch:
        a, b = bucket_links(np.concatenate(keys), np.concatenate(fps), max_bits)
        return pa.record_batch({"a": pa.array(a.view("<i8")), "b": pa.array(b.view("<i8"))})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, fps = batch["key"].to_numpy(), batch["fp"].to_numpy().view("<u8")
            if held and keys[-1] == held_keys[0][-1]:  # one variant goes on through the whole batch
                held_keys.append(keys)
                held.append(fps)
                continue
            cut = np.searchsorted(keys, keys[-1])
            yield links_of([*held_keys, keys[:cut]], [*held, fps[:cut]])
            held_keys, held = [keys[cut:]], [fps[cut:]]
        if held:
            yield links_of(held_keys, held)

    variants = distinct.select(F.explode(F.array(*keys)).alias("key"), "fp")
    return variants.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """:func:`fingerprints` with each row's group, named by one of its fingerprints and by its smallest ``doc_id``."""
    found = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    member = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(member.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates of every document: ``doc_id``, ``fp``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints
    of at most ``max_bits`` differing bits, the document itself included.  ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.

    * Texts that are null or hold no word have fingerprint zero and link like others.
    * Repeated rows come back repeated, in one group.
    * A row without ``doc_id`` has a fingerprint but lends no id to its group; a group
      of such rows alone has a null ``component_id``.
    * An empty table gives an empty table.
    """
    return grouped(docs, words, max_bits).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of the smallest ``doc_id``.

    Rows without ``doc_id`` all stay, as nothing tells them apart.  Different texts under one
    ``doc_id`` are different documents: each group keeps one of its own.  Of rows that
    repeat the kept id and text one stays.
    """
    groups = grouped(docs, words, max_bits).where("doc_id is not null").groupBy("component")
    keep = groups.agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select(
        F.col("kept.doc_id").alias("_id"), F.col("kept.text_hash").alias("_hash")
    )
    hashed = docs.where("doc_id is not null").withColumn("_text_hash", F.xxhash64("text"))
    chosen = hashed.join(keep, (F.col("doc_id") == F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash").unionByName(docs.where("doc_id is null"))


def run_simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
