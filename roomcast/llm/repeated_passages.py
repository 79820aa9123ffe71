"""Removal of passages that occur earlier in the corpus, byte by byte.

All strings of a fixed length in a text are compared with all others without sorting
each one.  A string is filed under the smallest hash among its short pieces, so equal
strings are filed alike wherever they stand.  Neighbouring strings under one piece form
a run: where a whole run has an earlier twin, one comparison settles all its strings,
and only runs at the edges of a repeated passage are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

LENGTH = 100
#: Bytes of the pieces that strings are filed under; a power of two.
PIECE = 32
#: Strings of a text that are hashed at a time; bounds the memory of very long texts.
CHUNK = 1 << 20


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from each position on."""
    h = data.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < PIECE:
        h = h[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + (h[width:] ^ (h[width:] >> np.uint64(29)))
        width *= 2
    h ^= h >> np.uint64(32)
    return h * np.uint64(0x165667B19E3779F9)


def runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring strings that share their piece: start of the first, how many, hash of the piece."""
    pieces = length - PIECE + 1
    for begin in range(0, len(data) - length + 1, CHUNK):
        h = piece_hashes(np.frombuffer(data[begin : begin + CHUNK + length - 1], np.uint8))
        low = (h & ~np.uint64((1 << 21) - 1)) | np.arange(len(h), dtype=np.uint64)  # the leftmost of equal ones
        width = 1
        while 2 * width <= pieces:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < pieces:
            low = np.minimum(low[: width - pieces], low[pieces - width :])
        at = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sizes = np.diff(np.r_[starts, len(at)])
        yield starts + begin, sizes, h[at[starts]].view(np.int64)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def in_bulk(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def all_runs(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start``, ``size``, ``piece`` and ``body`` (hash of all bytes of the run) for every run."""
    schema = "doc_id long, start long, size int, piece long, body long"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = utf8(text.as_py())
                for start, size, piece in runs(data, length):
                    ends = (start + size + length - 1).tolist()
                    body = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), ends)]
                    yield pa.record_batch({
                        "doc_id": pa.array(np.full(len(start), doc_id, np.int64)), "start": pa.array(start, pa.int64()),
                        "size": pa.array(size.astype(np.int32)), "piece": pa.array(piece),
                        "body": pa.array(np.array(body, np.uint64).view(np.int64)),
                    })

    return docs.mapInArrow(lambda batches: in_bulk(find(batches)), schema)


def frequent_pieces(docs: DataFrame, length: int, tasks: int) -> DataFrame:
    """Pieces that would fill about half a task or more, judged by 100 documents for each task.

    They decide only how the work is dealt out, never its result.  The sample bounds their number.
    """
    some = all_runs(docs.sample(min(1.0, 100 * tasks / max(docs.count(), 1)), seed=1), length)
    return some.groupBy("piece").count().where("count >= 50").select("piece", F.lit(True).alias("frequent"))


def marked_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs with an earlier twin (``twin``), and the first of each kind where kinds share a piece.

    Runs of a frequent piece are dealt over many tasks; each task keeps its first of a
    kind, and these are then compared string by string.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = cut_lineage(frequent_pieces(docs, length, tasks))
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(tasks))).otherwise(-1)
    found = all_runs(docs, length).join(F.broadcast(frequent), "piece", "left").withColumn("salt", salt)
    piece = Window.partitionBy("piece", "salt")
    kind = Window.partitionBy("piece", "salt", "body").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    return found.repartition("piece", "salt").select(
        "doc_id", "start", "size", "piece", "salt",
        (place > F.first(place).over(kind)).alias("twin"), F.row_number().over(kind).alias("nth"),
        (F.min("body").over(piece) < F.max("body").over(piece)).alias("shared"),
    ).where("twin or (nth = 1 and (shared or salt >= 0))").drop("nth", "shared")


def bytes_of(docs: DataFrame, some: DataFrame, length: int) -> DataFrame:
    """The runs ``some`` with their ``bytes``."""
    wanted = some.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "piece", "salt")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
                data, found = utf8(text.as_py()), found.values
                ends = zip(found.field("start").to_pylist(), found.field("size").to_pylist())
                yield pa.record_batch({
                    "doc_id": pa.array([doc_id] * len(found), pa.int64()),
                    **{c: found.field(c) for c in ("start", "size", "piece", "salt")},
                    "bytes": pa.array([data[s : s + n + length - 1] for s, n in ends], pa.binary()),
                })

    schema = "doc_id long, start long, size int, piece long, salt long, bytes binary"
    return docs.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(lambda batches: in_bulk(cut(batches)), schema)


def strings_of(edges: DataFrame, length: int) -> DataFrame:
    """``piece``, ``salt``, ``place`` and ``string`` (a hash) for every string of runs with their bytes."""
    each = edges.select("piece", "salt", "doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("k"))
    return each.select(
        "piece", "salt", F.struct("doc_id", (F.col("start") + F.col("k")).alias("start")).alias("place"),
        F.xxhash64(F.substring("bytes", F.col("k") + 1, F.lit(length))).alias("string"),
    )


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start``, ``end`` of stretches whose every string of ``length`` bytes starts earlier too."""
    found = cut_lineage(marked_runs(docs, length))
    whole = found.where("twin").select("doc_id", "start", (F.col("start") + F.col("size") + length - 1).alias("end"))
    edges = bytes_of(docs, found.where("not twin"), length)
    # Runs are shuffled with their bytes and taken apart behind the shuffle.
    same = Window.partitionBy("piece", "salt", "string").orderBy("place")
    later = F.col("place") > F.first("place").over(same)
    rare, often = (strings_of(edges.where(c).repartition("piece", "salt"), length) for c in ("salt < 0", "salt >= 0"))
    # Of a frequent piece, the first of each task are compared with one another as well.
    often = often.withColumn("later", later).withColumn("salt", F.when(F.col("later"), F.col("salt")).otherwise(-1))
    single = rare.withColumn("later", later).where("later").unionByName(
        often.withColumn("later", F.col("later") | later).where("later")
    ).select("place.*")
    return whole.unionByName(single.withColumn("end", F.col("start") + length))


def merged(start: np.ndarray, end: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of spans, with overlapping and touching ones joined."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return start[opens].tolist(), reach[np.r_[opens[1:], len(start)] - 1].tolist()


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of strings that start earlier in the corpus as well.

    Earlier means in a document of smaller ``doc_id``, or before in the same one.  Texts
    are compared as UTF-8 and judged as they came, not as what is left of them.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_bytes``, ``kept`` (binary) and ``spans`` (removed stretches, ``start``
    and ``end`` in bytes).

    * Null texts are empty; texts shorter than ``length`` bytes stay whole.
    * A row that repeats another whole is the same document and loses the same bytes.
    * Rows without ``doc_id`` stay whole and count for no other.
    * An empty table gives an empty table.
    """
    if length < 2 * PIECE:
        raise ValueError(f"strings of at least {2 * PIECE} bytes can be compared")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where("doc_id is not null")
    spans = repeated_strings(known, length).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone = [], [], []
            for text, found in zip(batch["text"], batch["spans"]):
                data, starts, ends = utf8(text.as_py()), [], []
                if found.is_valid:
                    starts, ends = merged(*(found.values.field(c).to_numpy() for c in ("start", "end")))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])))
                sizes.append(len(data))
                gone.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(sizes, pa.int64()),
                "kept": pa.array(kept, pa.binary()), "spans": pa.array(gone, pa.list_(span)),
            })

    return docs.join(spans, docs["doc_id"] == spans["_id"], "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and stretches removed from every document below ``root``, and the digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
