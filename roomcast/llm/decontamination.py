"""Documents that hold benchmark items, found with a few edits allowed.

An item with at most ``e`` edits that is cut into ``e + 1`` pieces has at least one piece
untouched.  All pieces are looked for at once while a document is read; only where one
is hit is the edit distance of the whole item worked out, 64 and more letters at a time
in the bits of one integer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.quality_classifier import HAS_UNSPACED

#: One edit is allowed for so many letters of an item; pieces are about as long.
LETTERS_PER_EDIT = 20
#: Letters of benchmark items that are sent to the executors at a time.
BLOCK_LETTERS = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def pieces(item: str, letters_per_edit: int = LETTERS_PER_EDIT) -> list[tuple[int, str]]:
    """The item cut into one piece more than it may have edits: (start, piece)."""
    n = len(item) // letters_per_edit + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def joined(pair: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts without spaces have no such pairs."""
    return len(pair) == 2 and pair.isalnum() and not HAS_UNSPACED.search(pair)


class Item:
    """A benchmark item ready for distance searches."""

    def __init__(self, text: str, letters_per_edit: int = LETTERS_PER_EDIT):
        self.length = len(text)
        self.budget = len(text) // letters_per_edit
        self.places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(text):
            self.places[letter] |= 1 << i

    def distance_in(self, text: str) -> int:
        """The fewest edits that turn the item into some part of ``text`` (Myers' bit-parallel search)."""
        full, last = (1 << self.length) - 1, 1 << (self.length - 1)
        plus, minus, edits = full, 0, self.length
        best = edits
        for letter in text:
            equal = self.places.get(letter, 0)
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | ~(horizontal | plus) & full, plus & horizontal
            edits += bool(up & last) - bool(down & last)
            up, down = up << 1 & full, down << 1 & full
            plus, minus = down | ~(vertical | up) & full, up & vertical
            best = min(best, edits)
        return best


class Finder:
    """Finds the items of one block in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], letters_per_edit: int):
        # By place in the block, as an id may have several wordings.
        self.items = [(i, Item(text, letters_per_edit)) for i, text in items]
        starts = defaultdict(list)
        for place, (_, text) in enumerate(items):
            for start, piece in pieces(text, letters_per_edit):
                starts[piece].append((place, start))
        self.pieces = ahocorasick.Automaton()
        for piece, found in starts.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The fewest edits of every item that ``text`` holds within its budget."""
        text, found, tried = normalised(text), {}, set()
        for end, (length, hits) in self.pieces.iter(text):
            for place, start in hits:
                (i, item), begin = self.items[place], end + 1 - length - start
                if found.get(i) == 0 or (place, begin) in tried:
                    continue
                tried.add((place, begin))
                if not item.budget and (joined(text[max(0, begin - 1) : begin + 1]) or joined(text[end : end + 2])):
                    continue  # a short item inside a longer word
                edits = item.distance_in(text[max(0, begin - item.budget) : begin + item.length + item.budget])
                if edits <= item.budget:
                    found[i] = min(edits, found.get(i, edits))
        return found


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...], letters_per_edit: int) -> Finder:
    return Finder(items, letters_per_edit)


def item_blocks(benchmark: DataFrame, block_letters: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The distinct items in blocks of bounded size, read one after the other."""
    block, letters = [], 0
    known = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null"
    )
    for row in known.distinct().toLocalIterator():
        text = normalised(row["text"])
        if not text:
            continue
        if block and letters + len(text) > block_letters:
            yield tuple(block)
            block, letters = [], 0
        block.append((row["item_id"], text))
        letters += len(text)
    if block:
        yield tuple(block)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, letters_per_edit: int = LETTERS_PER_EDIT, block_letters: int = BLOCK_LETTERS
) -> DataFrame:
    """Every benchmark item that a document holds: ``doc_id``, ``item_id``, ``edits``.

    Case and white space don't count.  An item may have one edit (a letter put in, left
    out or replaced) for each ``letters_per_edit`` letters; a shorter one must occur as
    it is and not inside a longer word.  The items go to the executors in blocks of
    ``block_letters``, with one pass over the documents for each.

    * Null and empty texts hold nothing; items without a text or id are never found.
    * Items that repeat an id count as one that has several wordings; the nearest gives the edits.
    * Repeated documents each come back; rows without ``doc_id`` come back without it.
    * An empty table on either side gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, item_ids array<long>, edits array<int>"
    hit = F.explode(F.arrays_zip("item_ids", "edits")).alias("hit")
    passes = []
    for block in item_blocks(benchmark, block_letters):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = _finder(shared.value, letters_per_edit)
            for batch in batches:
                hits = [(d, x, h) for d, t, x in zip(*batch.columns) if (h := finder.find(t.as_py()))]
                yield pa.record_batch({
                    "doc_id": pa.array([d.as_py() for d, _, _ in hits], pa.int64()),
                    "text_hash": pa.array([x.as_py() for _, x, _ in hits], pa.int64()),
                    "item_ids": pa.array([list(h) for _, _, h in hits], pa.list_(pa.int64())),
                    "edits": pa.array([list(h.values()) for _, _, h in hits], pa.list_(pa.int32())),
                })

        found = texts.mapInArrow(search, schema).select("doc_id", "text_hash", hit)
        passes.append(found.select("doc_id", "text_hash", F.col("hit.item_ids").alias("item_id"), "hit.edits"))
    if not passes:
        return spark.createDataFrame([], "doc_id long, item_id long, edits int")
    if len(passes) == 1:
        return passes[0].drop("text_hash")
    # Wordings of one item may lie in several blocks.  Each pass finds it once in every repeated row.
    key = ["doc_id", "text_hash", "item_id"]
    counted = [p.groupBy(key).agg(F.min("edits").alias("edits"), F.count("*").cast("int").alias("rows")) for p in passes]
    nearest = reduce(DataFrame.unionByName, counted).groupBy(key).agg(F.min("edits").alias("edits"), F.max("rows").alias("rows"))
    return nearest.select("doc_id", "item_id", "edits", F.explode(F.array_repeat(F.lit(0), F.col("rows")))).drop("col")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without ``doc_id`` stay."""
    held = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(held, docs["doc_id"] == held["_held"], "left_anti")


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document below ``root`` holds, with its edits."""
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
