"""Stretches of a text in which a few words repeat over and over.

The runs of a text are found through longest common extensions: from a candidate period
at some place, how far does the text agree with itself to the right and to the left?
Two suffix trees, of the words and of their reversal, answer that in constant time.
Every run holds a root that is the longest Lyndon word from its place on, under one of
two orders of the words, so there are at most two candidates for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its words at least so often and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
#: Words of text that are worked on at a time.
BATCH_BYTES = 4 << 20

FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class SuffixTree:
    """Ukkonen's suffix tree of ``words`` (whole numbers from 1 on), toured for longest common extensions."""

    def __init__(self, words: list[int]):
        self.size = len(words)
        self.width = max(words) + 1
        self._build([*words, 0])
        leaves, lows = self._tour(np.fromiter(self.edges, np.int64, len(self.edges)))
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[leaves] = np.arange(self.size + 1)
        # The lowest depth between leaves that lie a power of two apart.
        self.lowest = [np.array(lows, np.int32)]
        while 2 << (len(self.lowest) - 1) <= self.size + 1:
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _build(self, text: list[int]) -> None:
        start, stop, link, self.depth, self.suffix = [0], [0], [0], [0], [-1]
        self.edges = edges = {}
        width, end = self.width, len(text)
        node = at = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            fork = 0
            while waiting:
                if not length:
                    at = i
                key = node * width + text[at]
                below = edges.get(key)
                if below is not None:
                    span = min(stop[below], i) - start[below]
                    if length and length >= span:
                        node, at, length = below, at + span, length - span
                        continue
                    if text[start[below] + length] == word:
                        if fork:
                            link[fork] = node
                        length += 1
                        break
                leaf = top = len(start)
                start.append(i), stop.append(end), link.append(0), self.depth.append(0), self.suffix.append(i - waiting + 1)
                if below is None:
                    edges[key] = leaf
                    top = node
                else:
                    top = leaf + 1
                    start.append(start[below]), stop.append(start[below] + length), link.append(0)
                    self.depth.append(waiting - 1), self.suffix.append(-1)
                    edges[key] = top
                    edges[top * width + word] = leaf
                    start[below] += length
                    edges[top * width + text[start[below]]] = below
                if fork:
                    link[fork] = top
                fork = top if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = i - waiting + 1

    def _tour(self, keys: np.ndarray) -> tuple[list[int], list[int]]:
        """Leaves in the order of ``keys``, each with the depth of the highest node passed since the one before."""
        order = np.argsort(keys)
        parents = keys[order] // self.width
        kids = np.fromiter(self.edges.values(), np.int64, len(keys))[order]
        first = np.r_[True, parents[1:] != parents[:-1]]
        turn = np.full(len(self.depth), -1)
        turn[kids[~first]] = np.array(self.depth)[parents[~first]]
        begin = np.searchsorted(parents, np.arange(len(self.depth) + 1)).tolist()
        kids, turn, suffix = kids[::-1].tolist(), turn.tolist(), self.suffix
        total, waiting, low, leaves, lows = len(kids), [0], 0, [], []
        while waiting:
            node = waiting.pop()
            if turn[node] >= 0:
                low = turn[node]
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                lows.append(low)
            else:
                waiting += kids[total - begin[node + 1] : total - begin[node]]
        return leaves, lows

    def backward_rank(self) -> np.ndarray:
        """Ranks of the suffixes when greater words come first; a text's end still comes before any word."""
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        words = keys % self.width
        leaves, _ = self._tour(keys - words + np.where(words > 0, self.width - words, 0))
        rank = np.empty(self.size + 1, np.int64)
        rank[leaves] = np.arange(self.size + 1)
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``a`` and from ``b`` (never the same) have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            table = self.lowest[k]
            out[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(k))])
        return out


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each place, the next one of smaller rank: where its longest Lyndon word ends."""
    ranks, out, waiting = rank.tolist(), [0] * len(rank), []
    for i in range(len(ranks) - 1, -1, -1):
        while waiting and ranks[waiting[-1]] > ranks[i]:
            waiting.pop()
        out[i] = waiting[-1] if waiting else i
        waiting.append(i)
    return np.array(out)


def runs_within(words: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """All runs of ``words`` as rows of start, length and smallest period."""
    size = len(words)
    codes = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(codes.tolist())
    ends = np.r_[next_smaller(tree.rank)[:-1], next_smaller(tree.backward_rank())[:-1]]
    at = np.tile(np.arange(size), 2)
    period = ends - at
    at, period = at[period * repeats <= size], period[period * repeats <= size]
    right = tree.common(at, at + period)
    del tree
    left = np.zeros(len(at), np.int64)
    inner = at > 0
    left[inner] = SuffixTree(codes[::-1].tolist()).common(size - at[inner], size - at[inner] - period[inner])
    length = left + period + right
    found = np.stack([at - left, length, period], 1)
    return np.unique(found[length >= np.maximum(least, repeats * period)], axis=0)


def repetitive_parts(words: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """Parts of the text that hold every run whole; most texts have none.

    In a run of a part, any few neighbouring words stand again one period away, and
    that is a fraction of the part's length at most.
    """
    gram = -(-least * (repeats - 1) // repeats)
    if len(words) < least:
        return
    hashes = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(hashes)].astype(np.uint64) + np.uint64(1)
    parts = [(0, len(words))]
    while parts:
        begin, end = parts.pop()
        size = end - begin
        if size < least:
            continue
        here = hashes[begin : end - gram + 1]
        order = np.argsort(here, kind="stable")
        again = np.flatnonzero((here[order[1:]] == here[order[:-1]]) & (np.diff(order) * repeats <= size))
        if not len(again):
            continue
        marks = np.zeros(size + 1, np.int64)
        starts = np.unique(np.r_[order[again], order[again + 1]])
        marks[starts] += 1
        marks[starts + gram] -= 1
        covered = np.r_[False, np.cumsum(marks)[:-1] > 0, False]
        edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
        if len(edges) == 1 and edges[0, 1] - edges[0, 0] == size:
            yield begin, end
        else:
            parts += [(begin + int(a), begin + int(b)) for a, b in edges]


def text_runs(words: list[bytes], repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of a whole text by start, then period."""
    codes: dict[bytes, int] = {}
    numbered = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for begin, end in repetitive_parts(numbered, repeats, least):
        found.append(runs_within(numbered[begin:end], repeats, least) + [begin, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut down to its first period, words joined by one space."""
    if len(runs):
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """The periodic runs of every text: ``doc_id``, ``runs`` (start, length, period), ``collapsed``.

    A word is what stands between spaces, tabs and line ends.  A run is a stretch of words
    that repeats its first ``period`` words, the fewest possible, at least ``repeats``
    times, has ``least`` words or more, and would stop repeating with one more word on
    either side.  Runs are ordered by start, then period; words are numbered from 0.  ``collapsed``
    is the text with every run cut down to its first period.

    Each row gives one row, repeated ones too.  A null or empty text has no words, no runs
    and an empty ``collapsed``.  Whole texts are read, however long; columns besides
    ``doc_id`` and ``text`` are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
            for begin in range(0, batch.num_rows, step):
                part = batch.slice(begin, step)
                runs, texts = [], []
                for text in part["text"]:
                    words = (text.as_py() or b"").split()
                    found = text_runs(words, repeats, least)
                    runs.append(found)
                    texts.append(collapse(words, found))
                rows = np.concatenate(runs)
                spans = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
                offsets = pa.array(np.r_[0, np.cumsum([len(r) for r in runs])].astype("i4"))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, spans), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(find, FOUND).withColumn("collapsed", F.col("collapsed").cast("string"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row for each text of :func:`periodic_runs`: how many runs, the one that repeats most, and hashes.

    Of runs that repeat equally often the first counts.  ``runs_sha256`` covers
    ``start,length,period`` of every run, a line each.
    """
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
