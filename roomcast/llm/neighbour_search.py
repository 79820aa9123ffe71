"""Nearest neighbours through learned partitions.

A neighbour graph of sampled vectors is cut into parts of equal size with as few cut
links as possible.  A small classifier learns from a vector alone in which parts its
neighbours lie.  It files every vector under one part, and sends a query to the few most
probable ones, where all vectors are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

TOP_K = 20
#: Vectors that partitions and classifier are fitted to, and how many of these only measure the recall.
SAMPLE = 16384
HELD_OUT = 1024
#: Share of the held-out vectors' neighbours that the visited partitions must hold.
RECALL = 0.95
#: Links of a vector in the neighbour graph.
LINKS = 10
#: Partitions are added for tables of over LEAST_PARTS * PART_ROWS vectors; SAMPLE bounds their number.
PART_ROWS = 32768
LEAST_PARTS, MOST_PARTS = 16, 256
HIDDEN = 128


@dataclass
class Router:
    """A network with one hidden layer that tells in which partitions a vector's neighbours lie."""

    layers: list[np.ndarray]
    visits: int = 1

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        first, bias, second, base = self.layers
        scores = np.maximum(vectors @ first + bias, 0) @ second + base
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions from the most probable on."""
        return np.argsort(-self.probabilities(vectors), axis=1, kind="stable")


def balanced_parts(links: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 60) -> np.ndarray:
    """Cut a graph (row i lists the neighbours of i) into ``parts``, a power of two, of equal size.

    Every part is halved at the median of its slowest-mixing vector, which keeps linked
    nodes close together.
    """
    size = len(links)
    part = np.zeros(size, np.int64)
    a, b = np.repeat(np.arange(size), links.shape[1]), links.ravel()
    a, b = np.r_[a, b], np.r_[b, a]
    count = 1
    while count < parts:
        within = part[a] == part[b]
        a, b = a[within], b[within]
        degree = np.bincount(a, minlength=size) + 1e-9
        members = np.bincount(part, minlength=count)
        place = rng.normal(size=size)
        for _ in range(rounds):
            place += np.bincount(a, place[b], size) / degree
            place -= (np.bincount(part, place * degree, count) / np.bincount(part, degree, count))[part]
            place /= np.sqrt(np.bincount(part, place**2, count) / members)[part] + 1e-12
        order = np.lexsort((place, part))
        at = np.empty(size, np.int64)
        at[order] = np.arange(size) - (np.cumsum(members) - members)[part[order]]
        part = 2 * part + (2 * at >= members[part])
        count *= 2
    return part


def train_router(vectors: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, steps: int = 1500, batch: int = 512) -> Router:
    """Fit the network to the share of each vector's neighbours in each partition (Adam, falling step size)."""
    width, parts = vectors.shape[1], wanted.shape[1]
    layers = [rng.normal(size=(width, HIDDEN)) / np.sqrt(width), np.zeros(HIDDEN), rng.normal(size=(HIDDEN, parts)) / np.sqrt(HIDDEN), np.zeros(parts)]
    router = Router(layers)
    means, squares = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), batch)
        given = vectors[rows]
        hidden = np.maximum(given @ layers[0] + layers[1], 0)
        error = (router.probabilities(given) - wanted[rows]) / batch
        back = (error @ layers[2].T) * (hidden > 0)
        for i, slope in enumerate((given.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.999 * squares[i] + 0.001 * slope**2
            rate = 0.01 * (1 - step / steps) / (1 - 0.9**step)
            layers[i] -= rate * means[i] / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return router


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def fit_router(vectors: DataFrame, rows: int, width: int) -> Router:
    """Fit partitions and classifier to ``SAMPLE`` vectors, and find how many partitions a query must visit."""
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()])
    # Classifier weights do not depend on the vectors' scale.
    scale = np.sqrt(np.mean(np.sum(sample**2, 1)))
    held = min(HELD_OUT, len(sample) // 8)
    known = sample[held:]
    wanted = max(LEAST_PARTS, min(MOST_PARTS, rows // PART_ROWS))
    parts = 1 << max(0, min(wanted, len(known) // 64).bit_length() - 1)
    if parts == 1:
        return Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["id"].to_pylist():
                scores = sample[row * 256 : row * 256 + 256] @ known.T
                own = np.arange(len(scores)) + row * 256 - held
                inside = own >= 0
                scores[np.flatnonzero(inside), own[inside]] = -np.inf
                near = np.argpartition(-scores, LINKS, axis=1)[:, :LINKS]
                yield pa.RecordBatch.from_pydict({"block": [row], "near": [near.ravel()]})

    blocks = -(-len(sample) // 256)
    spark = vectors.sparkSession
    linked = spark.range(0, blocks, 1, min(blocks, 64)).mapInArrow(link, "block long, near array<long>").collect()
    near = np.concatenate([r.near for r in sorted(linked)]).reshape(-1, LINKS)
    rng = np.random.default_rng(1)
    part = balanced_parts(near[held:], parts, rng)
    shares = np.zeros((len(known), parts))
    np.add.at(shares, (np.repeat(np.arange(len(known)), LINKS), part[near[held:]].ravel()), 1 / LINKS)
    router = train_router(known / scale, shares, rng)
    router.layers[0] /= scale
    # At which visit would a held-out vector meet each of its neighbours?
    visit = np.argsort(router.ranked(sample[:held]), axis=1)
    homes = router.ranked(known)[:, 0][near[:held]]
    met = np.sort(np.take_along_axis(visit, homes, 1).ravel())
    router.visits = int(met[int(np.ceil(RECALL * len(met))) - 1]) + 1
    return router


def usable(embedding: Column) -> Column:
    """As doubles; null for vectors that are empty or zero or hold a null or non-finite component."""
    numbers = embedding.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite & F.exists(numbers, lambda x: x != 0), numbers)


def nearest_in_part(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors for each query; equal vectors score alike to the last digit."""
    out = []
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-9 * (np.abs(scores[np.isfinite(scores)]).max(initial=0) + 1)
    for query, query_id, row in zip(queries, query_ids, scores):
        least = np.partition(row, -k)[-k] - slack if len(row) > k else -np.inf
        near = np.flatnonzero((row >= least) & (row > -np.inf))
        exact = (vectors[near] * query).sum(1)
        best = np.lexsort((ids[near], -exact))[:k]
        out.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """The nearest vectors found for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have ``vec_id`` and ``embedding``; near means a large inner product.  A
    query is never its own neighbour, and equal scores rank the smaller ``vec_id`` first.
    Partitions are fitted to a sample of ``SAMPLE`` vectors; all vectors are searched.
    Queries visit as many partitions as it takes to find the share ``RECALL`` of the
    neighbours of held-out vectors: few in clustered data, most in data without structure.

    * Rows without ``vec_id``, and vectors that are null, empty or zero or hold a null or
      non-finite component, take no part.  Neither do those of another length than most.
    * Of several vectors under one ``vec_id`` the smallest counts.
    * Fewer than ``k`` candidates are all returned if they are in the visited partitions,
      and small tables have one partition; an empty table gives an empty table.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), usable(F.col("embedding")).alias("embedding"))
        return cut_lineage(rows.where("vec_id is not null and embedding is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    queries, vectors = clean(queries), clean(vectors)
    lengths = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, rows = lengths or (0, 0)
    queries, vectors = (df.where(F.size("embedding") == width) for df in (queries, vectors))
    router = fit_router(vectors, rows, width) if rows else Router([])
    visits = router.visits

    def route(count: int):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    parts = router.ranked(matrix(batch["embedding"], width))[:, :count]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts))], ["vec_id", "embedding", "parts"])
        return find

    schema = "vec_id long, embedding array<double>, parts array<long>"
    filed = cut_lineage(vectors.mapInArrow(route(1), schema).withColumn("part", F.col("parts")[0]).drop("parts"))
    sizes = dict(filed.groupBy("part").count().collect())
    # A partition that many alike vectors fill is dealt out to pieces, all of which its queries visit.
    limit = max(1, min(PART_ROWS, -(-2 * rows // max(len(sizes), 1))))
    pieces = F.array(*[F.lit(-(-sizes.get(p, 1) // limit)) for p in range(max(sizes, default=0) + 1)])
    offered = filed.select("vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), F.get(pieces, F.col("part"))).alias("piece"), F.lit(False).alias("asks"))
    asked = queries.mapInArrow(route(visits), schema).select("vec_id", "embedding", F.explode("parts").alias("part")).where(
        F.col("part").isin(list(sizes))
    ).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.get(pieces, F.col("part")) - F.lit(1).cast("long"))).alias("piece"), F.lit(True).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a piece come first and are kept; its queries stream past them."""
        place, kept, held, ids = None, [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "piece", "asks")], 1)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            for begin, end in zip(starts, np.r_[starts[1:], len(keys)]):
                here, asks = tuple(keys[begin, :2]), keys[begin, 2]
                if here != place:
                    place, kept, held = here, [], None
                rows = batch.slice(begin, end - begin)
                found = rows["vec_id"].to_numpy(), matrix(rows["embedding"], width)
                if not asks:
                    kept.append(found)
                elif kept:
                    if held is None:
                        ids, held = (np.concatenate(c) for c in zip(*kept))
                    for at in range(0, len(found[0]), 256):
                        yield nearest_in_part(found[1][at : at + 256], found[0][at : at + 256], held, ids, k)

    order = ["part", "piece", "asks"]
    near = offered.unionByName(asked).repartition("part", "piece").sortWithinPartitions(*order).mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_neighbour_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth embedding below ``root``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
