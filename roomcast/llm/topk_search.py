"""Exact top-k search by inner product, skipping what cannot reach the top.

The vectors stay where they are, in shards that hold one posting list for each dimension,
with the lowest and highest weight in it; blocks of queries of bounded size are sent to
them.  A query orders its dimensions by what each can add to a score at most.  The
strongest, essential ones are summed for every vector of a shard; the others are probed
only for vectors that can still enter the query's top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.context import cut_lineage

SCALE = 1024
TOP_K = 10
#: Vectors in a shard, about.
SHARD_ROWS = 8192
#: Weights in a block of queries, about: 32 MB that every executor holds at a time.
BLOCK_WEIGHTS = 1 << 22
#: Dimensions probed between two looks at which vectors are still in the running.
PROBE = 8


def quantised(embedding: Column, scale: int = SCALE) -> Column:
    """Each component as ``floor(scale * x)``; null for vectors with a null or non-finite one."""
    whole = F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.when(finite, whole)


def top_of_shard(
    query: np.ndarray, vectors: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], alive: np.ndarray, k: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a shard that may be among the query's ``k`` best, with their scores.

    ``vectors`` hold one row for each dimension and ``bounds`` the lowest and highest weight
    in each.  Only the rows ``alive`` are looked at.  ``least`` is a score that ``k``
    vectors of other shards reach.
    """
    # What a dimension adds to a score, over the least it can add in this shard.
    floor = np.minimum(query * bounds[0], query * bounds[1])
    spread = np.maximum(query * bounds[0], query * bounds[1]) - floor
    order = np.argsort(-spread, kind="stable")
    remaining = np.cumsum(spread[order][::-1])[::-1]
    # Essential dimensions: those that carry half of all that scores can differ by.
    done = int(np.searchsorted(-remaining, -remaining[0] / 2)) + 1
    scores = (query[order[:done]] @ vectors[order[:done]])[alive]
    while done < len(order) and len(alive):
        rest = floor[order[done:]].sum()
        needed = max(least, np.partition(scores, -k)[-k] + rest) if len(alive) > k else least
        competitive = scores + (rest + remaining[done]) >= needed
        alive, scores = alive[competitive], scores[competitive]
        step = order[done : done + PROBE]
        scores = scores + query[step] @ vectors[np.ix_(step, alive)]
        done += PROBE
    return alive, scores


def search_shards(shards: Iterator[pa.RecordBatch], block: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of all vectors in ``shards`` for each query; equal scores keep the smaller id.

    ``block`` holds the ids and weights of the queries by their number of dimensions.
    """
    nothing = np.empty(0, "i8")
    best = {width: [(nothing, nothing)] * len(ids) for width, (ids, _) in block.items()}
    for shard in shards:
        widths = shard["width"].to_numpy()
        for width in set(widths) & set(block):
            part = shard.filter(pa.array(widths == width))
            ids = part["vec_id"].to_numpy()
            vectors = np.ascontiguousarray(pc.list_flatten(part["weights"]).to_numpy().reshape(len(ids), -1).T)
            bounds = vectors.min(1), vectors.max(1)
            for i, (query_id, query) in enumerate(zip(*block[width])):
                held, scores = best[width][i]
                least = scores[-1] if len(scores) == k else -np.inf
                rows, found = top_of_shard(query, vectors, bounds, np.flatnonzero(ids != query_id), k, least)
                if len(rows):
                    held, scores = np.concatenate([held, ids[rows]]), np.concatenate([scores, found])
                    top = np.lexsort((held, -scores))[:k]
                    best[width][i] = held[top], scores[top]
    for width, (ids, _) in block.items():
        found = best[width]
        yield pa.RecordBatch.from_pydict({
            "query_id": np.repeat(ids, [len(held) for held, _ in found]),
            "vec_id": np.concatenate([held for held, _ in found]),
            "score": np.concatenate([scores for _, scores in found]),
        })


def top_k_search(queries: DataFrame, vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vectors of highest inner product with every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have ``vec_id`` and ``weights`` (array of long).  A query is never its
    own candidate; equal scores rank the smaller ``vec_id`` first.

    * Rows without ``vec_id`` or ``weights``, and empty vectors, take no part.
    * Vectors are compared with queries of as many dimensions only.
    * Rows that repeat a ``vec_id`` and its weights count once.
    * Fewer than ``k`` candidates are all returned; an empty table gives an empty table.

    The vectors are shuffled once, to drop repeated rows, and read once for each block of
    queries.  What is shuffled after that are the ``k`` best of each task.
    """
    usable = "vec_id is not null and size(weights) > 0"
    spark = vectors.sparkSession
    queries, vectors = (
        df.where(usable).select(F.col("vec_id").cast("long"), F.col("weights").cast("array<long>"), F.size("weights").alias("width"))
        for df in (queries, vectors)
    )
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    vectors = cut_lineage(vectors.repartition(shards, "vec_id").distinct())
    queries = cut_lineage(queries.distinct())
    blocks = max(1, -(-(queries.agg(F.sum("width")).first()[0] or 0) // BLOCK_WEIGHTS))

    def search(number: int) -> DataFrame:
        """The best of every part of the vectors for one block of queries."""
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
        block = spark.sparkContext.broadcast({
            int(width): (rows["vec_id"].to_numpy(), np.stack(rows["weights"].to_numpy())) for width, rows in asked.groupby("width")
        })
        found = vectors.mapInArrow(lambda parts: search_shards(parts, block.value, k), "query_id long, vec_id long, score long")
        found = cut_lineage(found)
        block.destroy()
        return found

    found = reduce(DataFrame.unionByName, map(search, range(blocks)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_topk_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding below ``root``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", quantised(F.col("embedding")).alias("weights")
    )
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors)
