"""Top-k search against a full comparison."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from roomcast.llm import topk_search
from roomcast.llm.topk_search import quantised, top_k_search


def everything(rows, is_query, k):
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in usable.items()}
    out = set()
    for q in filter(is_query, whole):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk_search, "BLOCK_WEIGHTS", 500)
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(700, 24)) * rng.uniform(0, 1, 24), 3)
    vectors[300:330] = vectors[10]  # ties
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)]
    rows += [(710, None), (720, [0.1, None] * 12), (730, [float("nan")] * 24), (740, [float("inf")] * 24), (750, []), (760, [1.0, 2.0]), (770, [1.0, 3.0]), (None, rows[0][1])]
    df = spark.createDataFrame([*rows, rows[20]], "vec_id long, embedding array<double>")
    df = df.select("vec_id", quantised(F.col("embedding")).alias("weights"), F.lit(1).alias("score"))
    found = [tuple(r) for r in top_k_search(df.where("vec_id % 10 = 0"), df, 10).collect()]
    assert set(found) == everything(rows, lambda i: i % 10 == 0, 10) and len(found) == len(set(found))


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in top_k_search(df.where("vec_id = 0"), df).collect()] == [(0, 1, 1, -5)]
    assert top_k_search(df.limit(0), df).count() == top_k_search(df, df.limit(0)).count() == 0
