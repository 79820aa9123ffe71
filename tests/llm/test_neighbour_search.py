"""Learned partitions: recall and scores against a full comparison, equal parts, odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from roomcast.llm import neighbour_search as ns


def everything(vectors, query_ids, k):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    out = {}
    for q in query_ids:
        scores = (table * np.array(vectors[q])).sum(1)
        out[q] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
    return out


def test_clusters_are_found_in_few_partitions(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    points = centres[rng.integers(0, 60, 6000)] + 0.3 * rng.normal(size=(6000, 24))
    points[:2000] = points[1] + 1e-3 * rng.normal(size=(2000, 24))  # a third nearly alike
    points[2000:2100] = points[7]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {i: list(map(float, v)) for i, v in enumerate(points)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    router = ns.fit_router(df, len(vectors), 24)
    assert router.visits <= len(router.layers[3]) / 2
    got = defaultdict(list)
    for r in ns.nearest_neighbours(df.where("vec_id % 20 = 0"), df, 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    want = everything(vectors, range(0, 6000, 20), 10)
    assert set(got) == set(want) and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and q not in dict(found)
        assert all(s == pytest.approx(np.dot(vectors[q], vectors[i]), abs=1e-12) for i, s in found)


def test_parts_are_equal_and_follow_the_links():
    rng = np.random.default_rng(5)
    group = np.arange(800) % 8
    links = np.array([rng.choice(np.flatnonzero(group == g), 6) for g in group])
    part = ns.balanced_parts(links, 8, rng)
    assert set(Counter(part.tolist()).values()) == {100}
    assert (part[links] == part[:, None]).mean() > 0.6


def test_odd_rows_and_small_tables(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 9.0]), (3, [-1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, []), (10, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (0, [1.0, 0.0]), (1, [0.7, 0.7])]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, score double")
    got = [tuple(r) for r in ns.nearest_neighbours(df.where("vec_id in (0, 5, 10)"), df).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 3, -1.0)]
    assert ns.nearest_neighbours(df.limit(0), df).count() == ns.nearest_neighbours(df, df.limit(0)).count() == 0
