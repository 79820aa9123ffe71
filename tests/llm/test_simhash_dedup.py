"""Fingerprints, close links and groups against all-pairs versions."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roomcast.llm.components import connected_components
from roomcast.llm.simhash_dedup import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_fingerprint_bit_by_bit():
    text = "The cat  sat\ton the MAT and the cat sat on the mat Ärger"
    words = "the cat sat on the mat and the cat sat on the mat Ärger".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text) == bits
    assert fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [tuple(map(int, rng.integers(200, 400, 2))) for _ in range(90)]
    df = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    real = [x for x in links if x[0] != x[1]]
    assert got == smallest_reachable({n for x in real for n in x}, real)


def test_close_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(5)
    fps = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 60)}
    for centre in list(fps)[:6]:
        for _ in range(60):  # a crowd around the centre, too large for the pairwise path
            near = centre & (2**64 - 1)
            for bit in rng.integers(0, 64, int(rng.integers(1, 5))):
                near ^= 1 << int(bit)
            fps.add(near - (1 << 64) if near >> 63 else near)
    fps = sorted(fps)
    pairs = [(a, b) for i, a in enumerate(fps) for b in fps[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    found = close_fingerprints(spark.createDataFrame([(x,) for x in fps], "fp long"))
    links = [(r["a"], r["b"]) for r in found.collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    assert smallest_reachable(fps, links) == smallest_reachable(fps, pairs)


def test_groups_and_odd_rows(spark):
    story = " ".join(f"word{i % 97} and{i}" for i in range(3000))
    rows = [
        (5, story), (3, story + " end"), (9, story), (9, story),
        (7, None), (8, ""), (4, "something else altogether here"), (None, story),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fp int")
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(df).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (4, 4), (None, 3)}
    assert near_duplicates(df).count() == len(rows)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 4, 7]


def test_different_texts_under_one_id_are_different_documents(spark):
    first, second = (" ".join(f"{word}{i}" for i in range(200)) for word in ("mill", "river"))
    df = spark.createDataFrame([(1, first), (1, second), (1, second), (2, second), (3, first)], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(df).collect())) == [(1, first), (1, second)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty.withColumn("lang", F.lit("en"))).count() == 0
