"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from roomcast.llm import periodic_runs as pr


def plain_runs(words, repeats=4, least=6):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, repeats * p):
                found.setdefault((i, j + p - i), p)  # the smallest period of a stretch comes first
            i = max(j, i + 1)
    return sorted([s, n, p] for (s, n), p in found.items())


@pytest.mark.parametrize("repeats, least", [(4, 6), (2, 2), (3, 9)])
def test_matches_search_of_every_period(repeats, least):
    rng = random.Random(repeats)
    for _ in range(400):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):  # plant repeats, some next to each other
            part = [b"%d" % rng.randrange(4) for _ in range(rng.randrange(1, 6))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (part * 9)[: rng.randrange(1, 9 * len(part))]
        assert sorted(pr.text_runs(words, repeats, least).tolist()) == plain_runs(words, repeats, least), words


def test_deep_and_long_repeats():
    assert pr.text_runs([b"a"] * 30000).tolist() == [[0, 30000, 1]]
    rng = np.random.default_rng(2)
    part = [b"%d" % x for x in rng.integers(0, 50, 3000)]
    assert pr.text_runs([b"x", *part * 5, b"y"]).tolist() == [[1, 15000, 3000]]


def test_rows_and_odd_texts(spark):
    texts = {1: "go on on on on on on stop", 2: None, 3: "", 4: " \t\n", 5: "a\u00a0b\n" * 6 + "c", 6: "ab cd " * 4 + "ab"}
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y"), (None, "no id", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = pr.periodic_runs(df)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {
        1: ([(1, 6, 1)], "go on stop"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([(0, 6, 1)], "a\u00a0b c"), 6: ([(0, 9, 2)], "ab cd"),
        None: ([], "no id"),
    }
    assert found.count() == len(rows) and pr.periodic_runs(df.limit(0)).count() == 0
    summary = {r.doc_id: r for r in pr.summarise_runs(found).collect()}
    assert tuple(summary[6])[1:6] == (1, 0, 9, 2, 4500) and summary[2].start is None
    assert summary[6].runs_sha256 == hashlib.sha256(b"0,9,2\n").hexdigest()
    assert summary[2].runs_sha256 == summary[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_first_of_equally_strong_runs_counts(spark):
    df = spark.createDataFrame([(1, "a " * 8 + "b " + "c d " * 8 + "e " + "f g " * 4)], "doc_id long, text string")
    assert tuple(pr.summarise_runs(pr.periodic_runs(df)).first())[1:6] == (3, 0, 8, 1, 8000)
