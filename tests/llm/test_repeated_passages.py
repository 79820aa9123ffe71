"""Removal of repeated passages against a table of all strings."""

from __future__ import annotations

import random

from roomcast.llm import repeated_passages
from roomcast.llm.repeated_passages import drop_repeated_passages


def expected(rows, length=100):
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    for i, data in sorted(texts.items()):
        for s in range(len(data) - length + 1):
            first.setdefault(data[s : s + length], (i, s))
    for i, data in texts.items():
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s : s + length]] != (i, s):
                gone[s : s + length] = b"\1" * length
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_matches_table_of_all_strings(spark, monkeypatch):
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choices("abcdefgé ", k=n))

    passages = [text(n) for n in (99, 100, 101, 150, 260, 900)]
    rows = []
    for i in range(120):
        parts = [text(rng.randint(0, 160)) if rng.random() < 0.5 else rng.choice(passages)[rng.randint(0, 20):] for _ in range(5)]
        rows.append((i, "".join(parts)))
    rows += [(200, "ab" * 400), (201, "x" * 333), (202, "x" * 99), (203, None), (204, ""), (205, rows[3][1]), (205, rows[3][1]), (-4, passages[5])]
    monkeypatch.setattr(repeated_passages, "CHUNK", 256)
    df = spark.createDataFrame([(*r, "x") for r in [*rows, (None, passages[4])]], "doc_id long, text string, spans string")
    got = drop_repeated_passages(df).collect()
    assert len(got) == len(rows) + 1
    want = expected(rows) | {None: passages[4].encode()}
    for r in got:
        assert bytes(r["kept"]) == want[r["doc_id"]]
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"])


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
