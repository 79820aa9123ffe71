"""Shared-line removal against a plain-Python version, odd rows included."""

from __future__ import annotations

import re
from collections import defaultdict

from roomcast.llm.line_dedup import drop_shared_lines

SPACE = "[\x20\x09-\x0D]+"


def expected(rows):
    def key(line):
        line = re.sub(f"^{SPACE}|{SPACE}$", "", line)
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_matches_plain_version(spark):
    menu = "Home | About | Contact | Imprint"
    rows = [
        (1, f"{menu}\nfirst text\n{menu.upper()}  "),
        (2, f"\t{menu}\r\nsecond text"),
        (3, f"{menu}\n{menu}\n\n"),
        (4, None),
        (5, ""),
        (6, "ÀÉÎ ÀÉÎ ÀÉÎ ÀÉÎ ÀÉÎ\nshort line"),
        (7, "àéî àéî àéî àéî àéî\nshort line"),
        (8, "short line\n" + "only in two documents here"),
        (9, " only in two documents here\nonly in two documents here"),
        (10, "\n".join([menu] * 3000)),
        (10, "\n".join([menu] * 3000)),
        (11, f"last\n{menu}"),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, n_lines string")
    got = sorted(map(tuple, drop_shared_lines(df).collect()))
    assert got == expected(rows)


def test_rows_without_id_lose_shared_lines(spark):
    line = "the same long line in all of them"
    df = spark.createDataFrame([(1, line), (2, line), (3, line), (None, line)], "doc_id long, text string")
    got = {r["doc_id"]: r["n_dropped"] for r in drop_shared_lines(df).collect()}
    assert got == {1: 1, 2: 1, 3: 0, None: 1}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
