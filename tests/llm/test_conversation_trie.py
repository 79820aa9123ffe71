"""The trie of branched conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from roomcast.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"
BRANCHES = "conv_id long, base_id long, head int"


def plain_trie(rows, branches):
    own = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(ts)] for c, ts in own.items()}
    source = {c: (b, h) for c, b, h in branches if b != c}
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in own.items():
        if c in source:
            base, head = source[c]
            turns = own.get(base, [])[:head] + turns[head:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        waiting = [node]
        while waiting:
            yield (top := waiting.pop())
            waiting += children[top]

    return sorted((
        min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]),
        sum(not children[n] for n in subtree(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree(node) if n),
        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
    ) for node, m in members.items())


def found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("whole", [True, False])
def test_matches_a_trie_built_turn_by_turn(spark, whole, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK_BITS", 2)
    rng = random.Random(3)
    # Made-up chat turns: few different texts, so that beginnings meet; one long conversation and its copy.
    rows = [(c, t, "user" if t % 2 else "assistant", rng.choice(["", "hi", "héllo 😀", "well"]), "x")
            for c in range(-5, 60) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", f"step {t}", "x") for c in (70, 71) for t in range(90)]
    rows += [(80, None, "user", "first", "x"), (80, 1, None, None, "x"), (80, 1, None, None, "x"), (None, 1, "user", "lost", "x")]
    branches = [(c, rng.choice([0, 7, 70, 999, c]), rng.randrange(0, 5)) for c in range(-5, 60)] + [(500, 0, 1)]
    branches += [(72, 70, 3)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(whole).lower())  # otherwise borders cut conversations
    try:
        got = found(trie.conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame(branches, BRANCHES)))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got == plain_trie(rows, branches)


def test_empty_table_has_no_nodes(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], BRANCHES)).count() == 0


def test_conversation_without_turns_ends_at_the_root(spark):
    rows = [(1, 0, "user", "made up", "x")]
    got = found(trie.conversation_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(1, 9, 2)], BRANCHES)))
    assert got == plain_trie(rows, [(1, 9, 2)]) and len(got) == 1
