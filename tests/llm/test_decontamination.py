"""Edit-tolerant search for benchmark items against a plain distance table."""

from __future__ import annotations

import random

from roomcast.llm.decontamination import Item, drop_contaminated, find_benchmark_items, normalised, pieces


def plain_distance_in(item: str, text: str) -> int:
    """Fewest edits from ``item`` to any part of ``text``, row by row."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for letter in text:
        left_up, row[0] = row[0], 0
        for i, x in enumerate(item, 1):
            left_up, row[i] = row[i], min(left_up + (x != letter), row[i] + 1, row[i - 1] + 1)
        best = min(best, row[-1])
    return best


def edited(text: str, edits: int, rng: random.Random) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        kind = rng.choice("idr")
        if kind == "i":
            letters.insert(at, rng.choice("xyz"))
        elif kind == "d":
            del letters[at]
        else:
            letters[at] = rng.choice("xyz")
    return "".join(letters)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(150):
        item = "".join(rng.choices("abcd ", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abcd ", k=rng.randint(0, 60))) + edited(item + "ab", rng.randint(0, 6), rng)
        assert Item(item).distance_in(text) == plain_distance_in(item, text)


def test_pieces_cover_the_item():
    item = "".join(random.Random(1).choices("abcdef", k=97))
    assert "".join(p for _, p in pieces(item)) == item and len(pieces(item)) == 97 // 20 + 1


def test_finds_all_within_budget_and_no_more(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    items = {i: " ".join(rng.choices(words, k=rng.randint(3, 40))) for i in range(12)}
    rows, expected = [], {}
    for doc_id in range(90):
        item = rng.randrange(12)
        held = edited(items[item], rng.randint(0, len(items[item]) // 12 + 1), rng)
        text = " ".join(rng.choices(words, k=60)) + " \n" + held.upper() + "\t" + " ".join(rng.choices(words, k=30))
        rows.append((doc_id, text))
        for i, known in items.items():
            edits = plain_distance_in(known, normalised(text))
            if edits <= len(known) // 20:
                expected[doc_id, i] = edits
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (None, "abc"), (99, None), (98, " ")], "item_id long, text string")
    for block_letters in (10**6, 200):  # all at once, and in several passes
        found = find_benchmark_items(docs, benchmark, block_letters=block_letters).collect()
        assert {(r["doc_id"], r["item_id"]): r["edits"] for r in found} == expected
        assert len(found) == len(expected)


def test_contaminated_documents_go(spark):
    item = "which of these cities lies furthest to the north of the river"
    rows = [(1, f"intro {item} outro", "x"), (2, "clean", "x"), (None, item, "x"), (3, None, "x"), (2, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 2, 3]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_every_wording_of_an_item_is_found(spark):
    first = "which of these cities lies furthest to the north of the river"
    second = "how many litres of water does the old mill pond hold in spring"
    third = second.replace("old", "odd")
    rows = [(1, f"intro {first} outro"), (2, f"intro {second} outro"), (2, f"intro {second} outro"), (3, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for wordings in ([first, second, third], [third, second, first]):
        benchmark = spark.createDataFrame([(7, w) for w in wordings], "item_id long, text string")
        for block_letters in (10**6, 10):  # in one block, and each in its own
            found = find_benchmark_items(docs, benchmark, block_letters=block_letters).collect()
            assert sorted(map(tuple, found)) == [(1, 7, 0), (2, 7, 0), (2, 7, 0)]
        assert [r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()] == [3]


def test_short_items_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "I know it"), (2, "oh no, it is"), (3, "No"), (4, "我们知道北京很大"), (5, "piano no")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "no"), (2, "北京")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()} == {(2, 1), (3, 1), (4, 2), (5, 1)}
