import random

import pytest

from eventlake.llm import contamination as C

LETTERS = "abcdefghijklmnop    "


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        kind = rng.randrange(3)
        if kind == 0:
            chars[at] = rng.choice("xyz")
        elif kind == 1:
            del chars[at]
        else:
            chars.insert(at, rng.choice("xyz"))
    return "".join(chars)


def test_every_occurrence_within_the_budget_is_found():
    rng = random.Random(3)
    items = ["".join(rng.choice(LETTERS) for _ in range(n)) for n in (100, 240, 400, 30, 12)]
    index = C.index_items([10, 11, 12, 13, 14], items)
    for _ in range(200):
        number = rng.randrange(5)
        inside = edited(items[number], rng.randint(0, int(index.edits[number])), rng)
        before, after = ("".join(rng.choice(LETTERS) for _ in range(rng.randrange(400))) for _ in range(2))
        text = before + inside + after
        found = [f for f in C.find_items(index, [(7, ["other", text, "more"])]) if f[1] == 10 + number]
        assert len(found) == 1 and found[0][0] == 8
        _, _, start, stop, edits = found[0]
        assert edits <= index.edits[number] and distance(items[number], text[start:stop]) == edits


def test_half_an_item_is_no_match():
    rng = random.Random(4)
    item = "".join(rng.choice(LETTERS) for _ in range(200))
    index = C.index_items([1], [item])
    assert not list(C.find_items(index, [(0, [item[:100], item[100:], item[:150] + "." * 50])]))


@pytest.mark.parametrize("slice_chars", [8_000_000, 60])
def test_odd_rows(spark, docs, monkeypatch, slice_chars):
    monkeypatch.setattr(C, "SLICE_CHARS", slice_chars)
    benchmark = spark.createDataFrame(
        [(1, "What is the highest mountain in Europe?"), (2, None), (3, "short"), (4, ""),
         (None, "How many legs does a spider have, and why?"),
         (1, "What is the highest mountain in Europe?")], "item_id long, text string")
    table = docs([(1, None), (2, ""), (None, "Q: what is the HIGHEST mountain\nin Europe? A: ..."),
                  (3, "a" * 100_000 + "How many legs does a spider have, and why?"), (4, "nothing short")])
    found = {(r.doc_id, r.item_id, r.edits) for r in C.benchmark_matches(table, benchmark).collect()}
    assert found == {(None, 1, 0), (3, -1, 0)}
    kept = C.without_benchmark_items(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert C.benchmark_matches(table, benchmark.limit(0)).count() == 0
    assert C.benchmark_matches(table.limit(0), benchmark).count() == 0
