import numpy as np
import pytest

from eventlake.llm import repeats as R


@pytest.mark.parametrize("size, letters", [(1, 1), (40, 1), (300, 2), (3000, 4), (3000, 40)])
def test_suffixes_are_sorted_and_prefixes_counted(size, letters):
    text = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    order = R.sort_suffixes(text, 50)
    assert sorted(order) == list(range(size))
    heads = [text[i:i + 50].tobytes() for i in order]
    assert heads == sorted(heads)
    for a, b, length in zip(heads, heads[1:], R.common_prefixes(text, order, 50)[1:]):
        both = zip(a.ljust(50, b"\0"), b.ljust(50, b"\0"))
        assert length == next((i for i, (x, y) in enumerate(both) if x != y), 50)


def brute_force(rows, length):
    first = {}
    for doc, text in rows:
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            first[window] = min(doc, first.get(window, doc))
    out = {}
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = True
        out[doc] = bytes(b for b, g in zip(text, gone) if not g)
    return out


@pytest.mark.parametrize("common", [1000, 1])
def test_what_remains_equals_brute_force(spark, docs, monkeypatch, common):
    monkeypatch.setattr(R, "COMMON_ANCHOR", common)
    random = np.random.default_rng(3)
    passages = ["".join(random.choice(list("abcé \n"), n)) for n in (49, 50, 51, 80, 300)] + ["x" * 70, "ab é " * 40]
    rows = []
    for doc in range(60):
        parts = [passages[i] for i in random.integers(0, len(passages), 3)]
        fresh = ["".join(random.choice(list("defgh "), random.integers(0, 60))) for _ in range(3)]
        rows.append((doc, "".join(p + f for p, f in zip(parts, fresh))))
    rows += [(100, rows[7][1]), (101, rows[7][1])]
    want = brute_force([(d, t.encode()) for d, t in rows], 50)
    got = {r.doc_id: bytes(r.kept) for r in R.remove_repeats(docs(rows)).collect()}
    assert got == want


def test_odd_rows(spark, docs):
    passage = "one passage that is certainly longer than fifty bytes, as it has to be"
    table = docs([(1, None), (2, ""), (3, passage), (3, passage), (None, passage + " and more"), (4, "short")])
    kept = R.without_repeats(table)
    assert kept.columns == table.columns
    rows = sorted((r.doc_id or 0, r.text, r.n_chars, r.score) for r in kept.collect())
    assert rows == [(0, " and more", 9, "own"), (1, "", 0, "own"), (2, "", 0, "own"),
                    (3, passage, len(passage), "own"), (3, passage, len(passage), "own"), (4, "short", 5, "own")]
    assert R.remove_repeats(table.limit(0)).count() == 0
