import numpy as np
import pytest
from xxhash import xxh64_intdigest

from eventlake.llm import simhash as S
from eventlake.operators.components import connected_components


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d \xc3\x89")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert S.fingerprint("A b\tC  d\n\x0bÉ".encode()) == want
    assert S.fingerprint(b"One two") == xxh64_intdigest(b"one two", 42)
    assert S.fingerprint(b" \n") == 0


def groups(values, bits=3):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= bits:
                a_root, b_root = sorted((find(i), find(j)))
                root[b_root] = a_root
    return [find(i) for i in range(len(values))]


@pytest.mark.parametrize("crowded", [512, 2])
def test_all_links_are_found(spark, monkeypatch, crowded):
    monkeypatch.setattr(S, "CROWDED", crowded)
    random = np.random.default_rng(5)
    values = []
    for centre in random.integers(0, 2 ** 63, 12).tolist():
        for _ in range(15):
            values.append(centre ^ sum(1 << int(b) for b in random.choice(63, random.integers(0, 6), False)))
    values = list(dict.fromkeys(values))
    found = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(S.link_fingerprints(found)).collect()}
    got = [roots.get(v, v) for v in values]
    want = groups(values)
    assert [got.index(g) for g in got] == [want.index(w) for w in want]


def test_odd_rows(spark, docs):
    table = docs([(5, None), (3, " "), (4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (9, "z " * 30_000)])
    rows = {(r.doc_id, r.component_id) for r in S.near_duplicates(table).collect()}
    assert rows == {(5, 3), (3, 3), (4, 4), (None, 4), (9, 9)}
    kept = S.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 4, 4, 9]
    assert S.near_duplicates(table.limit(0)).count() == 0
