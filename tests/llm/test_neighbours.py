import numpy as np
import pytest

from eventlake.llm import neighbours as N

SCHEMA = "vec_id long, embedding array<float>, rank int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 0)
                                  for i, v in rows], SCHEMA)


def brute_force(ids, matrix, query, k):
    distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(axis=1))
    distance[ids == query] = np.inf
    return [(int(ids[i]), distance[i]) for i in np.lexsort((ids, distance))[:k]]


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(1)
    matrix = random.normal(size=(4000, 16)).astype(np.float32).astype(float)
    ids = np.arange(4000)
    table = vectors(spark, zip(ids.tolist(), matrix))
    found = {}
    for r in N.nearest(table, table.where("vec_id % 50 = 0"), sample_rows=1500).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = 0
    for query in range(0, 4000, 50):
        for vec, distance in brute_force(ids, matrix, query, 10):
            if vec in found[query]:
                hits += 1
                assert found[query][vec] == pytest.approx(distance, rel=1e-12)
    assert hits / 800 >= 0.9


def test_odd_vectors_and_ties(spark):
    same = [(i, [1, 1]) for i in range(40)]
    odd = [(50, None), (51, [0, 0]), (52, [None, 1]), (53, [float("nan"), 1]), (54, [float("inf"), 1]),
           (55, [1, 2, 3]), (None, [1, 1]), (56, [1, 2])]
    table = vectors(spark, same + odd)
    rows = N.nearest(table, table, k=3).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {*range(40), 56}
    assert found[0] == [(1, 0.0), (2, 0.0), (3, 0.0)] and found[39] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert found[56] == [(0, 1.0), (1, 1.0), (2, 1.0)]
    assert N.nearest(table.limit(0), table).count() == 0
    few = vectors(spark, [(1, [1, 0]), (2, [0, 1])])
    assert [r.vec_id for r in N.nearest(few, few).orderBy("query_id").collect()] == [2, 1]
