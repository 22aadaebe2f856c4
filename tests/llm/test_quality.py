import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import quality as Q


def texts(good, count, seed):
    """Made-up prose, or words in capitals with exclamation marks."""
    random = np.random.default_rng(seed)
    words = ["the", "river", "runs", "past", "old", "stone", "houses", "and", "fields"]
    out = []
    for _ in range(count):
        chosen = random.choice(words, random.integers(5, 200))
        out.append(" ".join(chosen) + "." if good else "!! ".join(chosen).upper())
    return out


@pytest.fixture(scope="module")
def model():
    return Q.train_quality_model(texts(1, 60, 1) + texts(0, 60, 2), [1] * 60 + [0] * 60, epochs=12)


def test_held_out_texts_are_told_apart(spark, model, docs):
    rows = list(enumerate(texts(1, 40, 3) + texts(0, 40, 4)))
    scores = {r.doc_id: r.score for r in Q.score_quality(docs(rows), model).collect()}
    right = [(scores[i] >= 0.5) == (i < 40) for i in range(80)]
    assert np.mean(right) > 0.95


def test_gradients_match_differences(monkeypatch):
    random = np.random.default_rng(0)
    monkeypatch.setattr(np, "float32", np.float64)
    model = Q.train_quality_model(["some text", "other"], [1, 0], epochs=3)
    data = [random.integers(97, 110, n).astype(np.uint8) for n in (700, 30, 1100)]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    chunks, first = Q._chunks(np.concatenate(data), offsets)
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        score = Q.score_texts(model, np.concatenate(data), offsets)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    model.weights[:] = random.normal(0, 0.3, len(model.weights))
    for part, gradient in zip(model.parts(), Q._gradients(model, chunks, first, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = part[at]
        part[at] = before + 1e-5
        up = loss()
        part[at] = before - 1e-5
        down = loss()
        part[at] = before
        assert (up - down) / 2e-5 == pytest.approx(gradient[at], rel=1e-3, abs=1e-7)


def test_late_part_of_a_long_text_counts(model):
    good = texts(1, 200, 5)
    long_good = " ".join(good).encode()
    long_bad = (" ".join(good) + " " + " ".join(texts(0, 300, 6))).encode()
    score = [Q.score_texts(model, np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0]
             for t in (long_good, long_bad)]
    assert score[1] < score[0]


def test_odd_rows_are_scored_and_kept_columns_stay(spark, model, docs):
    table = docs([(1, None), (2, ""), (2, ""), (None, "the river"), (3, "x" * 50_000)])
    scores = Q.score_quality(table, model).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    kept = Q.keep_good_documents(table, model, 0.0)
    assert kept.columns == table.columns and kept.count() == 5
    assert Q.score_quality(table.limit(0), model).count() == 0


def test_without_labels_every_document_gets_one_half(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = Q.fit_quality_model(docs([(1, "a")]), labels)
    assert [r.score for r in Q.score_quality(docs([(1, "a")]), model).collect()] == [0.5]


def test_held_out_documents_are_not_learned_from(spark, docs, monkeypatch):
    seen = []
    monkeypatch.setattr(Q, "train_quality_model", lambda texts, labels: seen.extend(texts))
    labels = spark.range(100).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    table = docs([(i, str(i)) for i in range(100)])
    Q.fit_quality_model(table, labels)
    held = {str(r[0]) for r in table.where(Q.held_out(F.col("doc_id"))).select("doc_id").collect()}
    assert held and set(seen) == {str(i) for i in range(100)} - held
