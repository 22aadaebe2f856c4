"""Document quality from a byte-level convolutional network, written in numpy.

A document is read as UTF-8 bytes in chunks of 512 that overlap by a filter's width,
so that the chunks cover all of it.  Each byte has a small learned vector; learned
filters slide over the chunk, and each filter keeps its strongest response there.
The mean, the largest and the smallest of these responses over the document's chunks
enter one logistic unit, which gives the probability that the document is good.

The network is trained on the calling side, on a bounded sample of labelled documents.
Scoring is row-local: no shuffle, and memory for one block of chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import held_out, utf8_bytes
from eventlake.sources.tables import read_table

WIDTH, STRIDE, CHUNK = 8, 4, 512
EMBED, FILTERS = 4, 32
KEEP_FROM = 0.3


@dataclass
class QualityModel:
    """``embed`` (256, EMBED), ``filters`` (WIDTH * EMBED, FILTERS), ``bias``, and the
    logistic unit's ``weights`` (3 * FILTERS) and ``offset``."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.weights, self.offset]


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of CHUNK bytes plus the overlap, zero-filled, and each text's first chunk."""
    counts = np.maximum(1, -(-np.diff(offsets) // CHUNK))
    first = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(first[-1] * CHUNK + WIDTH - STRIDE, np.uint8)
    # A chunk's overlap reaches into the next one, which for a text's last chunk is
    # another text; those bytes are cleared below.
    for i, at in enumerate(first[:-1] * CHUNK):
        flat[at:at + offsets[i + 1] - offsets[i]] = data[offsets[i]:offsets[i + 1]]
    view = np.lib.stride_tricks.as_strided(
        flat, (first[-1], CHUNK + WIDTH - STRIDE), (CHUNK, 1)).copy()
    view[first[1:] - 1, CHUNK:] = 0
    return view, first


def _convolve(model: QualityModel, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every window, and the filters' responses: (chunk, window, filter)."""
    embedded = model.embed[chunks].reshape(len(chunks), -1)
    windows = np.lib.stride_tricks.as_strided(
        embedded, (len(chunks), CHUNK // STRIDE, WIDTH * EMBED),
        (embedded.strides[0], STRIDE * EMBED * embedded.itemsize, embedded.itemsize))
    windows = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBED)
    return windows, (windows @ model.filters).reshape(len(chunks), -1, FILTERS)


def _combine(pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
    at = first[:-1]
    return np.hstack([np.add.reduceat(pooled, at) / np.diff(first)[:, None],
                      np.maximum.reduceat(pooled, at), np.minimum.reduceat(pooled, at)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of good quality of each text."""
    if len(offsets) == 1:
        return np.zeros(0)
    chunks, first = _chunks(data, offsets)
    pooled = np.concatenate([
        np.maximum(_convolve(model, chunks[i:i + 256])[1].max(axis=1) + model.bias, 0)
        for i in range(0, len(chunks), 256)])
    return _sigmoid(_combine(pooled, first) @ model.weights + model.offset[0]).astype(float)


def _gradients(model: QualityModel, chunks: np.ndarray, first: np.ndarray,
               labels: np.ndarray) -> list[np.ndarray]:
    windows, responses = _convolve(model, chunks)
    best = responses.argmax(axis=1)
    raw = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + model.bias
    pooled = np.maximum(raw, 0)
    features = _combine(pooled, first)
    error = (_sigmoid(features @ model.weights + model.offset[0]) - labels) / len(labels)
    by_feature = error[:, None] * model.weights
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(labels)), counts)
    mean, top, low = np.split(features, 3, axis=1)
    of_mean, of_top, of_low = np.split(by_feature, 3, axis=1)
    back = (of_mean / counts[:, None])[owner]
    back += of_top[owner] * (pooled == top[owner]) + of_low[owner] * (pooled == low[owner])
    back *= raw > 0
    rows = best + np.arange(len(chunks))[:, None] * (CHUNK // STRIDE)
    picked = windows[rows]                                     # chunk, filter, input
    of_filters = np.einsum("cfi,cf->if", picked, back)
    of_inputs = (back[:, :, None] * model.filters.T).reshape(-1, WIDTH, EMBED)
    at = (best * STRIDE)[:, :, None] + np.arange(WIDTH)
    bytes_at = np.take_along_axis(chunks, at.reshape(len(chunks), -1), axis=1).ravel()
    of_inputs = of_inputs.reshape(-1, EMBED)
    of_embed = np.stack([np.bincount(bytes_at, of_inputs[:, e], 256) for e in range(EMBED)], 1)
    return [of_embed, of_filters, back.sum(axis=0), features.T @ error,
            np.array([error.sum()])]


def train_quality_model(texts: list[str | None], labels: list[int], epochs: int = 15,
                        batch: int = 32, rate: float = 0.004, seed: int = 7) -> QualityModel:
    """Fit the network by Adam on logistic loss.

    Without any labelled text the untrained unit answers 0.5 for every document.
    """
    random = np.random.default_rng(seed)
    model = QualityModel(
        random.normal(0, 0.5, (256, EMBED)).astype(np.float32),
        random.normal(0, (WIDTH * EMBED) ** -0.5, (WIDTH * EMBED, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), np.zeros(3 * FILTERS, np.float32),
        np.zeros(1, np.float32))
    coded = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
    labels = np.asarray(labels, np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parts()]
    steps, total = 0, max(1, epochs * -(-len(coded) // batch))
    for _ in range(epochs):
        order = random.permutation(len(coded))
        for i in range(0, len(coded), batch):
            rows = order[i:i + batch]
            offsets = np.concatenate([[0], np.cumsum([len(coded[r]) for r in rows])])
            chunks, first = _chunks(np.concatenate([coded[r] for r in rows]), offsets)
            steps += 1
            step = rate * (1 - steps / (total + 1))
            for part, grad, (m, v) in zip(model.parts(), _gradients(model, chunks, first,
                                                                    labels[rows]), moments):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad ** 2 - v)
                part -= step * (m / (1 - 0.9 ** steps)) / (
                    np.sqrt(v / (1 - 0.999 ** steps)) + 1e-7)
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, train_rows: int = 4000,
                      train_chars: int = 20000) -> QualityModel:
    """Train on at most ``train_rows`` labelled documents outside the held-out fold.

    The sample is the rows with the smallest hash of their id.  Documents of more than
    ``train_chars`` characters are left out of the training sample, which bounds its
    size; they are scored like all others.  Rows without an id or a label are not used.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    rows = (docs.where(F.coalesce(F.length("text"), F.lit(0)) <= train_chars)
            .select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "label").limit(2 * train_rows).collect())
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train_quality_model([r.text for r in rows], [int(r.label > 0) for r in rows])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, over its whole text.

    A null text counts as empty; repeated rows are each scored; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(shared.value, *utf8_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel,
                        threshold: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(shared.value, *utf8_bytes(batch.column(at)))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; predict 1 from a score of 0.3."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
