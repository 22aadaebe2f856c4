"""Language of a text, by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log-probabilities, n-gram buckets by languages, whose size
does not depend on the data.  A text is a sparse row of bucket counts; a batch of texts
is scored by summing the matrix rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import held_out
from eventlake.sources.tables import read_table

BUCKETS = 1 << 15
LONGEST_GRAM = 3
UNKNOWN = "und"
#: Characters of text counted or scored together.
BLOCK_CHARS = 1 << 19


@dataclass
class LanguageModel:
    """``languages``, and for each a column of ``gram_scores`` (BUCKETS rows) and a
    ``prior``, all as log-probabilities."""

    languages: list[str]
    gram_scores: np.ndarray
    prior: np.ndarray


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every n-gram of one to three characters, lower-cased.

    Each text is read as if spaces stood around it.
    """
    padded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
    # The two spaces behind a text keep its n-grams apart from the next text's.
    hashes, buckets = np.zeros(len(codes), np.uint32), []
    for size in range(LONGEST_GRAM):
        hashes = hashes[:len(codes) - size] * np.uint32(0x9E3779B1) + codes[size:] + np.uint32(size + 1)
        mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        buckets.append((mixed >> np.uint32(17)).astype(np.int64))
    return np.concatenate([owner[:len(b)] for b in buckets]), np.concatenate(buckets)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CHARS)))
        yield [t or "" for t in texts.slice(at, stop - at).to_pylist()]
        at = stop


def fit_language_model(docs: DataFrame, train_rows: int = 20000) -> LanguageModel:
    """Learn from about ``train_rows`` documents outside the held-out fold that have an
    id and a language, chosen by a hash of the id.

    n-grams are counted where the documents are; only their sums, one number for each
    bucket and language, are gathered.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    share = min(1.0, train_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), object)
            at = 0
            for texts in _blocks(batch.column(1)):
                owner, buckets = gram_buckets(texts)
                names, number = np.unique(languages[at:at + len(texts)].astype(str), return_inverse=True)
                at += len(texts)
                counts = np.bincount(number[owner] * BUCKETS + buckets,
                                     minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                texts_of = np.bincount(number)
                for i, name in enumerate(names.tolist()):
                    row = sums.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    row[:-1] += counts[i]
                    row[-1] += texts_of[i]
        for name, row in sums.items():
            filled = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled)), pa.array(filled.astype(np.int32)),
                 pa.array(row[filled])], ["lang", "bucket", "n"])

    rows = (sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.lang.unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows.bucket, np.searchsorted(languages, rows.lang)] = rows.n
    grams = counts[:-1] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(counts[-1] / max(1, counts[-1].sum())))


def classify(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Language of each text, and the probability that the model gives it."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    owner, buckets = gram_buckets(texts)
    scores = np.stack([np.bincount(owner, column[buckets], len(texts))
                       for column in np.ascontiguousarray(model.gram_scores.T)], 1) + model.prior
    best = scores.argmax(axis=1)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    found, sure = [model.languages[i] for i in best], 1 / odds.sum(axis=1)
    for i, text in enumerate(texts):
        if not _has_letter(text):
            found[i], sure[i] = UNKNOWN, 0.0
    return found, sure


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A null text, or one without any letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = [], [np.zeros(0)]
            for texts in _blocks(batch.column(1)):
                names, scores = classify(shared.value, texts)
                found += names
                sure.append(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(np.concatenate(sure))],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return predict_languages(docs, fit_language_model(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
