"""Toxicity of a text, also when its words are written to escape a filter.

A disguised word is read through a noisy channel: digits and signs may stand for letters
(``1d10t``), letters may be spaced out (``i d i o t``) or repeated (``idiooot``).  Every
reading is a path through a lattice of letters, and the Viterbi path under a character
trigram model of the corpus restores the word.

The restored words are scored by how toxic the labelled documents are that hold them or
their beginnings, and a document by its most toxic words, so that a few of them count in a
text of any length.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import text_blocks
from eventlake.sources.tables import read_table

TOXIC_FROM = 0.7
#: Letters that digits and signs can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Costs, as negative log-probabilities, of the ways to disguise a word.
LOOKALIKE, EXTRA_SIGN, REPEATED, NOT_REPEATED, NEW_WORD = 1.0, 4.0, 0.5, 1.0, 1.0
#: Characters that are decoded together; no word is longer.
LONGEST_SPAN = 64
#: Words whose toxicity a worker remembers; beyond them it forgets the later half.
KNOWN_WORDS = 200_000

#: Symbols of the character model: anything but a letter, a-z, U+00DF to U+00FF, other letters.
SYMBOLS = 61
_SPACED = re.compile(r"(?<!\S)[^\s](?: [^\s]){3,}(?!\S)")
_ENDING = re.compile(r"([^\w\s])\1\1+\Z")
_TRIPLE = re.compile(r"(.)\1\1")
_LETTER = re.compile(r"[^\W\d_]")
_OUTER = ".,;:?\"'#%&*)-_~`<>[]{}=/\\^«»“”„’"


def _symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - 96
    if "ß" <= char <= "ÿ" and char != "÷":
        return ord(char) - 0xDF + 27
    return SYMBOLS - 1 if char.isalpha() else 0


def _symbol_table() -> np.ndarray:
    return np.array([_symbol(chr(c).lower()[:1]) for c in range(0x3000)], np.int64)


def fit_characters(docs: DataFrame) -> np.ndarray:
    """Log-probability of each symbol after two others, over the whole texts of all
    documents.

    Tasks count where the texts are; only sums, one for each three symbols, are gathered.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, sums = _symbol_table(), np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                codes = np.frombuffer("  ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
                symbols = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], SYMBOLS - 1)
                sums += np.bincount((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:],
                                    minlength=SYMBOLS ** 3)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["triple", "n"])

    rows = docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).toArrow()
    counts = np.zeros(SYMBOLS ** 3)
    counts[rows[0].to_numpy()] = rows[1].to_numpy()
    triples = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = triples.sum(axis=0) + 0.1
    pairs /= pairs.sum(axis=1, keepdims=True)
    return np.log((triples + 5 * pairs) / (triples.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def restore(span: str, characters: list[list[list[float]]]) -> str:
    """The most likely text behind a disguised ``span`` in lower case.

    ``characters`` holds the log-probabilities of :func:`fit_characters`.
    """
    if len(span) > LONGEST_SPAN:
        return "".join(restore(span[i:i + LONGEST_SPAN], characters) for i in range(0, len(span), LONGEST_SPAN))
    # Best path for each pair of last symbols: its cost and its letters.
    paths = {(0, 0): (0.0, "")}
    before = ""
    for char in span:
        ways, skip = [], None
        if char in LOOKALIKES:
            ways, skip = [(letter, LOOKALIKE) for letter in LOOKALIKES[char]], EXTRA_SIGN
        elif char == " ":
            ways, skip = [(" ", NEW_WORD)], 0.0
        elif not _symbol(char):
            skip = 0.0
        else:
            ways = [(char, NOT_REPEATED if char == before else 0.0)]
            skip = REPEATED if char == before else None
        longer = {} if skip is None else {state: (cost + skip, text) for state, (cost, text) in paths.items()}
        for letter, price in ways:
            symbol = _symbol(letter)
            for (first, second), (cost, text) in paths.items():
                total = cost + price - characters[first][second][symbol]
                if total < longer.get((second, symbol), (np.inf,))[0]:
                    longer[second, symbol] = total, text + letter
        paths, before = longer, char
    return min((cost - characters[first][second][0], text) for (first, second), (cost, text) in paths.items())[1]


def restored_words(word: str, characters: list[list[list[float]]]) -> list[str]:
    """The plain words behind one word of a text (lower case, or several spaced letters)."""
    core = _ENDING.sub("", word.strip(_OUTER)).strip(_OUTER).rstrip("!(|")
    if core.isalpha() and not _TRIPLE.search(core) or not _LETTER.search(core):
        return [core]
    return restore(core, characters).split()


def text_words(text: str) -> set[str]:
    """The different words of a text in lower case, and its runs of spaced letters."""
    lowered = text.lower()
    return {*lowered.split(), *_SPACED.findall(lowered)}


def word_marks(word: str) -> list[str]:
    """A word, and the beginnings of five letters or more that longer words share with it."""
    return [f"{word}$", *(word[:n] for n in range(4, min(len(word), 24)))]


@dataclass
class ToxicityModel:
    """``characters`` (see :func:`fit_characters`), the log-odds of marks that toxic
    documents have, those of an unknown word, and the ``weights`` of a document's three
    most toxic words with an offset."""

    characters: np.ndarray
    marks: dict[str, float]
    unknown: float
    weights: np.ndarray


class WordToxicity:
    """Log-odds of words as they are written, remembered."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}
        self.characters = model.characters.tolist()

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        top = np.full((len(texts), 4), self.model.unknown)
        top[:, 3] = 1
        for row, text in enumerate(texts):
            words = text_words(text)
            for word in words.difference(self.known):
                self.known[word] = max((self.model.marks.get(mark, self.model.unknown)
                                        for plain in restored_words(word, self.characters)
                                        for mark in word_marks(plain)), default=self.model.unknown)
            best = sorted(map(self.known.__getitem__, words), reverse=True)[:3]
            top[row, :len(best)] = best
        return 1 / (1 + np.exp(-top @ self.model.weights))


def learned(doc_id: Column) -> Column:
    """Two documents in three, chosen by their id, are learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def _frequent_marks(documents: list[str]) -> dict[str, int]:
    """The marks that three documents or more have, with their number, from short marks to
    long ones: a beginning is only frequent if the one before it is."""
    found = {mark: n for mark, n in Counter(f"{w}$" for text in documents for w in text.split()).items() if n > 2}
    for size in range(4, 24):
        longer = Counter(mark for text in documents for mark in
                         {w[:size] for w in text.split() if len(w) > size and (size == 4 or w[:size - 1] in found)})
        found.update({mark: n for mark, n in longer.items() if n > 2})
    return found


def train_toxicity(words: list[str], labels: list[int], characters: np.ndarray) -> ToxicityModel:
    """Fit on the different restored words of each labelled document, parted by spaces.

    A mark's odds are those of the documents that hold it, drawn to the average.  Each
    training document is scored by the others' odds, so that the weights are not fitted to
    marks which only one document has.
    """
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.1) / (len(labels) + 1)
    toxic = _frequent_marks([text for text, label in zip(words, labels) if label])

    number = {mark: i for i, mark in enumerate(toxic)}
    with_label = np.fromiter(toxic.values(), float, len(toxic))

    def marks(text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the marks of a document's words, and where each word's begin."""
        found, starts = array("i"), array("i")
        for word in text.split():
            start = len(found)
            if f"{word}$" in number:
                found.append(number[f"{word}$"])
            for size in range(4, min(len(word), 24)):
                if word[:size] not in number:
                    break
                found.append(number[word[:size]])
            if len(found) > start:
                starts.append(start)
        return np.array(found, np.int32), np.array(starts, np.int32)

    def log_odds(toxic_documents: np.ndarray, documents: np.ndarray) -> np.ndarray:
        chance = (toxic_documents + share) / (documents + 1)
        return np.log(chance / (1 - chance)).clip(-4, 4)

    marks_of = list(map(marks, words))
    holders = np.zeros(len(toxic))
    for found, _ in marks_of:
        holders[np.unique(found)] += 1

    unknown = float(np.log(share / (1 - share)))
    top = np.full((len(labels), 4), unknown)
    top[:, 3] = 1
    for row, ((found, starts), label) in enumerate(zip(marks_of, labels)):
        if len(starts):
            values = log_odds(with_label[found] - label, holders[found] - 1)
            best = np.sort(np.maximum.reduceat(values, starts))[::-1][:3]
            top[row, :len(best)] = np.maximum(best, unknown)
    weights = np.zeros(4)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-top @ weights))
        slope = top.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((top.T * (chance * (1 - chance))) @ top + 0.1 * np.eye(4), slope)
    known = {mark: value for mark, value in zip(toxic, log_odds(with_label, holders).tolist()) if value > unknown}
    return ToxicityModel(characters, known, unknown, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = 12000,
                 train_chars: int = 20000) -> ToxicityModel:
    """Learn from at most ``train_rows`` labelled documents of the learning part.

    The sample is the rows with the smallest hash of their id; longer documents than
    ``train_chars`` characters are left out of it.  The character model covers all texts.
    """
    characters = fit_characters(docs)
    shared = docs.sparkSession.sparkContext.broadcast(characters)
    sample = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learned(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = shared.value.tolist()
        for batch in batches:
            words = [" ".join(sorted({plain for w in text_words(t or "") for plain in restored_words(w, symbols)}))
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.string())], ["label", "words"])

    rows = (docs.where(F.coalesce(F.length("text"), F.lit(0)) <= train_chars)
            .select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("label").cast("int"), "text")
            .mapInArrow(restored, "label int, words string").limit(2 * train_rows).collect())
    rows.sort()
    return train_toxicity([r.words for r in rows], [int(r.label > 0) for r in rows], characters)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, over its whole text.

    A null text counts as empty; repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordToxicity(shared.value)
        for batch in batches:
            scores = [np.zeros(0), *map(words.score, text_blocks(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; predict 1 from a score of 0.7."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", (~learned(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
