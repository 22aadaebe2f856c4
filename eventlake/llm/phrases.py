"""Phrases whose words occur together more often than apart, per language.

Phrases are counted by dynamic itemset counting.  The texts are dealt into shards that are
scanned in a cycle.  Single words are counted from the first scan on; a longer phrase is
counted from the scan after both phrases that it is made of (without its last, and without
its first word) have reached the threshold, and until each shard was scanned once since.
So all lengths are counted side by side, every count that is kept is exact, and hopeless
phrases are never counted.

Tasks know the phrases above the threshold by a table of hash buckets of fixed size, which
holds the scan from which on each bucket counts.  Two phrases in one bucket only make a
few more phrases be counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.text import text_blocks
from eventlake.session import new_workspace, written
from eventlake.sources.tables import read_table

LONGEST = 4
NEVER = np.iinfo(np.uint8).max
#: Bytes of text that are counted together before phrases are written as text.
BLOCK_BYTES = 1 << 23

#: Lower-cases A-Z, reads a tab as a space, and ends a piece at punctuation and line ends.
_TO_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz ,,,,,,,,,")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def split_words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as numbers, and the words that they stand for.

    Number -1 stands between pieces, which no phrase crosses.
    """
    pieces = ",".join(texts).encode().translate(_TO_PIECES).replace(b",", b" , ").decode()
    words = pc.ascii_split_whitespace(pa.array([pieces], pa.large_string())).flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    numbers[numbers == coded.dictionary.index(",").as_py()] = -1
    return numbers, coded.dictionary.cast(pa.string())


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    return hashes ^ pd.util.hash_array(np.array([lang], object), categorize=False)


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(32))) * _MIX) >> np.uint64(64 - bits)


def _count_block(lang: str, texts: list[str], since: np.ndarray, scan: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases in one block of texts that this scan counts."""
    numbers, words = split_words(texts)
    # hashes[i] is the hash of the phrase of the current length that starts at word i.
    single = np.append(_word_hashes(lang, words), np.uint64(0))[numbers]
    if scan < shards:
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([""]), pa.array([0], pa.int16()), pa.array([int((numbers >= 0).sum())])],
            ["lang", "phrase", "since", "n"])
    hashes, inside = single, numbers >= 0
    for length in range(1, LONGEST + 1):
        if length == 1:
            at = np.flatnonzero(inside) if scan < shards else np.zeros(0, np.int64)
            start = np.zeros(len(at), np.uint8)
        else:
            inside = inside[:-1] & (numbers[length - 1:] >= 0)
            parts = since[_buckets(hashes, len(since).bit_length() - 1)]
            starts = np.maximum(parts[:-1], parts[1:])
            hashes = hashes[:-1] * _STEP + single[length - 1:]
            at = np.flatnonzero(inside & (starts <= scan) & (starts.astype(np.int64) + shards > scan))
            start = starts[at]
        if len(at) == 0:
            continue
        phrase, different = numbers[at], len(words)
        for i in range(1, length):
            if different * len(words) >= 1 << 62:
                found, phrase = np.unique(phrase, return_inverse=True)
                different = len(found)
            phrase, different = phrase * len(words) + numbers[at + i], different * len(words)
        _, first, n = np.unique(phrase, return_index=True, return_counts=True)
        texts_of = [words.take(pa.array(numbers[at[first] + i])) for i in range(length)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(first)), pc.binary_join_element_wise(*texts_of, " "),
             pa.array(start[first].astype(np.int16)), pa.array(n)], ["lang", "phrase", "since", "n"])


def _scan(shard: DataFrame, since: np.ndarray, scan: int, shards: int) -> DataFrame:
    shared = shard.sparkSession.sparkContext.broadcast(since)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                mine = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for texts in text_blocks(mine, BLOCK_BYTES):
                    yield from _count_block(lang, texts, shared.value, scan, shards)

    return shard.select("lang", "text").mapInArrow(count, "lang string, phrase string, since short, n long")


def _buckets_of(phrases: DataFrame, bits: int) -> np.ndarray:
    """The buckets of phrases; there are never more than the table has."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                mine = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                parts = pc.split_pattern(mine, " ")
                words = parts.flatten().dictionary_encode()
                single = _word_hashes(lang, words.dictionary)[words.indices.to_numpy()]
                at, lengths = np.asarray(parts.offsets)[:-1], pc.list_value_length(parts).to_numpy()
                hashes = single[at]
                for i in range(1, LONGEST):
                    longer = np.flatnonzero(lengths > i)
                    hashes[longer] = hashes[longer] * _STEP + single[at[longer] + i]
                yield pa.RecordBatch.from_arrays([pa.array(_buckets(hashes, bits).astype(np.int32))], ["bucket"])

    return phrases.select("lang", "phrase").mapInArrow(hashed, "bucket int").distinct().toArrow()["bucket"].to_numpy()


def count_phrases(docs: DataFrame, threshold: int = 30, shards: int = 2, bucket_bits: int = 23) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``n`` of all phrases of up to four words that
    occur at least ``threshold`` times.  The empty phrase has the number of all words.

    Tasks hold a table of 2 to the power of ``bucket_bits`` bytes.

    A null text is empty, and documents without a language count as ``und``.  Repeated
    rows each count.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_workspace(spark, "phrase_shards")
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                 (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)

    since = np.full(1 << bucket_bits, NEVER, np.uint8)
    still_open, closed, scan, last = None, [], 0, 0
    while scan < last + shards:
        counts = _scan(texts.where(F.col("shard") == scan % shards), since, scan, shards)
        if still_open is not None:
            counts = counts.unionByName(still_open)
        ends = F.col("since") + shards - 1
        frequent = (F.col("n") >= threshold) | (F.col("phrase") == "")
        counts = written(counts.groupBy("lang", "phrase", "since").agg(F.sum("n").alias("n"))
                         .where(frequent | (ends > scan)), "phrase_counts")
        closed.append(counts.where(ends == scan))
        still_open = counts.where(ends > scan)
        # Phrases above the threshold count from the next scan on, if they did not before.
        parts = counts.where((F.col("n") >= threshold) & (F.size(F.split("phrase", " ")) < LONGEST))
        buckets = _buckets_of(parts, bucket_bits)
        new = buckets[since[buckets] == NEVER]
        scan += 1
        if len(new):
            since[new], last = scan, scan
    return reduce(DataFrame.unionByName, closed).select("lang", "phrase", "n")


def rank_collocations(counts: DataFrame, threshold: int = 30, longest_list: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most, with ``rank``.

    A phrase that occurs ``a`` times is cut where its two parts, with ``l`` and ``r``
    occurrences, make the lowest ``score``: 2,000,000 a / (l + r), rounded down.  A phrase
    is left out if one longer phrase makes up at least 80 % of its occurrences.
    """
    words = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    known = written(counts.where((F.col("n") >= threshold) & (F.col("phrase") != "")), "known_phrases")
    phrases = known.where(F.contains("phrase", F.lit(" "))).select(
        "lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def joined(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    size = F.size("w")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
        joined(F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = "decimal(38,0)"
    score = F.expr(f"cast(a as {wide}) * 2000000 div (cast(l as {wide}) + cast(r as {wide}))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).select(
        "lang", F.col("a").alias("longer"), "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "longer", "w", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    covered = inner.select("lang", "longer", joined(F.col("start"), F.col("length")).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * 80))

    order = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    # Best of each part first, so that no task orders all phrases of a language.
    best = (kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= longest_list)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= longest_list))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r",
                                           F.col("words").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the stored documents."""
    return rank_collocations(count_phrases(read_table(spark, tables_dir, "documents")))
