"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints with each other is out of the question, and cutting them
into one segment more than the allowed bits gives short, crowded keys.  Here a
fingerprint is cut into two halves only.  Of three differing bits one half holds at
most one, so each half is indexed under variants that leave out one bit: 32 variants a
half, each still 31 bits long.  Fingerprints that agree on a variant are compared in
full, and links become connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventlake.llm.text import utf8_bytes
from eventlake.operators.components import connected_components
from eventlake.session import written
from eventlake.sources.tables import read_table

SEED = 42
#: Fingerprints under one key beyond which they are parted further before comparison.
CROWDED = 512


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for nodes 0 to size - 1."""
    root = np.arange(size)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root = above
    return root


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of the text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are what ASCII white space separates.  A bit is set
    if more than half of the shingles' XXH64 hashes have it.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(min(words, len(tokens))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (a signed long) of each whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            found = np.array([fingerprint(data[a:b].tobytes(), words)
                              for a, b in zip(offsets, offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


def _close_pairs(keys: np.ndarray, values: np.ndarray, bits: int,
                 split: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of values under one key that differ in at most ``bits`` bits."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    sizes = np.diff(np.append(starts, len(order)))
    crowded = np.repeat(sizes > CROWDED, sizes) & split
    if crowded.any():
        # Of the other half's four bytes one is equal in both, as at most three differ.
        rows = order[crowded]
        group = np.repeat(np.arange(len(sizes)), sizes)[crowded]
        other = np.where(keys[rows] >> 37 & 1, 0, 32)
        for byte in range(4):
            part = (values[rows] >> (other + 8 * byte).astype(np.uint64)) & np.uint64(255)
            for a, b in _close_pairs(group * 256 + part.astype(np.int64), values[rows], bits, False):
                yield rows[a], rows[b]
    left = np.flatnonzero(~crowded)
    last = np.repeat(starts + sizes, sizes)
    step = 1
    while len(left := left[left + step < last[left]]):
        a, b = order[left], order[left + step]
        close = np.bitwise_count(values[a] ^ values[b]) <= bits
        yield a[close], b[close]
        step += 1


def link_fingerprints(found: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs ``left``, ``right`` that connect all distinct values of ``fingerprint``
    within ``bits`` bits of each other.

    A task returns a spanning forest of the links it finds, not every pair of a group.
    """
    if not 0 <= bits <= 3:
        raise ValueError("two halves with one free bit each find at most 3 differing bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        keys, values = (np.concatenate(c) for c in zip(*parts))
        distinct, at = np.unique(values, return_inverse=True)
        root, left, right, held = np.arange(len(distinct)), [], [], 0
        for a, b in chain(_close_pairs(keys, values.view(np.uint64), bits), [(None, None)]):
            if a is not None:
                left.append(at[a])
                right.append(at[b])
                held += len(a)
            if left and (a is None or held > 1 << 20):
                root = local_components(len(distinct), root[np.concatenate(left)],
                                        root[np.concatenate(right)])[root]
                left, right, held = [], [], 0
        moved = np.flatnonzero(root != np.arange(len(distinct)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct[moved]), pa.array(distinct[root[moved]])], ["left", "right"])

    half = "shiftrightunsigned(fingerprint, 32 * half) & 4294967295"
    variants = (found.select("fingerprint").distinct()
                .withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
                .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(31))))
                .selectExpr(f"({half}) & ~shiftleft(1L, bit) | shiftleft(bit + 32L * half, 32) as key",
                            "fingerprint"))
    return variants.repartition("key").mapInArrow(link, "left long, right long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that can be
    reached over links between fingerprints of at most ``bits`` differing bits.

    A null text is an empty one, and empty texts are duplicates of each other.  Rows
    without an id count for links, and belong to the component of their fingerprint.
    """
    found = written(fingerprints(docs, words), "fingerprints")
    roots = connected_components(link_fingerprints(found, bits))
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = (first.join(roots, first.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    joined = written(joined, "fingerprints")
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    components = joined.join(smallest, "root").select("fingerprint", "component_id")
    return found.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The documents with the smallest id of their component, all columns kept.

    Rows without an id stay: no other row could stand for them by name.
    """
    dropped = (near_duplicates(docs, words, bits).where("doc_id <> component_id")
               .select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, fingerprints as 16 hex digits."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
