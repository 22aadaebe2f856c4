"""Removal of passages that repeat across documents, by suffix sorting.

A byte goes if some 50-byte string that covers it also starts in a document with a
smaller id.  Suffixes of a whole corpus do not fit one sort, so the corpus is cut into
pieces that can be sorted apart without losing a match:

1. Every 50-byte window has an *anchor*: the 16-byte string in it with the smallest
   hash.  Equal windows have equal anchors, so a window can only repeat where its
   anchor does.  Anchors are counted over all documents.
2. The windows around each anchor that several documents have form a short segment.
   Segments travel by anchor; copies of one segment in one block of documents travel
   once.
3. The segments of a task are joined into one text and its suffixes sorted in two
   stages: only suffixes smaller than their successor are sorted directly, the others
   follow by scanning the buckets in order.  Neighbours with a common prefix of
   50 bytes repeat, and the smallest document among them keeps its copy.
4. Each document drops the union of its repeated windows.

Documents are shuffled once, in blocks; all steps read that same shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.text import utf8_bytes
from eventlake.sources.tables import read_table

ANCHOR = 16
#: Anchors in more documents than this have their windows spread over many keys.
COMMON_ANCHOR = 1000
#: Bytes of segments sorted at a time.
SORT_BYTES = 2 << 20
#: Documents without an id come after all others.
LAST_ID = np.iinfo(np.int64).max

COPY, SHARED, COMMON = 0, 1, 2


# --- two-stage suffix sorting ------------------------------------------------------

def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a byte array, ordered by their first ``depth``
    bytes at least; a suffix that is a prefix of another comes first.

    A suffix is *small* if it is smaller than the one that starts a byte later.  Only
    small suffixes are compared with each other.  Every other suffix starts with a byte
    not below the next one, so its place follows from its successor's: scanning the
    buckets of first bytes in ascending order meets each successor before it.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int64)
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    grows = np.append(text[run_ends[1:]] > text[run_ends[:-1]], False)
    small = np.repeat(grows, np.diff(run_ends, prepend=-1))
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    prefixes = np.ndarray((size,), f"S{depth}", padded.data, strides=(1,))
    starts = np.flatnonzero(small)
    starts = starts[np.argsort(prefixes[starts], kind="stable")]
    edges = np.searchsorted(text[starts], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))
    order = []
    for byte in np.unique(text):
        # Runs of one byte: each pass places the suffixes one byte longer.
        level = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[(text[before] == byte) & ~small[before]]
        bucket.append(starts[edges[byte]:edges[byte + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~small[before]]
        firsts = text[before]
        before = before[np.argsort(firsts, kind="stable")]
        counts = np.bincount(firsts, minlength=256)
        ends = np.cumsum(counts)
        for target in np.flatnonzero(counts):
            induced[target].append(before[ends[target] - counts[target]:ends[target]])
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it,
    counted up to ``limit``; 0 for the first."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = np.ndarray((len(text) + limit,), "<u8", padded.data, strides=(1,))
    lengths = np.zeros(len(order), np.int64)
    open_pairs = np.arange(1, len(order))
    for at in range(0, limit, 8):
        differ = words[order[open_pairs] + at] ^ words[order[open_pairs - 1] + at]
        low = differ & (~differ + np.uint64(1))          # the lowest differing bit
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1)).astype(np.int64) // 8)
        lengths[open_pairs] += equal
        open_pairs = open_pairs[equal == 8]
    return np.minimum(lengths, limit)


# --- anchors -----------------------------------------------------------------------

def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of 48 bits of the ANCHOR bytes from each position on.

    Collisions only cost needless comparisons, and short hashes travel cheaper.
    """
    hashes, factor, width = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes >> np.uint64(16)


def _runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor hash: first window, window after the last, hash."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest, width, span = _string_hashes(data), 1, length - ANCHOR + 1
    total = len(lowest) - span + 1
    while width * 2 <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:total], lowest[span - width:span - width + total])
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    return starts, np.append(starts[1:], total), lowest[starts]


def _block(table: pa.Table, copies: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Id and bytes of each document of a block that is not a copy, smallest id first."""
    ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
    data, offsets = utf8_bytes(table.column("text"))
    copy = np.isin(ids, copies)
    for i in np.argsort(ids, kind="stable"):
        if not copy[i]:
            yield int(ids[i]), data[offsets[i]:offsets[i + 1]]


def _notes(table: pa.Table, *kinds: int) -> np.ndarray:
    held = np.isin(table.column("kind").to_numpy(), kinds)
    return np.sort(table.column("value").to_numpy()[held])


def _spread(anchor: int, start: int, end: int, data: np.ndarray,
            length: int) -> Iterator[tuple[int, int, int]]:
    """Cut a common anchor's windows into groups of four, keyed by what all four share.

    Surroundings that differ then part before the sort, however many documents hold
    the anchor.  Groups are counted from the first place of the anchor in a window.
    """
    hashes = _string_hashes(data[start:end + length - 1])
    for at in (np.flatnonzero(hashes == np.uint64(anchor)) + start).tolist():
        while start < min(end, at + 1):
            group = (at - start) // 4
            stop = min(end, at - group * 4 + 1)
            core = data[at - group * 4:at - group * 4 - 3 + length].tobytes()
            yield anchor ^ (zlib.crc32(core) << 16) ^ group, start, stop
            start = stop


# --- the operator ------------------------------------------------------------------

def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cut every passage of ``length`` bytes or more that an earlier document also has.

    Returns ``doc_id``, ``rest`` (a struct of the other columns, whatever their names),
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs).  A null text is empty.  Documents without an id count as later than
    all others.  Rows with one id are taken for one document: they do not repeat each
    other, and a repeat found in one is cut from all.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.struct(*rest, F.lit(None).cast("int").alias("_")).alias("rest"))
    block = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(LAST_ID))), F.lit(blocks)).cast("int")
    texts = docs.withColumn("block", block).groupBy("block")

    # Exact copies: all but the first are repeats from end to end.
    digests = docs.where(F.length("text") > 0).select("doc_id", F.sha2("text", 256).alias("sha"))
    first = (digests.groupBy("sha").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    copies = (digests.join(first, "sha").where("doc_id > first")
              .select(block.alias("block"), F.lit(COPY).alias("kind"),
                      F.col("doc_id").alias("value")).distinct())

    def anchors(key, table: pa.Table, notes: pa.Table) -> pa.Table:
        found = [np.unique(_runs(data, length)[2])
                 for _, data in _block(table, _notes(notes, COPY))]
        values, counts = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]),
                                   return_counts=True)
        return pa.table({"anchor": values.view(np.int64),
                         "block": np.full(len(values), key[0].as_py() if key else 0, np.int32),
                         "docs": counts.astype(np.int32)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [[c.to_numpy() for c in b.columns] for b in batches]
        if not table:
            return
        anchor, at, counts = (np.concatenate(c) for c in zip(*table))
        order = np.argsort(anchor)
        anchor, at, counts = anchor[order], at[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        total = np.repeat(np.add.reduceat(counts, starts),
                          np.diff(np.append(starts, len(anchor))))
        held = total > 1
        kind = np.where(total > COMMON_ANCHOR, COMMON, SHARED)[held]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[held]), pa.array(kind.astype(np.int32)), pa.array(anchor[held])],
            ["block", "kind", "value"])

    def segments(key, table: pa.Table, notes: pa.Table) -> pa.Table:
        common = _notes(notes, COMMON).view(np.uint64)
        several = np.sort(_notes(notes, SHARED, COMMON).view(np.uint64))
        first: dict[bytes, int] = {}
        keys, ids, offsets, windows, bodies, more = [], [], [], [], [], []
        for doc, data in _block(table, _notes(notes, COPY)):
            starts, ends, found = _runs(data, length)
            if not len(several) or not len(found):
                continue
            place = np.minimum(np.searchsorted(several, found), len(several) - 1)
            held = several[place] == found
            text = data.tobytes()
            often = np.isin(found[held], common)
            pieces, mine = [], {}
            for start, end, anchor, many in zip(starts[held].tolist(), ends[held].tolist(),
                                                found[held].tolist(), often.tolist()):
                if many:
                    pieces += _spread(anchor, start, end, data, length)
                else:
                    pieces.append((anchor, start, end))
            for anchor, start, end in pieces:
                body = text[start:end + length - 1]
                # A smaller document of this block already sends the same segment.
                again = first.setdefault(body, doc) < doc
                if again and bodies and bodies[-1] is None and (
                        ids[-1] == doc and offsets[-1] + windows[-1] == start):
                    windows[-1] += end - start
                    continue
                # What a document says many times is sent once, with all its places.
                if not again and mine.setdefault(body, len(keys)) < len(keys):
                    more[mine[body]].append(start)
                    continue
                keys.append(abs(doc) if again else anchor)
                ids.append(doc)
                offsets.append(start)
                windows.append(end - start)
                bodies.append(None if again else body)
                more.append([])
        return pa.table({"key": np.array(keys, np.uint64).view(np.int64),
                         "doc_id": np.array(ids, np.int64), "start": np.array(offsets, np.int64),
                         "windows": np.array(windows, np.int32),
                         "body": pa.array(bodies, pa.binary()),
                         "more": pa.array([np.array(m, "<i8").tobytes() if m else None for m in more], pa.binary())})

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            yield from _repeated_windows(table, length, blocks).to_batches()

    def cut(key, table: pa.Table, runs: pa.Table) -> pa.Table:
        return _cut(table, runs, length)

    notes = "block int, kind int, value long"
    anchor_rows = texts.cogroup(copies.groupBy("block")).applyInArrow(
        anchors, "anchor long, block int, docs int")
    several = anchor_rows.repartition("anchor").mapInArrow(shared, notes)
    found = texts.cogroup(copies.union(several).groupBy("block")).applyInArrow(
        segments, "key long, doc_id long, start long, windows int, body binary, more binary")
    runs = (found.repartition("key").sortWithinPartitions("key")
            .mapInArrow(repeated, "doc_id long, start long, stop long")
            .select(block.alias("block"), "doc_id", "start", "stop"))
    whole = copies.select("block", F.col("value").alias("doc_id"), F.lit(0).cast("long").alias("start"),
                          F.lit(LAST_ID).alias("stop"))
    return texts.cogroup(runs.union(whole).groupBy("block")).applyInArrow(
        cut, f"doc_id long, rest {docs.schema['rest'].dataType.simpleString()}, kept binary, "
             "n_bytes long, n_removed long, n_spans long")


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in tables of about SORT_BYTES that never part a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > SORT_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column("key").to_numpy()
            edge = int(np.searchsorted(keys, keys[-1]))
            if edge:
                yield table.slice(0, edge)
                held = table.slice(edge).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _repeated_windows(table: pa.Table, length: int, blocks: int) -> pa.Table:
    """Byte ranges of the windows that a document with a smaller id also has."""
    ids, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    windows = table.column("windows").to_numpy().astype(np.int64)
    sent = table.column("body").is_valid().to_numpy()
    out = [(ids[~sent], starts[~sent], starts[~sent] + windows[~sent] + length - 1)]
    if sent.any():
        text, edges = utf8_bytes(table.column("body").filter(pa.array(sent)))
        ids, starts, windows = ids[sent], starts[sent], windows[sent]
        owner = np.repeat(np.arange(len(ids)), np.diff(edges))
        order = sort_suffixes(text, length)
        inside = np.arange(len(text)) - edges[owner] < windows[owner]
        order = order[inside[order]]
        new = common_prefixes(text, order, length) < length
        groups = np.flatnonzero(new)
        smallest = np.minimum.reduceat(ids[owner[order]], groups)
        again = np.zeros(len(text) + 1, bool)
        again[order] = smallest[np.cumsum(new) - 1] < ids[owner[order]]
        # Windows of one segment that follow each other give one range; the bytes
        # between the windows of two segments are never marked.
        begin = np.flatnonzero(again[:-1] & ~np.concatenate([[False], again[:-2]]))
        end = np.flatnonzero(again[:-1] & ~again[1:])
        of = owner[begin]
        begin, end = begin - edges[of], end - edges[of] + length
        out.append((ids[of], begin + starts[of], end + starts[of]))
        # The same ranges at the other places of a segment in its document.
        places, first = utf8_bytes(table.column("more").filter(pa.array(sent)))
        places, first = places.view("<i8"), first // 8
        times = np.diff(first)[of]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        of, begin, end = (np.repeat(values, times) for values in (of, begin, end))
        at = places[first[of] + nth]
        out.append((ids[of], begin + at, end + at))
    return pa.table(dict(zip(("doc_id", "start", "stop"), map(np.concatenate, zip(*out)))))


def _cut(table: pa.Table, runs: pa.Table, length: int) -> pa.Table:
    ids = table.column("doc_id").fill_null(LAST_ID).to_numpy()
    data, offsets = utf8_bytes(table.column("text"))
    of = runs.column("doc_id").to_numpy()
    order = np.argsort(of, kind="stable")
    of = of[order]
    begins, ends = (runs.column(c).to_numpy()[order] for c in ("start", "stop"))
    kept, removed, spans = [], [], []
    for i, doc in enumerate(ids):
        text = data[offsets[i]:offsets[i + 1]]
        a, b = np.searchsorted(of, [doc, doc + 1] if doc < LAST_ID else [doc, doc])
        if doc == LAST_ID:
            b = len(of)
        if a == b or len(text) < length:
            kept.append(text.tobytes())
            removed.append(0)
            spans.append(0)
            continue
        depth = np.zeros(len(text) + 1, np.int64)
        np.add.at(depth, np.minimum(begins[a:b], len(text)), 1)
        np.add.at(depth, np.minimum(ends[a:b], len(text)), -1)
        gone = np.cumsum(depth)[:-1] > 0
        kept.append(text[~gone].tobytes())
        removed.append(int(gone.sum()))
        spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
    rest = table.column("rest")
    nullable = pa.struct([f.with_nullable(True) for f in rest.type])
    return pa.table({"doc_id": table.column("doc_id"), "rest": rest.cast(nullable),
                     "kept": pa.array(kept, pa.binary()), "n_bytes": np.diff(offsets),
                     "n_removed": np.array(removed, np.int64), "n_spans": np.array(spans, np.int64)})


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts, all columns kept.

    Characters that a cut leaves incomplete are dropped.  A document of which nothing
    is left goes; one that was empty before stays.
    """
    out = remove_repeats(docs)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return (out.where("n_removed < n_bytes or n_bytes = 0")
            .select([columns[c].cast(docs.schema[c].dataType).alias(c) if c in columns
                     else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes seen before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
