"""Benchmark passages inside documents, found despite small edits.

A benchmark item of m characters that occurs with at most e edits shares at least
m - q + 1 - q * e of its q-grams with the place where it occurs, and these lie on
diagonals (place in the document minus place in the item) that differ by e at most.
So shared q-grams are counted in overlapping bands of diagonals.  Bands that reach the
bound are aligned with the item, within the band, which gives the exact edit count.

Documents are only scanned: no shuffle, whatever their number.  The items' q-grams are
shared with all tasks in slices of bounded size, one scan for each slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources.tables import read_table

GRAM = 10
EDIT_RATE = 0.08
#: Characters of benchmark text that one scan looks for.
SLICE_CHARS = 8_000_000
#: Characters of documents looked at together.
BLOCK_CHARS = 1 << 17
#: Bands aligned together.
VERIFIED = 1024
#: Stands for what lies outside a document; no text holds it.
OUTSIDE = np.uint32(0xFFFFFFFF)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts with A-Z lower-cased and white space alike, and offsets."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").copy()
    codes[codes <= 32] = 32
    codes[(codes >= 65) & (codes <= 90)] += 32
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the GRAM characters from each position on."""
    if len(codes) < GRAM:
        return np.zeros(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    four = two[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + two[2:]
    eight = four[:-4] * np.uint64(0x165667B19E3779F9) + four[4:]
    ten = eight[:-2] * np.uint64(0x27D4EB2F165667C5) + two[8:]
    return (ten ^ (ten >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


@dataclass
class ItemIndex:
    """The q-grams of some benchmark items: ``grams`` sorted, and for gram g the entries
    ``first[g]`` to ``first[g + 1]`` of ``item`` and ``place``."""

    ids: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray
    shift: np.uint64

    @property
    def band(self) -> int:
        """Diagonals in the widest band, with room for the edits on both sides."""
        return int(4 * self.edits.max() + 3)


def index_items(ids: list[int], texts: list[str], edit_rate: float = EDIT_RATE) -> ItemIndex:
    codes, offsets = _codes(texts)
    sizes = np.diff(offsets)
    # The bound must stay above zero, which limits the edits of short items.
    edits = np.minimum((edit_rate * sizes).astype(np.int64), (sizes - GRAM) // GRAM).clip(0)
    grams = [_grams(codes[a:b]) for a, b in zip(offsets, offsets[1:])]
    item = np.repeat(np.arange(len(ids)), [len(g) for g in grams])
    place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
    flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    distinct, first = np.unique(flat[order], return_index=True)
    shift = np.uint64(64 - max(10, int(len(distinct) * 16).bit_length()))
    known = np.zeros(1 << int(64 - shift), bool)
    known[distinct >> shift] = True
    return ItemIndex(np.array(ids, np.int64), codes, offsets, edits,
                     sizes - GRAM + 1 - GRAM * edits, distinct, np.append(first, len(flat)),
                     item[order], place[order], known, shift)


def _candidates(index: ItemIndex, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Item and lowest diagonal of each band with enough shared q-grams."""
    grams = _grams(codes)
    at = np.flatnonzero(index.known[grams >> index.shift])
    place = np.minimum(np.searchsorted(index.grams, grams[at]), max(0, len(index.grams) - 1))
    hit = index.grams[place] == grams[at] if len(index.grams) else np.zeros(0, bool)
    at, place = at[hit], place[hit]
    counts = index.first[place + 1] - index.first[place]
    entry = np.repeat(index.first[place] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    item = index.item[entry]
    # The offset keeps diagonals positive: an item may start before the text.
    offset = int(np.diff(index.offsets).max(initial=0))
    diagonal = np.repeat(at, counts) - index.place[entry] + offset
    step = index.edits[item] + 1
    band = diagonal // step
    width = np.int64(len(codes) + 2 * offset + 2)
    key = item * width + band
    keys, seen = np.unique(np.concatenate([key, key[band > 0] - 1]), return_counts=True)
    item, band = keys // width, keys % width
    enough = seen >= index.needed[item]
    return item[enough], band[enough] * (index.edits[item[enough]] + 1) - offset


def _regions(index: ItemIndex, codes: np.ndarray, offsets: np.ndarray, item: np.ndarray,
             low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each band its text number, that text's length, the band's lowest diagonal in
    the text, and the characters that the band covers."""
    edits = index.edits[item]
    left = low - edits
    middle = np.clip(low + edits + np.diff(index.offsets)[item] // 2, 0, len(codes) - 1)
    doc = np.searchsorted(offsets, middle, side="right") - 1
    at = left[:, None] + np.arange(index.band + int(np.diff(index.offsets).max()))
    inside = (at >= offsets[doc][:, None]) & (at < offsets[doc + 1][:, None])
    covered = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], OUTSIDE)
    return doc, np.diff(offsets)[doc], left - offsets[doc], covered


def _align(index: ItemIndex, item: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edits of the best alignment of each item in its band, and the diagonals on which
    it starts and ends.

    All bands advance together through their items, a character at a time.  A cell holds
    its edits and, in its low bits, the diagonal that its alignment started on, so the
    smallest cell also tells where the match starts.
    """
    sizes, diagonals = np.diff(index.offsets)[item], np.arange(index.band)
    one = 1 << int(index.band).bit_length()
    cells, outer = np.tile(diagonals, (len(item), 1)), np.full((len(item), 1), 1 << 40)
    edits, start, stop = (np.zeros(len(item), np.int64) for _ in range(3))
    for row in range(int(sizes.max(initial=0))):
        here = index.codes[np.minimum(index.offsets[item] + row, len(index.codes) - 1)]
        cells = np.minimum(cells + one * (covered[:, row:row + index.band] != here[:, None]),
                           np.hstack([cells[:, 1:] + one, outer]))
        cells = np.minimum.accumulate(cells - one * diagonals, axis=1) + one * diagonals
        done = np.flatnonzero(sizes == row + 1)
        if len(done):
            stop[done] = cells[done].argmin(axis=1)
            best = cells[done, stop[done]]
            edits[done], start[done] = best // one, best % one
    return edits, start, stop


def find_items(index: ItemIndex, blocks: Iterable[tuple[int, list[str]]]
               ) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item id, start, end and edits of each place where an item occurs.

    ``blocks`` are lists of texts, each with the number of its first text.
    """
    found, held, waiting = {}, [], 0

    def verify() -> None:
        item, doc, size, left, covered = (np.concatenate(c) for c in zip(*held))
        edits, start, stop = _align(index, item, covered)
        ends = np.minimum(left + stop + np.diff(index.offsets)[item], size)
        for i in np.flatnonzero(edits <= index.edits[item]):
            key = int(doc[i]), int(index.ids[item[i]]), int(ends[i])
            place = int(edits[i]), max(0, int(left[i] + start[i]))
            found[key] = min(found.get(key, place), place)

    for first, texts in blocks:
        codes, offsets = _codes(texts)
        item, low = _candidates(index, codes)
        for at in range(0, len(item), VERIFIED):
            part = item[at:at + VERIFIED]
            doc, *rest = _regions(index, codes, offsets, part, low[at:at + VERIFIED])
            held.append((part, first + doc, *rest))
            waiting += len(part)
            if waiting >= VERIFIED:
                verify()
                held, waiting = [], 0
    if held:
        verify()
    # Neighbouring bands see the same place; the better alignment stands for both.
    last = None
    for (doc, item_id, stop), (edits, start) in sorted(found.items()):
        place = doc, item_id, start, stop, edits
        if last and last[:2] == place[:2] and start < last[3]:
            last = min(last, place, key=lambda x: x[4])
            continue
        if last:
            yield last
        last = place
    if last:
        yield last


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Row number of the first, and texts of about BLOCK_CHARS characters."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        used = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, used + BLOCK_CHARS)))
        yield at, [t or "" for t in texts.slice(at, stop - at).to_pylist()]
        at = stop


def _slices(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items, each of about SLICE_CHARS characters at most."""
    items = benchmark.select("item_id", "text").where(F.length("text") >= GRAM)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-total // SLICE_CHARS)
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number)
        rows = sorted((r.item_id if r.item_id is not None else -1, r.text)
                      for r in part.distinct().toLocalIterator())
        if rows:
            yield index_items(*map(list, zip(*rows)))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``stop`` (characters of the document) and
    ``edits`` of every place where a document holds a whole benchmark item.

    Up to 8 edits in 100 characters are allowed; letter case of A-Z and kinds of white
    space do not count.  Items of fewer than ten characters have no q-gram and are
    skipped, as are null texts.  Items without an id are reported as -1.
    """
    schema = "doc_id long, item_id long, start long, stop long, edits long"
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(find_items(shared.value, _blocks(batch.column(1))))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    ["doc_id", "item_id", "start", "stop", "edits"])

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        out = out.union(found)
    return out


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    at = docs.columns.index("text")
    for index in _slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                found = find_items(shared.value, _blocks(batch.column(at)))
                keep[[number for number, *_ in found]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in the documents where a benchmark item occurs."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))
