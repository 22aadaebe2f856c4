"""Documents packed into training sequences of fixed length, with proven bin counts.

Only documents longer than a sequence are cut.  Pieces are dealt over groups, and each
group packs its own by best-fit decreasing: the longest piece first, each into the
fullest sequence that still takes it.  Dual feasible functions then give a number of
sequences below which no packing of the group can go.

A group that meets its bound keeps all sequences but the emptiest.  A group with a gap
keeps only full ones.  The sequences left over from all groups are exchanged, and their
pieces packed again where that takes fewer sequences.  This goes on until one group
remains or a round saves no sequence.  Only lengths travel, never texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.tokens import WordTokens, tokenizer_json
from eventlake.session import written
from eventlake.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces that one group packs.
GROUP_PIECES = 50_000

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    # Open sequences by free space; bit f of ``spaces`` is set if some have f left.
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, number = capacity, count
            count += 1
        bins[at], offsets[at] = number, capacity - space
        left = space - length
        free[left].append(number)
        spaces |= 1 << left
    return bins, offsets


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of sequences, from two families of dual feasible
    functions: whatever fits into one sequence has function values of at most the
    capacity in all."""
    if not len(lengths):
        return 0
    sizes = np.bincount(lengths, minlength=capacity + 1)
    values = np.arange(capacity + 1)
    total = np.append(0, np.cumsum(sizes * values))
    count = np.append(0, np.cumsum(sizes))
    # Rounds lengths above capacity - k up to the capacity, and those below k down to 0.
    k = np.arange(capacity // 2 + 1)
    rounded = (count[-1] - count[capacity - k + 1]) * capacity + total[capacity - k + 1] - total[k]
    bound = -(-int(rounded.max()) // capacity)
    # Counts how many k-th parts of a sequence a length surely exceeds.
    for k in range(1, 31):
        whole = (k + 1) * values % capacity == 0
        stepped = np.where(whole, k * values, (k + 1) * values // capacity * capacity)
        bound = max(bound, -(-int((sizes * stepped).sum()) // (k * capacity)))
    return bound


def document_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                    with_ids: bool = False) -> DataFrame:
    """Each document's token ids with an end token, cut only beyond ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, and the
    ``ids`` as little-endian 32-bit integers if asked for.  A null text is empty and
    still has its end token.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.of(definition.value)
        for batch in batches:
            rows, parts = [], []
            for at, ids in enumerate(words.encode_column(batch.column(1))):
                ids += end
                for number, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((at, number, start // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        parts.append(part)
            at, number, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = {"doc_id": batch.column(0).take(pa.array(at)),
                       "piece": pa.array(number.astype(np.int32)), "start": pa.array(start),
                       "length": pa.array(length), "ids_crc32": pa.array(crc)}
            if with_ids:
                columns["ids"] = pa.array(parts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECE + (", ids binary" if with_ids else ""))


def _group_packer(capacity: int, turn: int, last: bool) -> Callable:
    """Packs one group; ``kept`` marks the sequences that stay as they are.  After the
    first turn the pieces come in sequences, which are used again unless fewer do."""

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if turn:
            earlier, places = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)
            if len(earlier) <= bins.max() + 1:
                bins, offsets = places, table.column("offset").to_numpy()
            table = table.drop_columns(["sequence_id", "offset"])
        used = np.bincount(bins, lengths).astype(np.int64)
        gap = len(used) > fewest_sequences(lengths, capacity)
        kept = np.ones(len(used), bool)
        if not last:
            kept = used == capacity if gap else np.arange(len(used)) != used.argmin()
        number = (turn << 48) + (key[0].as_py() << 24) + bins
        return (table.drop_columns(["group"])
                .append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offsets))
                .append_column("kept", pa.array(kept[bins])))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, in as few sequences as
    best-fit decreasing finds.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are kept, and
    should be few and short, as they travel with it.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left, dealt_by = written(pieces, "pieces"), pieces.columns
    done, before, turn = None, None, 0
    count = left.count()
    while True:
        groups = max(1, -(-count // GROUP_PIECES))
        dealt = left.withColumn("group", F.pmod(F.xxhash64(*dealt_by, F.lit(turn)), F.lit(groups)))
        packed = written(dealt.groupBy("group").applyInArrow(
            _group_packer(capacity, turn, groups == 1), f"{fields}, sequence_id long, offset long, kept boolean"), "pieces")
        # Each sequence has one piece at offset 0.
        sequences, sequences_left, count = packed.agg(
            *(F.count_if(F.expr(c)) for c in ("offset = 0", "offset = 0 and not kept", "not kept"))).first()
        last = groups == 1 or sequences == before
        closed = (packed if last else packed.where("kept")).drop("kept")
        done = closed if done is None else done.union(closed)
        if last:
            return done
        left, dealt_by = packed.where("not kept").drop("kept"), ["sequence_id"]
        before, turn = sequences_left, turn + 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """All documents in sequences of at most ``capacity`` tokens: one row for each piece,
    with its place.  Its token ids, if wanted, are joined to it after the packing."""
    pieces = document_pieces(docs, tokenizer, capacity, with_ids)
    if not with_ids:
        return pack_pieces(pieces, capacity)
    pieces = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select("row", "length"), capacity)
    return pieces.join(places.drop("length"), "row").drop("row")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
