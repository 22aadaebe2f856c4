"""Alignment of two tokenizers over the same texts.

Both token sequences tile the bytes of a text.  All tokens of both sides are sorted by
their start; wherever a start reaches the highest end so far, a new group begins, which
is where both tokenizers end a token.  Within a group the tokens overlap in a staircase,
and each overlap of an A and a B token is one link.

What a link is worth depends on how often its pair of ids is linked in the whole corpus:
pairs are counted from the written alignment and then looked up in slices of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventlake.llm.text import text_blocks
from eventlake.session import written
from eventlake.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte tokenizer parts a text before it merges bytes.
BYTE_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are aligned together.
PART_CHARS = 1 << 19
#: Pairs of ids that are sent to the tasks at once.
SLICE_PAIRS = 2_000_000
#: A link's pair of ids as one number: the A id times this, plus the B id.
PAIR_BASE = 1 << 31

_WORD_END = re.compile(r"\S (?=\S)")
# What follows an id in the written form: a token of the same side, the group's B tokens,
# the next group, or nothing.
_MARKS = (b",", b"|", b";", b"")


def coalesce_spans(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two tilings of the same bytes, given by their tokens' ends.

    Returns the group number of every A and of every B token, and for every link the
    position of its A and of its B token.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([np.append(0, a_ends)[:-1], np.append(0, b_ends)[:-1]])
    side = np.repeat([0, 1], [len(a_ends), len(b_ends)])
    order = np.lexsort((side, starts))
    starts, sides = starts[order], side[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    # A token that does not open its group overlaps the last token of the other side.
    place = np.arange(len(order))
    last = [np.maximum.accumulate(np.where(sides == s, place, -1)) for s in (0, 1)]
    later = np.flatnonzero(~opens)
    other = np.where(sides[later] == 0, last[1][later], last[0][later])
    pair = np.sort(np.stack([order[later], order[other]]), axis=0)
    return group[:len(a_ends)], group[len(a_ends):], pair[0], pair[1] - len(a_ends)


class TokenAligner:
    """Aligned token ids of a byte-level tokenizer (A) and a piece tokenizer (B).

    B puts a space before every text, so A reads one too.
    """

    _by_definition: dict[int, TokenAligner] = {}

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.a = Encoding("bytes", pat_str=BYTE_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.space = self.b.piece_to_id("▁")
        a_bytes = sorted(ranks, key=ranks.get)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, side))) for side in (a_bytes, self.b_bytes))
        self.items = [b"%d%s" % (i, mark) for i in range(max(len(a_bytes), len(self.b_bytes))) for mark in _MARKS]

    @classmethod
    def of(cls, definitions: tuple[bytes, bytes]) -> TokenAligner:
        """One for all tasks that a Python worker runs."""
        key = hash(definitions)
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(*definitions)
        return cls._by_definition[key]

    def align(self, texts: list[str]) -> Iterator[tuple[bytes, np.ndarray, int] | None]:
        """Written groups, links and the number of A tokens of each text; None for one
        that has no tokens or whose tokens do not give back its bytes."""
        coded = list(map(self._encode, texts))
        whole = [ids for ids in coded if ids]
        if not whole:
            yield from coded
            return
        a, b = (np.concatenate(side) for side in zip(*whole))
        a_group, b_group, a_link, b_link = coalesce_spans(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        links = a[a_link].astype(np.int64) * PAIR_BASE + b[b_link]
        a_stop, b_stop = (np.cumsum([len(ids[side]) for ids in whole]) for side in (0, 1))
        link_stop = np.searchsorted(a_link, a_stop)
        # Items in written order: by group, A before B.
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        item = np.empty(len(a) + len(b), np.int64)
        item[a_place], item[b_place] = a * 4, b * 4
        last = np.flatnonzero(np.diff(a_group, append=-1))
        item[a_place[last]] += 1
        item[b_place[np.flatnonzero(np.diff(b_group, append=-1))]] += 2
        item[a_stop + b_stop - 1] += 1
        items = list(map(self.items.__getitem__, item.tolist()))
        ends = zip((a_stop + b_stop).tolist(), link_stop.tolist(), a_stop.tolist())
        item_at = link_at = a_at = 0
        for ids in coded:
            if not ids:
                yield None
                continue
            item_to, link_to, a_to = next(ends)
            yield b"".join(items[item_at:item_to]), links[link_at:link_to], a_to - a_at
            item_at, link_at, a_at = item_to, link_to, a_to

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        b = self.b.encode(text) or [self.space]
        raw = f" {text}"
        if b"".join(map(self.b_bytes.__getitem__, b)) != raw.encode():
            return None
        return np.array(self.a.encode_ordinary(raw)), np.array(b)


def _parts(text: str) -> Iterator[str]:
    """A long text in parts, cut only at spaces that follow a visible character, where
    both tokenizers end a token.  Each part leaves out the space before it."""
    at = 0
    while len(text) - at > PART_CHARS:
        cut = _WORD_END.search(text, at + PART_CHARS)
        if not cut:
            break
        yield text[at:cut.start() + 1]
        at = cut.end()
    yield text[at:]


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both tokenizers' definitions, to be sent to the tasks; ``folder`` defaults to the
    one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(Path(folder, name).read_bytes() for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))


def _aligned(aligner: TokenAligner, texts: list[str]) -> Iterator[tuple[list[bytes], list[np.ndarray], int]]:
    """Written groups and links of each text, by part, and its number of A tokens."""
    short = aligner.align([t if len(t) <= PART_CHARS else "" for t in texts])
    for text, entry in zip(texts, short):
        entries = [entry] if len(text) <= PART_CHARS else [next(aligner.align([part])) for part in _parts(text)]
        if not text or None in entries:
            yield [], [], 0
        else:
            groups, links, a_tokens = zip(*entries)
            yield list(groups), list(links), sum(a_tokens)


COUNTED = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Each document's alignment, as ``doc_id``, the numbers of A tokens, B tokens, groups
    and links, ``groups_sha256``, and ``links``: the pair of ids of every link.

    The digest is of the ids in order, ``a1,a2|b1;a3|b2,b3``.  A null or empty text, and
    one whose tokens do not give back its bytes, has no tokens: its numbers are zero and
    its digest is empty.  Repeated rows are each aligned, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_files(tokenizers))
    schema = StructType([StructField("doc_id", LongType()), *[StructField(c, LongType()) for c in COUNTED],
                         StructField("groups_sha256", StringType()), StructField("links", ArrayType(LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner.of(shared.value)
        for batch in batches:
            at = 0
            for texts in text_blocks(batch.column(1)):
                numbers, digests, links = [], [], []
                for groups, pairs, a_tokens in _aligned(aligner, texts):
                    n_links = sum(map(len, pairs))
                    n_groups = sum(g.count(b";") + 1 for g in groups)
                    numbers.append((a_tokens, n_links + n_groups - a_tokens, n_groups, n_links))
                    digests.append(hashlib.sha256(b";".join(groups)).hexdigest() if groups else "")
                    links += pairs
                columns = np.array(numbers, np.int64).T
                offsets = np.append(0, np.cumsum(columns[3])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *map(pa.array, columns), pa.array(digests),
                     pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *links]))], schema.names)
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked (``n``), and whether no other pair with the
    same B id is linked more often (``best``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
            if len(pairs) > SLICE_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("b", F.col("pair") % PAIR_BASE), "pair_counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("b", "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the best for their B id, and
    ``count_sum``, the corpus-wide counts of all its links, in place of ``links``.

    The counts are looked up in slices of about SLICE_PAIRS pairs, one pass for each.
    """
    spark = aligned.sparkSession
    counts = written(counts, "pair_counts")
    slices = -(-counts.count() // SLICE_PAIRS) or 1
    weighed = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == number).select("pair", "n", "best").toArrow()
        pairs = part.column("pair").to_numpy()
        order = np.argsort(pairs)
        shared = spark.sparkContext.broadcast((pairs[order], part.column("n").to_numpy()[order],
                                               part.column("best").to_numpy()[order]))
        weighed = weighed.mapInArrow(_adder(shared), weighed.schema)
        if number + 1 < slices:
            weighed = written(weighed, "weighed_links")
    return weighed.drop("links")


def _adder(shared):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            links = batch.column("links")
            sizes = pc.list_value_length(links).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            wanted = links.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
            here = pairs[at] == wanted if len(pairs) else np.zeros(0, bool)
            at, owner = at[here], owner[here]
            sums = np.zeros(len(sizes), np.int64)
            np.add.at(sums, owner, counts[at])
            for name, extra in (("n_best", np.bincount(owner[best[at]], minlength=len(sizes))), ("count_sum", sums)):
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pc.add(batch.column(place), pa.array(extra.astype(np.int64))))
            yield batch
    return add


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every document under both tokenizers."""
    aligned = written(align_texts(read_table(spark, tables_dir, "documents")), "aligned")
    return weigh_links(aligned, pair_counts(aligned)).select(
        "doc_id", *COUNTED, "n_best", "count_sum", "groups_sha256")
