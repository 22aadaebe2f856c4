import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import packing as P
from eventlake.llm import tokens
from eventlake.llm.tokens import WORD_TOKENIZER


@pytest.mark.parametrize("shortest", [1, 600, 1400, 2100])
def test_packing_is_valid_and_near_its_bound(shortest):
    lengths = np.random.default_rng(1).integers(shortest, 4097, 5000)
    bins, offsets = P.best_fit_decreasing(lengths, 4096)
    assert np.bincount(bins, lengths).max() <= 4096
    for number in range(0, bins.max() + 1, 97):
        rows = np.flatnonzero(bins == number)
        rows = rows[np.argsort(offsets[rows])]
        assert offsets[rows].tolist() == [0, *np.cumsum(lengths[rows])[:-1]]
    bound = P.fewest_sequences(lengths, 4096)
    assert bound <= bins.max() + 1 <= bound * 1.01


def test_bound_never_exceeds_the_optimum():
    random = np.random.default_rng(2)
    for _ in range(300):
        # Cut full sequences apart: as many as were cut are enough.
        count = random.integers(1, 8)
        parts = [np.diff([0, *np.sort(random.choice(np.arange(1, 60), random.integers(0, 6), False)), 60])
                 for _ in range(count)]
        assert P.fewest_sequences(np.concatenate(parts), 60) <= count


@pytest.mark.parametrize("group", [50_000, 3])
def test_pieces_hold_all_tokens_in_order(spark, docs, monkeypatch, group):
    monkeypatch.setattr(P, "GROUP_PIECES", group)
    texts = {1: None, 2: "", 3: "One  two,\tthree\x1cfour five", 4: "Word's end.\n" * 3000, 5: "é ́x 😀",
             31: "a|b | || <|endoftext|> |", 32: "x<|startoftext|>y  |z it's I'LL 12|34 \u2028 ΣΑΣ İ"}
    texts |= {i: "some words " * i for i in range(6, 30)}
    rows = P.pack_documents(docs(list(texts.items())), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for doc, text in texts.items():
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == [4096 * i for i in range(len(pieces))]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_groups_with_gaps_exchange_until_no_sequence_is_saved(spark, monkeypatch):
    monkeypatch.setattr(P, "GROUP_PIECES", 30)
    lengths = np.random.default_rng(3).integers(1000, 2000, 1000)
    pieces = spark.createDataFrame(list(enumerate(lengths.tolist())), "doc_id long, length long")
    rows = P.pack_pieces(pieces).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for sequence in places.values():
        offsets, sizes = zip(*sorted(sequence))
        assert list(offsets) == [0, *np.cumsum(sizes)[:-1]] and sum(sizes) <= 4096
    together = P.best_fit_decreasing(lengths, 4096)[0].max() + 1
    assert len(places) <= together * 1.02


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 10)
    words = tokens.WordTokens(tokens.tokenizer_json())
    text = " ".join(f"word{i} a|{i}" for i in range(40))
    want = np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert [words.encode([text, None]) for _ in range(3)] == [[want, b""]] * 3


def test_plain_words_are_encoded_without_separators_and_marks():
    words = tokens.WordTokens(tokens.tokenizer_json())
    tokenizer, encoded = words.tokenizer, []

    class Recorder:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = Recorder()
    text = "Größe, élan... STOP!? plain\nWords it's 3rd end.... ×a ªb a\u0301."
    want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert words.encode([text, None, "", "plain"]) == [want, b"", b"", words.known["plain"]]
    assert sorted(encoded[0].split(" ")) == ["Größe", "STOP", "Words", "plain", "élan"]


def test_repeated_rows_and_empty_tables(spark, docs):
    table = docs([(1, "a"), (1, "a"), (None, "a")])
    assert P.pack_documents(table).count() == 3
    assert P.pack_documents(table.limit(0)).count() == 0
