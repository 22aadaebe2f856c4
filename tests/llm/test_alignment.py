import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlake.llm import alignment as A

# Made-up texts with odd spacing, scripts and control strings.
TEXTS = ["The quick brown fox, unbelievably   quick", "x \n \n y\n\n z ", " leading", "Größe naïve ça 日本語 text", "a",
         "<|endoftext|> </s> <s> don't we'll", "The quick brown fox", "🙂🙂 tab\tand　wide \x1c z", "  ", None, "",
         "a ▁ b", "nul\x00byte", "The quick brown fox", "1234567 !!!??? ((x))"]


@pytest.fixture(scope="module")
def expected():
    """Every text encoded whole, and all pairs of its tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, A.PIECE_TOKENIZER))
    # The letter that this vocabulary writes for each byte.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [n for n in range(256) if n not in seen]
    letters = {chr(n): n for n in seen} | {chr(256 + i): n for i, n in enumerate(hidden)}
    rows, links = [], []
    for text in TEXTS:
        raw = f" {text}".encode()
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                  for i in b_ids])
        if any(b"".join(side) != raw for side in parts):
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        spans = []
        for side in parts:
            ends = [sum(map(len, side[:i + 1])) for i in range(len(side))]
            spans.append(list(zip([0, *ends], ends)))
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [["|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if low <= s and e <= high)
                            for ids, side in zip((a_ids, b_ids), spans))][0] for low, high in zip([0, *cuts], cuts)]
        pairs = [(i, j) for i, (s, e) in zip(a_ids, spans[0]) for j, (t, f) in zip(b_ids, spans[1]) if s < f and t < e]
        links.append(pairs)
        rows.append((len(a_ids), len(b_ids), len(cuts), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(p for pairs in links for p in pairs)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(*r[:4], sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs), r[4])
            for r, pairs in zip(rows, links)]


@pytest.mark.parametrize("slice_pairs", [A.SLICE_PAIRS, 40])
def test_matches_whole_texts_compared_token_by_token(spark, docs, expected, monkeypatch, slice_pairs):
    monkeypatch.setattr(A, "SLICE_PAIRS", slice_pairs)
    aligned = A.align_texts(docs(list(enumerate(TEXTS)))).cache()
    found = {r.doc_id: tuple(r)[1:] for r in A.weigh_links(aligned, A.pair_counts(aligned)).select(
        "doc_id", *A.COUNTED, "n_best", "count_sum", "groups_sha256").collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert expected[0][0] > 0 and expected[9] == expected[10] == expected[11] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("text", ["one two\nthree  four \n five", "word " * 50, "x" * 300, " a  b \n c " * 20])
def test_long_texts_are_aligned_in_parts(monkeypatch, text):
    aligner = A.TokenAligner(*A.tokenizer_files())
    [whole] = A._aligned(aligner, [text])
    monkeypatch.setattr(A, "PART_CHARS", 6)
    [parts] = A._aligned(aligner, [text])
    assert b";".join(parts[0]) == whole[0][0] and parts[2] == whole[2]
    assert [p for part in parts[1] for p in part] == whole[1][0].tolist()


def test_odd_rows(spark, docs):
    rows = [(None, "same text"), (7, "same text"), (7, "same text"), (8, "word " * 200_000)]
    aligned = A.align_texts(docs(rows)).cache()
    found = A.weigh_links(aligned, A.pair_counts(aligned)).collect()
    assert len(found) == 4 and len({r.groups_sha256 for r in found}) == 2
    assert max(r.n_groups for r in found) >= 200_000
    empty = A.align_texts(docs([(1, "x")]).limit(0))
    assert A.weigh_links(empty, A.pair_counts(empty)).count() == 0
