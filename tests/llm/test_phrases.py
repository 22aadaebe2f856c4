import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlake.llm import phrases as P


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n string")


def expected_collocations(rows, threshold, longest_list):
    """Everything counted in plain dictionaries."""
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = []
        for p, a in f.items():
            if len(p) == 1 or a < threshold:
                continue
            longer = [c for q, c in f.items() if len(q) > len(p) and c >= threshold
                      and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * c >= 80 * a for c in longer):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(kept)[:longest_list])]
    return sorted(found)


def made_up(documents, seed):
    """Random words over a small vocabulary, with a few phrases that stay together."""
    random = np.random.default_rng(seed)
    words = ["The", "of", "Straße", "x", "ÄB", "äb", "no-one", "a\x1cb", "New York", "once upon a time", "b c", "q\x00"]
    rows = []
    for i in range(documents):
        parts = random.choice(words, random.integers(0, 60))
        gaps = random.choice([" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"], len(parts))
        rows.append((i, "".join(p + g for p, g in zip(parts, gaps)), [None, "en", "de"][i % 3], "own"))
    return rows


@pytest.mark.parametrize("threshold, shards, longest_list", [(5, 3, 2000), (30, 2, 7), (12, 1, 2000)])
def test_equals_a_plain_count(spark, threshold, shards, longest_list):
    rows = made_up(12 * threshold + 80, threshold)
    counts = P.count_phrases(table(spark, rows), threshold, shards)
    found = P.rank_collocations(counts, threshold, longest_list).collect()
    assert sorted(map(tuple, found)) == expected_collocations(rows, threshold, longest_list)
    assert len(found) > 5


def test_shared_buckets_change_no_count(spark):
    docs = table(spark, made_up(60, 1))
    apart, shared = (P.count_phrases(docs, 4, bucket_bits=bits).collect() for bits in (23, 3))
    assert sorted(map(tuple, apart)) == sorted(map(tuple, shared)) and len(apart) > 50


def test_odd_rows(spark):
    rows = [(1, None, None, "own"), (1, "", "en", "own"), (None, "., !\n", "en", "own"), (2, "a b " * 100_000, "en", "own"),
            (2, "a b " * 100_000, "en", "own")]
    found = P.rank_collocations(P.count_phrases(table(spark, rows))).collect()
    assert sorted(map(tuple, found)) == expected_collocations(rows, 30, 2000) and found
    assert P.rank_collocations(P.count_phrases(table(spark, rows[:3]))).count() == 0
    assert P.rank_collocations(P.count_phrases(table(spark, rows).limit(0))).count() == 0
