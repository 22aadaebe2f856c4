"""Token ids of whole texts, word by word.

The tokenizer never joins characters across a space or line break, so the ids of a text
are those of its words in a row.  Words repeat, and a table of known words turns most
of the work into lookups.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words that a worker remembers; beyond them it forgets the later half, as common words
#: are met early.
KNOWN_WORDS = 400_000
#: New words that are encoded as one string, which costs less than one by one.
JOINED_WORDS = 400
#: Parts the words of such a string; words that hold it are encoded alone.
SEPARATOR = "|"
#: A word of Latin letters, and the marks behind it.  The tokenizer takes each for itself.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?*#%&]{0,3})")
#: Bytes of text whose words are looked up together.
BLOCK_BYTES = 1 << 21


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent to the tasks; ``path`` defaults to the
    word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)) as file:
        return file.read()


class WordTokens:
    """Ids of words as little-endian 32-bit integers."""

    _by_definition: dict[int, WordTokens] = {}

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        [self.separator_id] = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.marks = {"": b""}
        # Whether an id ends a word; None if that, or a cut before marks, is not to be had.
        self.ends_word = None
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if suffix and self._ids("a.") == self._ids("a") + self._ids("."):
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    @classmethod
    def of(cls, definition: str) -> WordTokens:
        """One table for all tasks that a Python worker runs."""
        key = hash(definition)
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(definition)
        return cls._by_definition[key]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return list(self.encode_column(pa.array(texts, pa.string())))

    def _encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        self._learn({w for w in distinct if w not in self.known})
        # Taking the ids of all words lays them next to each other.
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(coded.indices)
        _, ends, raw = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        raw = memoryview(raw or b"")
        for start, end in zip(ends, ends[1:]):
            yield bytes(raw[start:end])

    def _learn(self, words: set[str]) -> None:
        if self.ends_word is not None:
            matches = [m for w in words if (m := PLAIN_WORD.fullmatch(w))]
            self._learn_plain(matches)
            words = words.difference(m[0] for m in matches)
        plain = [w for w in words if SEPARATOR not in w]
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        groups += [[w] for w in words if SEPARATOR in w]
        joined = [f" {SEPARATOR} ".join(group) for group in groups]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            raw = ids.tobytes()
            if len(group) == 1:
                self.known[group[0]] = raw
                continue
            ends = 4 * np.flatnonzero(ids == self.separator_id)
            for word, start, end in zip(group, [0, *(ends + 4).tolist()], [*ends.tolist(), len(raw)]):
                self.known[word] = raw[start:end]

    def _learn_plain(self, matches: list[re.Match]) -> None:
        """Learn words that match PLAIN_WORD.  Each has one id that ends it, so no separators
        need encoding; nor do the marks, which are few."""
        groups = [matches[i:i + JOINED_WORDS] for i in range(0, len(matches), JOINED_WORDS)]
        joined = [" ".join([m[1] for m in group]) for group in groups]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(coded.ids, "<u4")
            raw, start = ids.tobytes(), 0
            for match, end in zip(group, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                word, marks = match[0], match[2]
                if marks not in self.marks:
                    self.marks[marks] = self._ids(marks)
                self.known[word] = raw[start:end] + self.marks[marks]
                start = end

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, some texts at a time."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            used = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, used + BLOCK_BYTES)))
            yield from self._encode_block(texts.slice(at, stop - at))
            at = stop
