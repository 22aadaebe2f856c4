import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as P
from eventlake.llm.tokens import WORD_TOKENIZER


def test_sequences_hold_the_documents_that_were_kept(spark, data_root, monkeypatch):
    kept = {}

    def watched(name, stage):
        def run(spark, docs, tables_dir):
            kept[name] = docs
            return stage(spark, docs, tables_dir)
        return name, run

    monkeypatch.setattr(P, "STAGES", [watched(*s) for s in P.STAGES])
    rows = P.run(spark, f"{data_root}/sf0.001").collect()
    counts = [kept[name].count() for name, _ in P.STAGES]
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    assert all(kept[name].columns == kept["quality"].columns for name, _ in P.STAGES)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    ids = {r.doc_id: [*tokenizer.encode(r.text, add_special_tokens=False).ids, 1] for r in kept["packing"].collect()}
    sequences, found = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += np.frombuffer(row.ids, "<u4").tolist()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found[row.doc_id] += sequences[row.sequence_id][row.offset:row.offset + row.length]
    assert found == ids and max(map(len, sequences.values())) <= 4096
