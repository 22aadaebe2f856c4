import os

from tokenizers import Tokenizer

from eventlake.llm.rollups import commit_changes, token_totals
from eventlake.llm.tokens import WORD_TOKENIZER

CHANGES = "source string, lang string, text string, sign int, tokens string"


def totals(spark, path):
    return {(r.source, r.lang, r.tokenizer_version): (r.documents, r.tokens)
            for r in token_totals(spark, path).collect()}


def test_totals_follow_changes_and_retries_count_once(spark, scratch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))

    def tokens(*texts):
        return sum(len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts)

    def commit(rows, batch, version="v1"):
        rows = [(*r, "own") for r in rows]
        commit_changes(spark.createDataFrame(rows, CHANGES), scratch, batch, version)

    commit([("web", "en", "one two three", 1), ("web", "en", "four", 1), ("web", None, None, 1),
            ("news", "de", "fünf", None)], "a")
    assert totals(spark, scratch) == {("web", "en", "v1"): (2, tokens("one two three", "four")),
                                      ("web", None, "v1"): (1, 0), ("news", "de", "v1"): (1, tokens("fünf"))}
    change = [("web", "en", "four", -1), ("web", "en", "four and a half", 1), ("news", "de", "fünf", -1)]
    for _ in range(2):
        commit(change, "b")
    assert totals(spark, scratch) == {
        ("web", "en", "v1"): (2, tokens("one two three", "four and a half")), ("web", None, "v1"): (1, 0)}
    commit([("web", "en", "four", 1)], "c", "v2")
    assert totals(spark, scratch)[("web", "en", "v2")] == (1, tokens("four"))
    for rows in ([("web", "fr", "five", 1)], []):
        commit(rows, "d")
    assert len(totals(spark, scratch)) == 3
