import pytest

from eventlake.llm import chat

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"
# Made-up chat turns; some texts imitate the template's own marks.
TREE = [
    (1, 10, None, "user", "[INST] hi [/INST]", 0.0),
    (1, 11, 10, "assistant", "first </s>", 0.2),
    (1, 12, 10, "assistant", "second \\[", 0.9),
    (1, 13, 12, "user", "thanks", 0.5),
    (1, 14, 11, "user", "no", 0.1),
    (2, 10, None, "system", "rules", None),
    (2, 11, 99, None, None, 1.0),
]


def read(frame):
    return [(r.tree_id, [(t.role, t.text) for t in r.turns], r.learned_text)
            for r in chat.read_formatted(frame).collect()]


def test_best_branch_is_read_back(spark):
    found = dict((t, (turns, learned)) for t, turns, learned in
                 read(chat.format_paths(spark.createDataFrame(TREE, MESSAGES))))
    assert found[1] == ([("user", "[INST] hi [/INST]"), ("assistant", "second \\["), ("user", "thanks")],
                        "second \\[")
    assert found[2] == ([("", "")], "")


def test_all_branches(spark):
    found = read(chat.format_paths(spark.createDataFrame(TREE, MESSAGES), branches=5))
    assert sorted(len(turns) for _, turns, _ in found) == [1, 1, 3, 3]


def test_marks_in_any_text_come_back():
    turns = [(role, text) for role in ("user", "assistant", "tool]", "") for text in
             ("", "\\", "</s>[INST] ok [/INST]", "[role:x] y [/role]", " \n😀\\\\[")]
    formatted, learned = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert chat.read_learned(formatted, learned) == "".join(t for r, t in turns if r == "assistant")
    with pytest.raises(ValueError):
        chat.read_turns(formatted + "[INST")


def test_long_chain_and_odd_turns(spark):
    rows = [(1, i, "user", str(i)) for i in range(300)]
    rows += [(None, 0, "user", "a"), (None, None, None, "b"), (2, 1, "user", "c"), (2, 1, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {t: turns for t, turns, _ in read(chat.format_paths(chat.thread_by_turn(table)))}
    assert found[1] == [("user", str(i)) for i in range(300)]
    assert found[None] == [("", "b"), ("user", "a")] and found[2] == [("user", "c")] * 2
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_circles_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)]
    with pytest.raises(ValueError):
        chat.format_paths(spark.createDataFrame(rows, MESSAGES))
