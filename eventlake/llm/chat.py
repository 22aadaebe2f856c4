r"""Reply trees as chat-formatted training conversations.

A message answers its parent, so each path from a first message to an unanswered one is
a possible conversation.  Self-joins that double their reach each time give every
message its distance from the root and the scores summed on the way; a path of 1,000
messages takes ten of them.  The best branches of each tree are chosen by that score,
and only their messages are gathered and formatted.

Format: a user's turn is ``[INST] text [/INST]``, an assistant's turn `` text</s>``, any
other role's ``[role:name] text [/role]``.  In texts and names ``\``, ``[``, ``]`` and ``<``
get a backslash before them, so no text can imitate a mark, and reading undoes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.session import written

USER, ASSISTANT = "user", "assistant"
_MARK = re.compile(r"[\\\[\]<]")
_BODY = r"((?:[^\\\[\]<]|\\.)*)"
_TURN = re.compile(rf"\[INST\] {_BODY} \[/INST\]| {_BODY}</s>"
                   rf"|\[role:{_BODY}\] {_BODY} \[/role\]", re.DOTALL)


def _escape(text: str) -> str:
    return _MARK.sub(r"\\\g<0>", text)


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the character ranges a model learns from:
    the assistant's texts."""
    parts, learned, size = [], [], 0
    for role, text in turns:
        text = _escape(text)
        if role == USER:
            part = f"[INST] {text} [/INST]"
        elif role == ASSISTANT:
            part = f" {text}</s>"
            learned.append((size + 1, size + 1 + len(text)))
        else:
            part = f"[role:{_escape(role)}] {text} [/role]"
        parts.append(part)
        size += len(part)
    return "".join(parts), learned


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        user, assistant, role, text = turn.groups()
        if user is not None:
            turns.append((USER, _unescape(user)))
        elif assistant is not None:
            turns.append((ASSISTANT, _unescape(assistant)))
        else:
            turns.append((_unescape(role), _unescape(text)))
        at = turn.end()
    return turns


def read_learned(formatted: str, learned: list[tuple[int, int]]) -> str:
    """All text under the loss mask."""
    return "".join(_unescape(formatted[start:end]) for start, end in learned)


def thread_by_turn(rows: DataFrame) -> DataFrame:
    """Messages of a reply tree from plain conversations (conv_id, turn, role, text):
    each row answers the one before it.

    Turns that repeat or lack a number are ordered by role and text; a null turn is first.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (rows.select(F.col("conv_id").alias("tree_id"), "role", "text", F.lit(0.0).alias("score"),
                        F.row_number().over(order).cast("long").alias("message_id"))
            .withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)))


def choose_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id``, ``leaf`` and, for each message on the way to it, ``message_id`` and
    ``depth`` (from 1): the ``branches`` paths of each tree with the highest mean score.

    Equal scores go to the longer path, then to the smaller leaf.  A message whose parent
    does not exist starts a tree of its own under the same ``tree_id``.  Messages that
    answer each other in a circle are an error.
    """
    keys = ["tree_id", "message_id"]
    ids = messages.select(*keys)
    parents = ids.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("there"))
    first = written(
        messages.select(*keys, F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("sum"))
        .join(parents, ["tree_id", "up"], "left")
        .select(*keys, F.when(F.col("there"), F.col("up")).alias("up"), "sum", F.lit(1).cast("long").alias("depth")),
        "paths")
    # After k rounds ``up`` lies 2^k messages above, and ``sum`` and ``depth`` cover what
    # was passed.  Messages that have reached their root are not joined again.
    reached, jumps, longest = first, [], first.count()
    while not (below := reached.where("up is not null")).isEmpty():
        if 1 << len(jumps) > longest:
            raise ValueError("some messages answer each other in a circle")
        jumps.append(below)
        above = reached.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                               F.col("sum").alias("more"), F.col("depth").alias("further"))
        risen = below.join(above, ["tree_id", "up"]).select(
            *keys, F.col("next").alias("up"), (F.col("sum") + F.col("more")).alias("sum"),
            (F.col("depth") + F.col("further")).alias("depth"))
        reached = written(reached.where("up is null").union(risen), "paths")
    answered = first.where("up is not null").select("tree_id", F.col("up").alias("message_id")).distinct()
    best = W.partitionBy("tree_id").orderBy(F.desc(F.col("sum") / F.col("depth")), F.desc("depth"), "message_id")
    path = (reached.join(answered, keys, "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
            .select("tree_id", F.col("message_id").alias("leaf"), "message_id", "depth"))
    for reach, jump in enumerate(jumps):
        further = path.join(jump.select(*keys, "up"), keys).select(
            "tree_id", "leaf", F.col("up").alias("message_id"), (F.col("depth") - (1 << reach)).alias("depth"))
        path = written(path.union(further), "paths")
    return path


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id``, ``leaf``, ``formatted`` and ``learned`` (ranges of characters) of the
    chosen paths of each reply tree.

    ``messages`` needs tree_id, message_id (unique in its tree), parent_id (null for the
    first), role, text and score; other columns are ignored.  Null texts and roles are
    empty, null scores 0.  Messages without a tree_id form one tree.
    """
    none = -(1 << 63)
    held = written(messages.select(
        F.coalesce(F.col("tree_id").cast("long"), F.lit(none)).alias("tree_id"), "message_id", "parent_id",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.col("score").cast("double").alias("score")), "messages")
    turns = (choose_paths(held, branches).join(held, ["tree_id", "message_id"])
             .groupBy("tree_id", "leaf")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in
                    batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([d[0] for d in done], pa.string()),
                 pa.array([[{"start": a, "stop": b} for a, b in d[1]] for d in done],
                          pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
                ["tree_id", "leaf", "formatted", "learned"])

    leaf = held.schema["message_id"].dataType.simpleString()
    return (turns.mapInArrow(render, f"tree_id long, leaf {leaf}, formatted string, "
                                     "learned array<struct<start:long,stop:long>>")
            .withColumn("tree_id", F.nullif("tree_id", F.lit(none))))


def read_formatted(conversations: DataFrame) -> DataFrame:
    """What a reader of formatted conversations gets back: ``turns`` (role, text),
    ``learned_text`` and the formatted string's length, for each ``tree_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            masks = [[(m["start"], m["stop"]) for m in x] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts],
                          pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array([read_learned(*x) for x in zip(texts, masks)], pa.string()),
                 pa.array([len(x) for x in texts], pa.int64())],
                ["tree_id", "turns", "learned_text", "formatted_chars"])

    return conversations.select("tree_id", "formatted", "learned").mapInArrow(
        read, "tree_id long, turns array<struct<role:string,text:string>>, learned_text string, "
              "formatted_chars long")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what reads back."""
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_formatted(format_paths(thread_by_turn(conversations))).select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"), "formatted_chars")
