"""Sequences of steps in a visit, and how often the cart is filled after them.

Rows are sorted by session and time over all tasks, and each task reads its share once from
start to end, so one long session may lie in many tasks.  What a task keeps of a session is
the set of paths that it holds.  Such sets can be joined in order, which completes the
sessions that go on in the next task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.activity import activity
from eventlake.session import written

MAX_STEPS = 4
CART = "add_to_cart"
#: Different sets of paths that a task holds at a time.
HELD_SETS = 1000


class Paths:
    """Sets of paths.  A path is a text with one character for each step; a set is one text,
    its paths joined by NUL.  Paths of ``max_steps`` + 1 steps are kept if they end in the cart."""

    def __init__(self, kinds: list[str], max_steps: int):
        self.kinds, self.max_steps = kinds, max_steps
        self.letters = {kind: chr(i + 1) for i, kind in enumerate(kinds)}
        self.cart = self.letters.get(CART, "")

    def joined(self, first: frozenset[str], then: frozenset[str]) -> frozenset[str]:
        """The paths of a session part ``first`` that goes on with the part ``then``."""
        sizes = [[p for p in then if len(p) == n] for n in range(self.max_steps + 2)]
        return first | then | {
            a + b for a in first for n in range(1, self.max_steps + 2 - len(a)) for b in sizes[n]
            if len(a) + n <= self.max_steps or b[-1] == self.cart}

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets with their number of sessions; the first and the last session, which other
        tasks may share, come with their key and first event instead."""
        step = lru_cache(HELD_SETS)(lambda held, letter: self.joined(held, frozenset(letter)))
        pack = lru_cache(HELD_SETS)(lambda held: "\0".join(sorted(held)))
        whole, shared, key, begin, held = Counter(), [], None, None, frozenset()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                              ["user_id", "session_id", "start", "kind", "held", "sessions"])

        for batch in batches:
            for user, session, at, kind in zip(*(c.to_pylist() for c in batch.columns)):
                if (user, session) != key:
                    if shared:
                        whole[pack(held)] += 1
                    elif key:
                        shared.append((*key, *begin, pack(held), 1))
                    key, begin, held = (user, session), (at, kind), frozenset()
                held = step(held, self.letters[kind])
            if len(whole) >= HELD_SETS:
                yield rows([(None, None, None, None, *item) for item in whole.items()])
                whole.clear()
        if key:
            shared.append((*key, *begin, pack(held), 1))
            yield rows(shared + [(None, None, None, None, *item) for item in whole.items()])

    def complete(self, parts: pd.DataFrame) -> pd.DataFrame:
        """The set of a session from those of its parts."""
        held = frozenset()
        for text in parts.sort_values(["start", "kind"]).held:
            held = self.joined(held, frozenset(text.split("\0")))
        return pd.DataFrame({"held": ["\0".join(sorted(held))], "sessions": [1]})

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each path with its sessions, and those that fill the cart after it."""
        sessions, to_cart = Counter(), Counter()
        for batch in batches:
            for text, number in zip(*(c.to_pylist() for c in batch.columns)):
                held = set(text.split("\0"))
                for path in held:
                    if len(path) <= self.max_steps:
                        sessions[path] += number
                        to_cart[path] += number * (bool(self.cart) and path + self.cart in held)
        steps = [[self.kinds[ord(letter) - 1] for letter in path] for path in sessions]
        yield pa.RecordBatch.from_arrays(
            [pa.array(steps, pa.list_(pa.string())), pa.array(list(sessions.values()), pa.int64()),
             pa.array([to_cart[p] for p in sessions], pa.int64())], ["steps", "sessions", "to_cart"])


def session_paths(events: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """``steps``, ``sessions``, ``to_cart`` and ``share`` of every path of up to ``max_steps``
    steps that a session holds, other events in between allowed.

    ``events`` holds ``user_id``, ``session_id``, ``timestamp`` and ``activity_type``; rows
    that lack one of them, or have an empty session_id, take no part.  Activity types are
    few; a session's paths are bounded by their number and ``max_steps``.
    """
    order = ["user_id", "session_id", "timestamp", "activity_type"]
    events = events.select(*order).dropna().where("session_id != ''")
    paths = Paths(sorted(r[0] for r in events.select("activity_type").distinct().collect()), max_steps)
    ordered = (events.withColumn("timestamp", F.unix_micros("timestamp"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    parts = written(ordered.mapInArrow(
        paths.scan, "user_id string, session_id string, start long, kind string, held string, sessions long"),
        "session_paths")
    shared = parts.where("user_id is not null").groupBy("user_id", "session_id").applyInPandas(
        lambda part: paths.complete(part), "held string, sessions long")
    sets = parts.where("user_id is null").select("held", "sessions").union(shared)
    counts = (sets.groupBy("held").agg(F.sum("sessions").alias("sessions"))
              .mapInArrow(paths.count, "steps array<string>, sessions long, to_cart long")
              .groupBy("steps").agg(F.sum("sessions").alias("sessions"), F.sum("to_cart").alias("to_cart")))
    return counts.withColumn("share", F.col("to_cart") / F.col("sessions"))


def paths_to_cart(spark: SparkSession, tables_dir: str, max_steps: int = MAX_STEPS) -> DataFrame:
    """Paths of the activity table; rows that were only ingested again count once."""
    rows = activity(spark, tables_dir)
    rows = rows.dropDuplicates([c for c in rows.columns if c != "ingestion_timestamp"])
    return session_paths(rows.withColumn("session_id", F.col("metadata.session_id")), max_steps)
