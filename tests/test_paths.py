"""Paths of sessions compared with a plain search."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from eventlake.plans import paths
from oracle import data_dir

SCHEMA = "user_id string, session_id string, timestamp timestamp, activity_type string"


def plain_count(rows, max_steps):
    sessions = {}
    for user, session, at, kind in rows:
        if user and session:
            sessions.setdefault((user, session), []).append((at, kind))
    counts = {}
    for events in sessions.values():
        kinds = [kind for _, kind in sorted(events)]
        held = {tuple(kinds[i] for i in at) for n in range(1, max_steps + 2)
                for at in combinations(range(len(kinds)), n)}
        for path in held:
            if len(path) <= max_steps:
                seen, cart = counts.get(path, (0, 0))
                counts[path] = seen + 1, cart + ((*path, "add_to_cart") in held)
    return counts


@pytest.mark.parametrize("max_steps, partitions", [(1, 8), (3, 8), (4, 40)])
def test_equals_a_plain_search(spark, max_steps, partitions):
    rng, start = random.Random(max_steps), datetime(2026, 4, 1)
    kinds = ["view_product", "add_to_cart", "login", "logout"]
    # With many partitions, most sessions lie in several of them.
    rows = [(f"u{rng.randrange(3)}", rng.choice(["s", "t", "v", "w"]), start + timedelta(minutes=rng.randrange(90)),
             rng.choice(kinds)) for _ in range(140)]
    rows += [("u1", None, start, "login"), ("u1", "", start, "login"), (None, "s", start, "login"),
             ("u9", "s", start, "remove_from_cart")]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = {tuple(r.steps): (r.sessions, r.to_cart)
                 for r in paths.session_paths(spark.createDataFrame(rows, SCHEMA), max_steps).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == plain_count(rows, max_steps)


def test_no_events_and_no_cart(spark):
    assert paths.session_paths(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([("u", "s", datetime(2026, 4, 1), "login")], SCHEMA)
    assert [tuple(r) for r in paths.session_paths(one).collect()] == [(["login"], 1, 0, 0.0)]


def test_single_steps_of_the_stored_table(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/user_activity.parquet")
    sessions = rows.where("metadata.session_id != ''").selectExpr(
        "activity_type", "struct(user_id, metadata.session_id) as session").distinct()
    expected = {r.activity_type: r["count"] for r in sessions.groupBy("activity_type").count().collect()}
    found = paths.paths_to_cart(spark, data_dir("odd"), max_steps=1).collect()
    assert {r.steps[0]: r.sessions for r in found} == expected
