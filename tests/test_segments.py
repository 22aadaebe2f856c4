"""Segments of users with planted habits."""

from datetime import datetime, timedelta

import numpy as np

from eventlake.plans import segments
from oracle import data_dir

SCHEMA = "user_id string, activity_type string, timestamp timestamp"


def test_planted_groups_are_recovered(spark):
    rng, start, rows, habit = np.random.default_rng(2), datetime(2026, 4, 1), [], {}
    habits = {"crawler": ({"view_product": 300}, 3, 10), "buyer": ({"view_product": 20, "add_to_cart": 20}, 20, 30),
              "visitor": ({"login": 2}, 1, 60)}
    for name, (counts, days, users) in habits.items():
        for number in range(users):
            habit[f"{name}{number}"] = name
            for kind, count in counts.items():
                for i in range(count + int(rng.integers(0, 2))):
                    rows.append((f"{name}{number}", kind, start + timedelta(days=i % days)))
    found = segments.segment_users(spark.createDataFrame(rows, SCHEMA), k=3).collect()
    assert {(habit[r.user_id], r.segment) for r in found} == {("visitor", 1), ("buyer", 2), ("crawler", 3)}
    assert len(found) == 100 and all(r.active_days == habits[habit[r.user_id]][1] for r in found
                                     if habit[r.user_id] != "visitor")


def test_few_users(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert segments.segment_users(empty).count() == 0
    rows = [(u, "login", datetime(2026, 4, 1)) for u in ("a", "b", None)]
    found = segments.segment_users(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == [("a", 1, 1, 1), ("b", 1, 1, 1)]


def test_users_are_in_the_segment_nearest_to_them(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/user_activity.parquet")
    rows = rows.dropDuplicates([c for c in rows.columns if c != "ingestion_timestamp"])
    profiles = segments.usage_profiles(rows).toPandas().set_index("user_id").sort_index()
    found = segments.user_segments(spark, data_dir("sf0.001")).toPandas().set_index("user_id").sort_index()
    assert (found[["events", "active_days"]] == profiles[["events", "active_days"]]).all(axis=None)
    points = profiles.filter(like="log_").to_numpy()
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    own = found.segment.to_numpy()

    def means(groups):
        return np.array([points[groups == g].mean(0) for g in np.unique(groups)])

    def distances(centres):
        return ((points[:, None] - centres) ** 2).sum(2)

    assert (distances(means(own)).argmin(1) + 1 == own).mean() >= 0.99
    sizes = np.bincount(own)[1:]
    assert len(sizes) == 5 and (np.diff(sizes) <= 0).all()
    rng, least = np.random.default_rng(5), np.inf
    for _ in range(20):
        centres, groups = points[rng.choice(len(points), 5, False)], None
        while groups is None or (distances(centres).argmin(1) != groups).any():
            groups = distances(centres).argmin(1)
            centres = means(groups)
        least = min(least, distances(centres).min(1).sum())
    assert distances(means(own))[np.arange(len(own)), own - 1].sum() <= 1.05 * least
