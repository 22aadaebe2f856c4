"""Changes of the error share."""

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from eventlake.plans import shifts
from eventlake.plans.messages import route_counters
from oracle import data_dir


def cost(rows):
    n, e = sum(r[0] for r in rows), sum(r[1] for r in rows)
    return -2 * sum(x * math.log(x / n) for x in (e, n - e) if x)


def splits(rows, penalty):
    """Cost and number of stretches of every possible split."""
    for count in range(len(rows)):
        for cuts in combinations(range(1, len(rows)), count):
            ends = [0, *cuts, len(rows)]
            yield sum(cost(rows[a:b]) for a, b in zip(ends, ends[1:])) + penalty * count, count + 1


@pytest.mark.parametrize("penalty", [0, 1, 5, 20])
def test_no_split_is_better(penalty):
    rng = random.Random(penalty)
    for _ in range(40):
        share = rng.choice([0, 0.1, 0.5, 1])
        rows = []
        for _ in range(rng.randint(1, 9)):
            share = rng.random() if rng.random() < 0.3 else share
            n = rng.choice([1, 5, 60])
            rows.append((n, round(n * share)))
        starts = shifts.split_series(*np.array(rows).T, penalty)
        ends = [*starts, len(rows)]
        found = sum(cost(rows[a:b]) for a, b in zip(ends, ends[1:])) + penalty * (len(starts) - 1)
        least = min(c for c, _ in splits(rows, penalty))
        assert found == pytest.approx(least, abs=1e-6)
        assert len(starts) == min(k for c, k in splits(rows, penalty) if c <= least + 1e-9)


def test_planted_shift_is_dated(spark):
    start = datetime(2026, 3, 1)
    rows = [(start + timedelta(hours=2 * i), 100, 30 if 40 <= i < 60 else 2 + i % 3) for i in range(90)]
    hours = spark.createDataFrame(rows, "hour timestamp, messages long, errors long")
    found = shifts.rate_shifts(hours).orderBy("first_hour").collect()
    assert [r.first_hour for r in found] == [rows[0][0], rows[40][0], rows[60][0]]
    assert [r.last_hour for r in found] == [rows[39][0], rows[59][0], rows[89][0]]
    assert found[1].error_rate == 0.3 and sum(r.messages for r in found) == 9000
    assert shifts.rate_shifts(hours.limit(0)).count() == 0
    assert shifts.rate_shifts(hours.withColumn("errors", hours.messages - hours.messages)).count() == 1


def test_every_message_counts_once(spark):
    tables = data_dir("sf0.001")
    found = shifts.error_rate_shifts(spark, tables).collect()
    counters = route_counters(spark, tables).first()
    assert sum(r.errors for r in found) == counters.num_errors
    assert sum(r.messages for r in found) == sum(counters)
