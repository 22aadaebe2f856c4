"""Stalled orders: live reports and the final result, against a plain loop."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.streaming.stalled import watch_orders

START = datetime(2026, 12, 1, tzinfo=timezone.utc)
ROUTED = ("message_id long, publish_time timestamp, route string, conforms boolean, "
          "order_row struct<order_id string, status string>")


def messages(seed):
    """Made-up status messages of some orders, with repeats, gaps and other routes."""
    random = np.random.default_rng(seed)
    rows = []
    for n in range(120):
        status = str(random.choice(S.STATUS_PROGRESSION))
        route = "order" if random.random() < 0.9 else "error"
        rows.append((n, START + timedelta(hours=int(random.integers(0, 60))), route, bool(random.random() < 0.95),
                     (f"o{random.integers(0, 30)}", status)))
    return rows


def expected(rows, hours):
    times, rank = {}, {s: i for i, s in enumerate(S.STATUS_PROGRESSION)}
    for _, at, route, conforms, (order, status) in rows:
        if route == "order" and conforms:
            times.setdefault(order, []).append((rank[status], at))
    last, found = max(r[1] for r in rows), []
    for order, seen in times.items():
        for status, at in rank.items():
            since = min((t for r, t in seen if r == at), default=None)
            if since is None or status == "delivered":
                continue
            deadline = since + timedelta(hours=hours)
            if deadline < last and not any(r > at and t <= deadline for r, t in seen):
                found.append((order, status, since, deadline))
    return sorted(found)


@pytest.mark.parametrize("in_order", [True, False])
def test_equals_a_plain_loop_over_several_batches(spark, scratch, in_order):
    rows = messages(5)
    if in_order:
        rows.sort(key=lambda r: r[1])
    for part in range(3):
        spark.createDataFrame(rows[40 * part:40 * part + 40], ROUTED).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ROUTED).parquet(f"{scratch}/in")
        result = watch_orders(stream, f"{scratch}/out", hours=9)      # each call goes on where the last one stopped
    found = sorted((r.order_id, r.status, r.waiting_since.astimezone(timezone.utc), r.deadline.astimezone(timezone.utc))
                   for r in result.collect())
    assert found == expected(rows, 9) and len(found) > 10
    reports = spark.read.parquet(f"{scratch}/out/reports")
    if in_order:
        told = sorted(map(tuple, reports.select("order_id", "status").collect()))
        assert len(told) == len(set(told)) and {f[:2] for f in found} <= set(told)
        assert reports.select("batch_id").distinct().count() > 1
    assert reports.where(F.col("deadline") > F.lit(max(r[1] for r in rows))).isEmpty()
