"""A run that is repeated over corrected input leaves nothing of its earlier rows."""

import json

import pytest
from pyspark.sql import functions as F
from eventlake.plans.orders import order_status_upsert
from eventlake.plans.rebuild import rebuild_tables
from oracle import data_dir

NOW = "2027-01-01T00:00:00Z"
LINES = "path string, line_number long, line string"
LOG = "message_id long, data binary"


def view(day):
    """A made-up page view."""
    return json.dumps({"event_type": "user_activity", "user_id": "u", "activity_type": "login",
                       "timestamp": f"2026-10-{day:02d}T10:00:00Z"})


def test_rebuild_leaves_no_day_of_the_earlier_tables(spark, scratch):
    log = spark.createDataFrame([], LOG)
    for lines in ([view(1), view(2)], [view(2)]):
        rebuild_tables(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], LINES), log, scratch, NOW)
    assert spark.read.parquet(f"{scratch}/tables/user_activity").count() == 1


def test_merged_halves_equal_one_run(spark, scratch):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/shop_orders.parquet")
    halves = [rows.where(F.xxhash64("order_id", "status") % 2 == 0), rows.where(F.xxhash64("order_id", "status") % 2 != 0)]
    for i, half in enumerate(halves):
        half.write.parquet(f"{scratch}/in{i}/shop_orders.parquet")
    order_status_upsert(spark, f"{scratch}/in0", output_path=f"{scratch}/s0")
    both = order_status_upsert(spark, f"{scratch}/in1", f"{scratch}/s0", f"{scratch}/s1")
    again = order_status_upsert(spark, f"{scratch}/in1", f"{scratch}/s1", f"{scratch}/s2")
    whole = sorted(order_status_upsert(spark, data_dir("sf0.001")).collect())
    assert sorted(both.collect()) == whole and sorted(again.collect()) == whole
