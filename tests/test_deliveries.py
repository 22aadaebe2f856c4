"""Streams and reruns: late messages, part files, later clocks, repeated merges.

All messages here are made up for the tests.
"""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.route import route_messages
from eventlake.operators.conform import conform
from eventlake.plans import deadletters, ingest, orders
from eventlake.streaming import jobs
from oracle import data_dir

START = datetime(2026, 12, 20)


def movement(number, **changes):
    event = {"event_type": "inventory", "inventory_id": f"inv_{number}", "product_id": "SKU-1",
             "warehouse_id": "wh-a", "quantity_change": 1, "reason": "sale",
             "timestamp": "2026-12-01T10:00:00Z"}
    return json.dumps(event | changes)


def land(spark, path, rows):
    """Add one file of (message_id, minutes after START, payload)."""
    frame = spark.createDataFrame(
        [(i, START + timedelta(minutes=m), bytearray(p.encode())) for i, m, p in rows], S.MESSAGE_SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(path)


def ingest_log(spark, tables, root):
    stream = ingest.message_stream(spark, ingest.message_log(tables), max_files_per_trigger=1)
    assert ingest.run_stream_ingest(spark, stream, root, f"{root}/_checkpoint")
    return sorted(r.message_id for r in spark.read.parquet(f"{root}/routing").collect())


def test_backfill_from_files(spark, scratch):
    lines = [movement(1), "", "  ", movement(2), "{"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/in")
    read = ingest.read_text_files(spark, f"{scratch}/in/*.txt").orderBy("line_number").collect()
    assert [(r.line_number, r.line) for r in read] == list(enumerate(lines, 1))
    found = ingest.backfill_files(spark, f"{scratch}/in/*.txt", f"{scratch}/out", "files").orderBy("line_number")
    assert [r.route for r in found.collect()] == ["inventory", "error", "error", "inventory", "error"]


def test_two_redrives_keep_both_results(spark, scratch):
    for number in (1, 2):
        envelope = json.dumps({"error_message": "m", "error_type": "E", "raw_data": movement(number),
                               "timestamp": "2026-12-01T00:00:00"})
        tables = f"{scratch}/{number}"
        spark.createDataFrame([(number, START, bytearray(envelope.encode()), None)],
                              "message_id long, publish_time timestamp, data binary, acked_at timestamp"
                              ).write.parquet(f"{tables}/dead_letters.parquet")
        out = deadletters.dead_letter_redrive(spark, tables, output_root=f"{scratch}/out")
        assert [(r.message_id, r.route) for r in out.collect()] == [(number, "inventory")]
    assert spark.read.parquet(f"{scratch}/out/tables/inventory_logs").count() == 2


def test_merging_the_same_orders_again_changes_nothing(spark, scratch):
    tables = data_dir("sf0.001")
    first = orders.order_status_upsert(spark, tables, output_path=f"{scratch}/a").collect()
    again = orders.order_status_upsert(spark, tables, f"{scratch}/a", f"{scratch}/b").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    with pytest.raises(ValueError):
        orders.order_status_upsert(spark, tables, f"{scratch}/b", f"{scratch}/b")


def test_a_gap_fires_once_it_is_over(spark, scratch):
    order = json.dumps({
        "event_type": "order", "order_id": "o", "customer_id": "c", "order_date": "2026-12-20T00:00:00Z",
        "status": "pending", "total_amount": 1.5, "shipping_address": {"street": "s", "city": "c", "country": "DE"},
        "items": [{"product_id": "p", "product_name": "n", "quantity": 1, "price": 1.5}]})
    log = f"{scratch}/inbound_messages.parquet"
    land(spark, log, [(1, 1, order)])
    land(spark, log, [(2, 16, order), (3, 21, movement(3))])
    stream = ingest.message_stream(spark, ingest.message_log(scratch), max_files_per_trigger=1)
    result = jobs.run_alerts(conform(route_messages(stream)), f"{scratch}/out", jobs.DEFAULT_THRESHOLDS)
    low = F.col("alert") == "low_throughput"
    told = spark.read.parquet(f"{scratch}/out/firing").where(low).orderBy("window_start").collect()
    assert [r.window_start for r in told] == [START + timedelta(minutes=m) for m in (5, 10)]
    # The bucket from minute 20 on has no order yet, but may still get one.
    assert result.where(low & F.col("firing")).count() == 3


def test_a_fraction_is_no_whole_number(spark):
    values = ["1", "2.0", "1.0000000001", "1.00000000000000000001", "1e3", "true", "9223372036854775808"]
    rows = [(i, bytearray(movement(i).replace('"quantity_change": 1', f'"quantity_change": {v}').encode()))
            for i, v in enumerate(values)]
    found = conform(route_messages(spark.createDataFrame(rows, "message_id long, data binary")))
    fits = {r.message_id for r in found.where("conforms").select("message_id").collect()}
    assert fits == {0, 1, 4}
