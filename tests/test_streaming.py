"""Streaming jobs: laws that hold after the stream has consumed the log."""

from pyspark.sql import functions as F

from eventlake.operators.conform import conform
from eventlake.operators.ordered import sessions
from eventlake.plans import messages
from eventlake.sources.tables import read_table
from eventlake.streaming import (dedupe_redelivered_messages, stream_activity_sessions,
                                 stream_route_counts_windowed)
from oracle import data_dir


def _distinct_ids(spark, tables):
    return read_table(spark, tables, "inbound_messages").select("message_id").distinct().count()


def test_dedupe_keeps_each_message_once(spark):
    tables = data_dir("sf0.001")
    out = dedupe_redelivered_messages(spark, tables)
    assert out.count() == _distinct_ids(spark, tables)
    assert out.select("message_id").distinct().count() == out.count()


def test_windowed_route_counts_sum_to_messages(spark):
    tables = data_dir("sf0.001")
    counts = stream_route_counts_windowed(spark, tables)
    assert counts.agg(F.sum("messages")).first()[0] == _distinct_ids(spark, tables)


def test_stream_sessions_equal_batch_sessions(spark):
    tables = data_dir("sf0.001")
    streamed = stream_activity_sessions(spark, tables)
    routed = conform(messages.routed(spark, tables, "2027-01-01T00:00:00Z")
                     .dropDuplicates(["message_id"]))
    activity = routed.where((F.col("route") == "user_activity") & F.col("conforms")).select(
        F.col("user_activity_row.user_id").alias("user_id"), "event_time")
    batch = sessions(activity, "user_id", "event_time", 1800)
    assert sorted(streamed.collect()) == sorted(batch.select(streamed.columns).collect())
