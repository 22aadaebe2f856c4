"""Skew-safe per-key helpers against plain per-key windows (brute force)."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.operators.ordered import (day_bucket, previous_in_key, running_sum_in_key,
                                         sessions)
from eventlake.sources.tables import read_table
from oracle import data_dir


def test_running_sum_matches_window(spark):
    rows = read_table(spark, data_dir("odd"), "inventory_logs").select(
        "inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "timestamp"
    ).dropDuplicates().withColumn("_day", day_bucket("timestamp"))
    order = ["timestamp", "inventory_id", "quantity_change", "reason"]
    ours = running_sum_in_key(rows, ["product_id", "warehouse_id"], order, "quantity_change",
                              "_day", "balance")
    w = Window.partitionBy("product_id", "warehouse_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    plain = rows.withColumn("balance", F.sum("quantity_change").over(w).cast("bigint"))
    assert ours.exceptAll(plain.select(ours.columns)).count() == 0


def test_previous_in_key_matches_lag(spark):
    rows = read_table(spark, data_dir("odd"), "user_activity").select(
        "user_id", "timestamp").dropDuplicates().withColumn("_day", day_bucket("timestamp"))
    ours = previous_in_key(rows, ["user_id"], ["timestamp"], ["timestamp"], "_day")
    w = Window.partitionBy("user_id").orderBy("timestamp")
    plain = rows.withColumn("prev_timestamp", F.lag("timestamp").over(w))
    assert ours.exceptAll(plain.select(ours.columns)).count() == 0


def test_sessions_match_single_window(spark):
    rows = read_table(spark, data_dir("odd"), "user_activity")
    ours = sessions(rows, "user_id", "timestamp", 1800)
    w = Window.partitionBy("user_id").orderBy("timestamp")
    gap = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(w))
    marked = rows.withColumn("_new", F.when(gap.isNull() | (gap > 1_800_000_000), 1)
                             .otherwise(0))
    numbered = marked.withColumn("_s", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    plain = numbered.groupBy("user_id", "_s").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count("*").alias("events")).drop("_s")
    assert ours.count() == plain.count()
    assert ours.exceptAll(plain).count() == 0
