"""Streaming jobs: de-duplication, windowed counts, order throughput,
activity sessions and continuous alert evaluation.

Every job works on the messages that are new in a micro-batch.  Counts are kept as one
set of sums per batch, which add up to the current figures: no event is too late to
count, and a replayed batch replaces its own sums.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.conform import conform
from eventlake.operators.deliveries import first_deliveries
from eventlake.operators.ordered import as_fragments, sessions, stitch_fragments
from eventlake.operators.route import route_messages
from eventlake.plans.alerts import bucket_of
from eventlake.plans.ingest import message_log, message_stream
from eventlake.session import clock, new_workspace, path_exists, prepare_session, replace_partition

Now = datetime | str | None


def for_new_messages(stream: DataFrame, root: str, step: Callable[[DataFrame, int], None]) -> None:
    """Run ``stream`` over all available input and hand each micro-batch's first
    deliveries to ``step``, with the batch's number."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        with first_deliveries(batch, f"{root}/_seen", f"{epoch_id:09d}") as fresh:
            step(fresh, epoch_id)

    (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def write_part(rows: DataFrame, path: str, epoch_id: int) -> None:
    """One micro-batch's share of a table; writing it again replaces it whole."""
    replace_partition(rows, path, "batch_id", str(epoch_id))


def routed_stream(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The message stream, routed and conformed, redeliveries included."""
    prepare_session(spark)
    return conform(route_messages(message_stream(spark, message_log(tables_dir)), clock(now)))


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream with each message_id once."""
    root = new_workspace(spark, "dedupe_stream")
    path = f"{root}/messages"
    for_new_messages(message_stream(spark, message_log(tables_dir)), root,
                     lambda fresh, epoch_id: write_part(fresh, path, epoch_id))
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(path).select("message_id", "publish_time", "data")


def stream_route_counts_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per minute of publish time and route, kept up to date."""
    root = new_workspace(spark, "route_counts_stream")
    keys = ["window_start", "route"]

    def count(fresh: DataFrame, epoch_id: int) -> None:
        window = bucket_of(F.col("publish_time"), 60).alias("window_start")
        write_part(fresh.groupBy(window, "route").agg(F.count("*").alias("messages")),
                   f"{root}/counts", epoch_id)

    for_new_messages(routed_stream(spark, tables_dir), root, count)
    return (spark.read.parquet(f"{root}/counts").groupBy(*keys)
            .agg(F.sum("messages").cast("bigint").alias("messages")))


def stream_order_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conforming orders and revenue per five minutes of event time."""
    root = new_workspace(spark, "order_throughput_stream")

    def count(fresh: DataFrame, epoch_id: int) -> None:
        orders = fresh.where((F.col("route") == S.ROUTE_ORDER) & F.col("conforms"))
        amount = F.col("order_row.total_amount").cast("decimal(20,6)")
        write_part(orders.groupBy(bucket_of(F.col("event_time"), 300).alias("window_start"))
                   .agg(F.count("*").alias("orders"), F.sum(amount).alias("revenue")),
                   f"{root}/counts", epoch_id)

    for_new_messages(routed_stream(spark, tables_dir), root, count)
    return (spark.read.parquet(f"{root}/counts").groupBy("window_start")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("revenue").cast("double").alias("revenue")))


def _latest_sessions(state: DataFrame) -> DataFrame:
    newest = state.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return state.join(newest, ["user_id", "batch_id"], "left_semi")


def stream_activity_sessions(spark: SparkSession, tables_dir: str,
                             gap_minutes: int = 30) -> DataFrame:
    """Sessions of conforming activity events by event time.

    The session table is the state: each micro-batch cuts its own events
    into fragments, reads the current sessions of the users it touched,
    stitches both and writes the result for those users under its batch id.
    A user's current sessions are those of the newest batch that touched
    the user, so late events merge into, or split, earlier sessions.
    """
    root = new_workspace(spark, "sessions_stream")
    state_path = f"{root}/sessions"
    gap = gap_minutes * 60
    activity = routed_stream(spark, tables_dir).where(
        (F.col("route") == S.ROUTE_ACTIVITY) & F.col("conforms")).select(
        "message_id", "publish_time", F.col("user_activity_row.user_id").alias("user_id"), "event_time")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        touched = batch.select("user_id").distinct()
        parts = [as_fragments(sessions(batch, "user_id", "event_time", gap), "user_id")]
        if path_exists(spark, f"{state_path}/batch_id=*"):
            earlier = spark.read.parquet(state_path).where(F.col("batch_id") < epoch_id)
            current = _latest_sessions(earlier).join(touched, "user_id", "left_semi")
            parts.append(as_fragments(current, "user_id"))
        union = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        merged = stitch_fragments(union, "user_id", gap)
        write_part(merged, state_path, epoch_id)

    for_new_messages(activity, root, merge)
    return _latest_sessions(spark.read.parquet(state_path)).select(
        "user_id", "session_start", "session_end", "events")


ALERT_RULES = {
    "high_error_rate": (60, "critical"),
    "low_throughput": (300, "warning"),
    "write_failures": (60, "critical"),
}


def _alert_flags(routed: DataFrame) -> DataFrame:
    valid = F.col("route") != S.ROUTE_ERROR
    fails = valid & ~F.coalesce(F.col("conforms"), F.lit(True))
    flags = F.array(
        F.struct(F.lit("high_error_rate").alias("alert"),
                 bucket_of(F.col("publish_time"), 60).alias("window_start"),
                 (~valid).cast("int").alias("hit")),
        F.struct(F.lit("low_throughput").alias("alert"),
                 bucket_of(F.col("publish_time"), 300).alias("window_start"),
                 (F.col("route") == S.ROUTE_ORDER).cast("int").alias("hit")),
        F.struct(F.lit("write_failures").alias("alert"),
                 bucket_of(F.col("publish_time"), 60).alias("window_start"),
                 fails.cast("int").alias("hit")))
    return routed.select(F.explode(flags).alias("f")).select("f.*")


def _breached(alert: Column, value: Column, thresholds: dict[str, int]) -> Column:
    return (F.when(alert == "high_error_rate", value > thresholds["high_error_rate"])
            .when(alert == "low_throughput", value < thresholds["low_throughput"])
            .otherwise(value > thresholds["write_failures"]))


DEFAULT_THRESHOLDS = {"high_error_rate": 10, "low_throughput": 1, "write_failures": 0}


def evaluate_alerts(counts: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Every bucket of each alert between the first and the last counted one, buckets
    without messages included; ``closed`` is false for the last, which may still fill."""
    totals = counts.groupBy("alert", "window_start").agg(F.sum("value").alias("value"))
    frames = []
    for alert, (seconds, severity) in ALERT_RULES.items():
        own = totals.where(F.col("alert") == alert)
        bounds = own.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
        step = F.expr(f"make_dt_interval(0, 0, 0, {seconds})")
        spine = bounds.select("hi", F.explode(F.sequence("lo", "hi", step)).alias("window_start"))
        dense = spine.join(own.select("window_start", "value"), "window_start", "left").select(
            F.lit(alert).alias("alert"), "window_start",
            F.coalesce("value", F.lit(0)).cast("bigint").alias("value"),
            (F.col("window_start") < F.col("hi")).alias("closed"))
        breached = _breached(F.col("alert"), F.col("value"), limits)
        frames.append(dense.select("alert", "window_start", "value", breached.alias("breached"),
                                   breached.alias("firing"), F.lit(severity).alias("severity"), "closed"))
    return reduce(DataFrame.unionByName, frames)


def run_alerts(routed: DataFrame, root: str, limits: dict[str, int]) -> DataFrame:
    """Count the buckets of all alerts over a routed stream.

    Each micro-batch also writes to ``<root>/firing`` the alerts that fire since it came:
    of buckets that are closed, empty ones too, and each once.
    """
    spark, path, firing = routed.sparkSession, f"{root}/counts", f"{root}/firing"

    def evaluate(fresh: DataFrame, epoch_id: int) -> None:
        write_part(_alert_flags(fresh).groupBy("alert", "window_start")
                   .agg(F.sum("hit").cast("bigint").alias("value")), path, epoch_id)
        if not path_exists(spark, f"{path}/batch_id=*"):
            return
        now = evaluate_alerts(spark.read.parquet(path), limits).where("closed and firing").drop("closed")
        if path_exists(spark, f"{firing}/batch_id=*"):
            told = spark.read.parquet(firing).where(F.col("batch_id") < epoch_id)
            now = now.join(told.select("alert", "window_start"), ["alert", "window_start"], "left_anti")
        write_part(now, firing, epoch_id)

    for_new_messages(routed, root, evaluate)
    return evaluate_alerts(spark.read.parquet(path), limits).drop("closed")


def stream_alert_evaluation(spark: SparkSession, tables_dir: str,
                            thresholds: dict[str, int] | None = None) -> DataFrame:
    """Error-rate, low-throughput and write-failure alerts over the stream: every bucket
    of each alert over the span of the stream, empty buckets included."""
    return run_alerts(routed_stream(spark, tables_dir), new_workspace(spark, "alerts_stream"),
                      {**DEFAULT_THRESHOLDS, **(thresholds or {})})
