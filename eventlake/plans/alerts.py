"""Threshold alerts as windowed aggregates over the message log.

Each alert aligns a count to epoch-aligned buckets, compares it with a
threshold and requires the breach to last a number of buckets.  Output rows:
``window_start, value, breached, firing, severity``, one per bucket from the
bucket of the earliest time to that of the latest, empty buckets included.

Counts are aggregated per bucket before anything else, so the final frame
has one row per bucket of the covered time span, whatever the data volume;
the spine of buckets is generated from the span with ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.conform import conform
from eventlake.plans.messages import routed
from eventlake.sources.tables import read_table

ALERT_COLUMNS = ("window_start", "value", "breached", "firing", "severity")


def bucket_of(ts: Column, seconds: int) -> Column:
    """Start of the half-open, epoch-aligned bucket holding ``ts``."""
    micros = F.unix_micros(ts)
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def bucket_spine(bounds: DataFrame, seconds: int) -> DataFrame:
    """Every bucket start between the ``lo`` and ``hi`` columns of the single
    row of ``bounds`` (both bucket starts), inclusive."""
    step = F.expr(f"make_dt_interval(0, 0, 0, {seconds})")
    return bounds.select(F.explode(F.sequence("lo", "hi", step)).alias("window_start"))


def counts_on_spine(events: DataFrame, time_col: str, flag: Column, seconds: int) -> DataFrame:
    """Per-bucket count of rows where ``flag`` holds, over the full spine of
    buckets spanned by ``time_col``; empty buckets count 0."""
    bucketed = events.select(bucket_of(F.col(time_col), seconds).alias("window_start"),
                             flag.alias("_flag"))
    per_bucket = bucketed.groupBy("window_start").agg(
        F.count_if(F.col("_flag")).alias("value"))
    bounds = per_bucket.agg(F.min("window_start").alias("lo"),
                            F.max("window_start").alias("hi"))
    spine = bucket_spine(bounds, seconds)
    return (spine.join(per_bucket, "window_start", "left")
            .select("window_start", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))


def _alert(counts: DataFrame, breached: Column, severity: str) -> DataFrame:
    return counts.select("window_start", "value", breached.alias("breached"),
                         breached.alias("firing"), F.lit(severity).alias("severity"))


def _per_message(spark: SparkSession, tables_dir: str, with_conform: bool = False) -> DataFrame:
    df = routed(spark, tables_dir)
    if with_conform:
        df = conform(df)
        fails = (F.col("route") != S.ROUTE_ERROR) & ~F.coalesce(F.col("conforms"), F.lit(True))
        return df.select("message_id", "publish_time", "route",
                         fails.alias("write_failure")).dropDuplicates(["message_id"])
    return df.select("message_id", "publish_time", "route").dropDuplicates(["message_id"])


def alert_high_error_rate(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """More than ``threshold`` dead-letter routings in a minute; critical."""
    counts = counts_on_spine(_per_message(spark, tables_dir), "publish_time",
                             F.col("route") == S.ROUTE_ERROR, 60)
    return _alert(counts, F.col("value") > threshold, "critical")


def alert_low_throughput(spark: SparkSession, tables_dir: str, threshold: int = 1) -> DataFrame:
    """Fewer than ``threshold`` valid orders in five minutes; warning."""
    counts = counts_on_spine(_per_message(spark, tables_dir), "publish_time",
                             F.col("route") == S.ROUTE_ORDER, 300)
    return _alert(counts, F.col("value") < threshold, "warning")


def alert_write_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any valid event in a minute that does not fit its table; critical."""
    counts = counts_on_spine(_per_message(spark, tables_dir, with_conform=True),
                             "publish_time", F.col("write_failure"), 60)
    return _alert(counts, F.col("value") > 0, "critical")


def dlq_backlog(dead_letters: DataFrame, threshold: int = 100, duration_buckets: int = 5,
                seconds: int = 60) -> DataFrame:
    """Unacknowledged dead letters at the end of each minute.

    A letter joins the backlog in the bucket of its ``publish_time`` and
    leaves it in the bucket of its acknowledgement (never, when ``acked_at``
    is null).  The backlog is a running sum over per-bucket arrivals minus
    departures; the running window has one row per minute of the span.
    """
    pub = F.col("publish_time")
    left_at = F.when(F.col("acked_at").isNotNull(), F.greatest(pub, F.col("acked_at")))
    moves = dead_letters.select(
        F.explode(F.array(
            F.struct(bucket_of(pub, seconds).alias("b"), F.lit(1).alias("d")),
            F.when(left_at.isNotNull(),
                   F.struct(bucket_of(left_at, seconds).alias("b"), F.lit(-1).alias("d"))),
        )).alias("m")).where(F.col("m").isNotNull())
    per_bucket = moves.groupBy(F.col("m.b").alias("window_start")).agg(
        F.sum("m.d").alias("delta"))
    bounds = dead_letters.agg(
        bucket_of(F.min(pub), seconds).alias("lo"),
        bucket_of(F.greatest(F.max(pub), F.coalesce(F.max("acked_at"), F.max(pub))),
                  seconds).alias("hi"))
    spine = bucket_spine(bounds, seconds)
    ordered = Window.orderBy("window_start")
    frame = ordered.rowsBetween(-(duration_buckets - 1), 0)
    backlog = (spine.join(per_bucket, "window_start", "left")
               .withColumn("value", F.sum(F.coalesce("delta", F.lit(0))).over(
                   ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")))
    breached = F.col("value") > threshold
    return (backlog
            .withColumn("breached", breached)
            .withColumn("_run", F.min(F.col("breached").cast("int")).over(frame))
            .withColumn("_n", F.count("*").over(frame))
            .select("window_start", "value", "breached",
                    ((F.col("_run") == 1) & (F.col("_n") == duration_buckets)).alias("firing"),
                    F.lit("warning").alias("severity")))


def alert_dlq_backlog(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Unacknowledged dead letters above ``threshold`` for five minutes."""
    return dlq_backlog(read_table(spark, tables_dir, "dead_letters"), threshold)


# --- expected results as DuckDB SQL (tables as views under their names) -------

ALERT_DLQ_BACKLOG_SQL = """
WITH moves AS (
  SELECT epoch_us(publish_time) // 60000000 AS b, 1 AS d FROM dead_letters
  UNION ALL
  SELECT epoch_us(greatest(publish_time, acked_at)) // 60000000, -1 FROM dead_letters
  WHERE acked_at IS NOT NULL),
per AS (SELECT b, SUM(d) AS delta FROM moves GROUP BY b),
bounds AS (SELECT MIN(epoch_us(publish_time)) // 60000000 AS lo,
                  greatest(MAX(epoch_us(publish_time)), COALESCE(MAX(epoch_us(acked_at)), 0))
                    // 60000000 AS hi FROM dead_letters),
spine AS (SELECT unnest(range(lo, hi + 1)) AS b FROM bounds),
v AS (SELECT s.b, CAST(SUM(COALESCE(p.delta, 0)) OVER (ORDER BY s.b) AS BIGINT) AS value
      FROM spine s LEFT JOIN per p ON s.b = p.b),
f AS (SELECT b, value, value > 100 AS breached,
             MIN(CASE WHEN value > 100 THEN 1 ELSE 0 END) OVER w AS run, COUNT(*) OVER w AS n
      FROM v WINDOW w AS (ORDER BY b ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT make_timestamptz(b * 60000000) AS window_start, value, breached,
       (run = 1 AND n = 5) AS firing, 'warning' AS severity
FROM f
"""
