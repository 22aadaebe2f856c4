"""Orders that don't reach their next status in time.

An order reaches a status when its first message with that status is published.  It stalls
there if no message with a more advanced status follows within the given hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.session import new_workspace, path_exists
from eventlake.streaming.jobs import for_new_messages, routed_stream, write_part

#: When an order reached each status, in the order in which statuses follow each other.
TIMES = [f"{status}_at" for status in S.STATUS_PROGRESSION]
STATE = f"order_id string, {', '.join(f'{name} timestamp' for name in TIMES)}, told array<string>"
STALLED = "order_id string, status string, waiting_since timestamp, deadline timestamp"


def reached(messages: DataFrame) -> DataFrame:
    """When each order of ``messages`` (order_id, status, publish_time) reached each status."""
    first = [F.min(F.when(F.col("status") == status, F.col("publish_time"))).alias(name)
             for status, name in zip(S.STATUS_PROGRESSION, TIMES)]
    return messages.where("order_id is not null").groupBy("order_id").agg(*first)


def _merged(*states: DataFrame) -> DataFrame:
    both = states[0]
    for state in states[1:]:
        both = both.unionByName(state, allowMissingColumns=True)
    return both.groupBy("order_id").agg(
        *[F.min(name).alias(name) for name in TIMES],
        F.array_distinct(F.flatten(F.collect_list("told"))).alias("told"))


def _stalls(clock: Column, hours: float) -> Column:
    """All places where an order stalled before ``clock``, as an array."""
    found = []
    for i, status in enumerate(S.STATUS_PROGRESSION[:-1]):
        since = F.col(TIMES[i])
        deadline = since + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(hours * 3600))
        later = F.least(*TIMES[i + 1:]) if i + 2 < len(TIMES) else F.col(TIMES[-1])
        stalled = since.isNotNull() & (deadline < clock) & (later.isNull() | (later > deadline))
        found.append(F.when(stalled, F.struct(F.lit(status).alias("status"), since.alias("waiting_since"),
                                              deadline.alias("deadline"))))
    return F.array_compact(F.array(*found))


def stalled(times: DataFrame, clock: Column, hours: float = 72) -> DataFrame:
    """One row for each order and status in which it stalled before ``clock``."""
    return times.select("order_id", F.explode(_stalls(clock, hours)).alias("stall")).select("order_id", "stall.*")


def watch_orders(routed: DataFrame, root: str, hours: float = 72) -> DataFrame:
    """Follow the orders of a routed stream and return all stalls when it ends.

    Time is that of the newest message.  Each micro-batch writes the orders that are found
    stalled to ``<root>/reports``, each stall once.  It reads and writes only orders that
    still wait, so what it handles doesn't grow with the age of the stream.  The result
    is drawn from all times, so it is right in whatever order messages came; a message
    that comes late can clear an order that was reported.
    """
    spark = routed.sparkSession

    def follow(fresh: DataFrame, epoch_id: int) -> None:
        new = reached(fresh.where("status is not null"))
        write_part(new, f"{root}/reached", epoch_id)
        before = f"{root}/clock/batch_id={epoch_id - 1}"
        earlier = spark.read.parquet(before).first()[0] if path_exists(spark, before) else None
        newest = fresh.agg(F.max("publish_time")).first()[0]
        now = max((t for t in (earlier, newest) if t is not None), default=None)
        write_part(spark.createDataFrame([(now,)], "at timestamp"), f"{root}/clock", epoch_id)

        states, waiting = [new.withColumn("told", F.array().cast("array<string>"))], f"{root}/waiting/batch_id={epoch_id - 1}"
        if path_exists(spark, waiting):
            states.append(spark.read.schema(STATE).parquet(waiting))
        clock = F.lit(now).cast("timestamp")
        judged = _merged(*states).withColumn(
            "stalls", F.filter(_stalls(clock, hours), lambda s: ~F.array_contains("told", s["status"]))).persist()
        write_part(judged.select("order_id", F.explode("stalls").alias("stall")).select("order_id", "stall.*"),
                   f"{root}/reports", epoch_id)
        told = F.concat("told", F.transform("stalls", lambda s: s["status"]))
        write_part(judged.where(F.col(TIMES[-1]).isNull()).select("order_id", *TIMES, told.alias("told")),
                   f"{root}/waiting", epoch_id)
        judged.unpersist()

    order = (F.col("route") == S.ROUTE_ORDER) & F.col("conforms")
    for_new_messages(routed.select("message_id", "publish_time", F.when(order, F.col("order_row.order_id")).alias("order_id"),
                                   F.when(order, F.col("order_row.status")).alias("status")), root, follow)
    if not path_exists(spark, f"{root}/clock/batch_id=*"):
        return spark.createDataFrame([], STALLED)
    clock = spark.read.schema("at timestamp").parquet(f"{root}/clock").agg(F.max("at")).first()[0]
    times = spark.read.schema(STATE).parquet(f"{root}/reached").groupBy("order_id").agg(
        *[F.min(name).alias(name) for name in TIMES])
    return stalled(times, F.lit(clock).cast("timestamp"), hours)


def stalled_orders(spark: SparkSession, tables_dir: str, hours: float = 72) -> DataFrame:
    """Every order and status of the live stream in which the order stalled."""
    return watch_orders(routed_stream(spark, tables_dir), new_workspace(spark, "stalled_orders"), hours)
