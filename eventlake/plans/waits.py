"""How long customers take to order again, those still waiting included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.ordered import day_bucket, next_in_key
from eventlake.plans.orders import CURRENT_ORDER_ROWS_SQL, current_rows, orders
from eventlake.session import timestamp_lit

AS_OF = "2027-01-01T00:00:00Z"
DAY = 86_400_000_000


def reorder_curve(placed: DataFrame, as_of: datetime | str) -> DataFrame:
    """The share of customers who have not ordered again, by days since their last order.

    ``placed`` holds ``customer_id`` and ``order_date``, one row per order.  Every order
    starts a wait that the customer's next order ends; waits still open at ``as_of`` count
    among those who wait for as long as they have lasted (the Kaplan-Meier estimate).  One
    row for each day up to the longest wait.
    """
    now = timestamp_lit(as_of)
    placed = (placed.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= now))
              .withColumn("_day", day_bucket("order_date")))
    waits = next_in_key(placed, ["customer_id"], ["order_date"], ["order_date"], "_day")
    until = F.coalesce("next_order_date", now)
    length = F.expr("_wait div {}".format(DAY)).cast("int")
    by_length = (waits.select((F.unix_micros(until) - F.unix_micros("order_date")).alias("_wait"),
                              F.col("next_order_date").isNotNull().alias("ended"))
                 .groupBy(length.alias("day"))
                 .agg(F.count("*").alias("waits"), F.count_if("ended").alias("ordered")))
    days = by_length.agg(F.max("day").alias("last")).where("last is not null").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    # One row a day from here on, so one task can hold the series.
    longer, so_far = Window.orderBy(F.desc("day")), Window.orderBy("day")
    counts = days.join(by_length, "day", "left").select(
        "day", F.sum(F.coalesce("waits", F.lit(0))).over(longer).alias("waiting"),
        F.coalesce("ordered", F.lit(0)).alias("ordered"))
    return counts.withColumn("not_yet", F.product(1 - F.col("ordered") / F.col("waiting")).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)))


def time_to_next_order(spark: SparkSession, tables_dir: str, as_of: datetime | str = AS_OF) -> DataFrame:
    """The curve of the order table, each order counted once by its current row."""
    return reorder_curve(current_rows(orders(spark, tables_dir), "customer_id", "order_date"), as_of)


TIME_TO_NEXT_ORDER_SQL = f"""
WITH waits AS (
  SELECT order_date, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next
  FROM ({CURRENT_ORDER_ROWS_SQL}) WHERE order_date <= TIMESTAMPTZ '2027-01-01 00:00:00+00'),
lengths AS (
  SELECT (epoch_us(COALESCE(next, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(order_date))
           // {DAY} AS day, next IS NOT NULL AS ended FROM waits),
days AS (SELECT CAST(unnest(range(0, (SELECT max(day) + 1 FROM lengths))) AS INTEGER) AS day),
counts AS (
  SELECT d.day, (SELECT COUNT(*) FROM lengths l WHERE l.day >= d.day) AS waiting,
         (SELECT COUNT(*) FROM lengths l WHERE l.day = d.day AND ended) AS ordered FROM days d)
SELECT day, waiting, ordered, product(1 - ordered / waiting) OVER (ORDER BY day) AS not_yet FROM counts
"""
