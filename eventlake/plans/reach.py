"""How many different customers ordered in any period, without reading the orders again.

Each day is summarised once as a sketch of its customers.  Sketches of several days merge
into one for all of them, in which a customer of many days counts once.  A sketch takes
128 KB at most, however many orders the day had.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.orders import orders
from eventlake.session import new_workspace

#: A sketch keeps 2 ** 14 values: up to so many customers the number is exact, beyond that
#: its standard error is 0.8 %.
SKETCH_BITS = 14


def summarise_days(rows: DataFrame, path: str, earlier: str | None = None) -> None:
    """Write one summary for each day with orders in ``rows`` to the new folder ``path``.

    Summaries in the folder ``earlier`` are taken over, merged with the new rows of their
    day.  Merging rows that a summary already has changes nothing.  Rows without a customer
    or a date count nowhere; an empty customer_id is a customer.
    """
    if earlier == path:
        raise ValueError("write the merged summaries to a new folder, then switch to it")
    # Sketches pass over empty texts, hence the letter.
    customer = F.concat(F.lit("c"), "customer_id")
    days = (rows.where("order_date is not null and customer_id is not null")
            .groupBy(F.to_date("order_date").alias("day"))
            .agg(F.theta_sketch_agg(customer, SKETCH_BITS).alias("customers")))
    if earlier:
        days = (days.union(rows.sparkSession.read.parquet(earlier)).groupBy("day")
                .agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers")))
    days.write.parquet(path)


def calendar_periods(summaries: DataFrame) -> list[tuple[date, date]]:
    """From the first day of every month with orders to the last day of it and of every
    later one."""
    months = sorted(r.month for r in summaries.select(F.trunc("day", "month").alias("month")).distinct().collect())
    ends = [(m.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1) for m in months]
    return [(first, last) for i, first in enumerate(months) for last in ends[i:]]


def customers_in(summaries: DataFrame, periods: Iterable[tuple[date, date]]) -> DataFrame:
    """``first_day``, ``last_day`` and ``customers`` of each period, both days included.

    Whole months inside a period are answered from one merged summary each, so a long
    period reads few.
    """
    spark = summaries.sparkSession
    asked = spark.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    month = F.trunc("day", "month")
    days = summaries.select(month.alias("month"), "day", "customers")
    months = (days.groupBy("month").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
              .select("month", F.lit(None).cast("date").alias("day"), "customers"))
    held = asked.join(days.select("month", "day"),
                      F.col("day").between(F.col("first_day"), F.col("last_day")))
    whole = (F.col("month") >= F.col("first_day")) & (F.last_day("month") <= F.col("last_day"))
    parts = held.select("first_day", "last_day", "month", F.when(~whole, F.col("day")).alias("day")).distinct()
    pieces = days.union(months).withColumnsRenamed({"month": "_month", "day": "_day"})
    merged = (parts.join(pieces, (F.col("month") == F.col("_month")) & F.col("day").eqNullSafe(F.col("_day")))
              .groupBy("first_day", "last_day")
              .agg(F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_BITS)).alias("customers")))
    return asked.join(merged, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))


def distinct_customers_any_period(spark: SparkSession, tables_dir: str,
                                  periods: Iterable[tuple[date, date]] | None = None) -> DataFrame:
    """Summarise the order table by day, then answer ``periods`` from the summaries; by
    default every span of calendar months."""
    path = new_workspace(spark, "customer_summaries")
    summarise_days(orders(spark, tables_dir), path)
    summaries = spark.read.parquet(path)
    return customers_in(summaries, calendar_periods(summaries) if periods is None else periods)


CUSTOMERS_BY_MONTHS_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders
                WHERE order_date IS NOT NULL),
periods AS (SELECT a.month AS first_day, last_day(b.month) AS last_day
            FROM months a JOIN months b ON a.month <= b.month)
SELECT first_day, last_day, COUNT(DISTINCT customer_id) AS customers
FROM periods JOIN shop_orders ON CAST(order_date AS DATE) BETWEEN first_day AND last_day
GROUP BY ALL
"""
