"""Customers of the order table: who will order again, and whose data to anonymise."""

from __future__ import annotations

import secrets
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.orders import orders
from eventlake.session import new_workspace, timestamp_lit
from eventlake.sinks.layout import write_day_partitioned

CUTOFF = "2026-12-01T00:00:00Z"
#: The month ahead that a score speaks of.
MONTH = timedelta(days=31)
FEATURES = ["log_orders", "log_recent_orders", "log_days_since_last", "log_days_since_first"]


def purchase_history(rows: DataFrame, at: Column) -> DataFrame:
    """Customers with an order before ``at``: their number of orders, the features of their
    history, and ``ordered``, whether they order in the month from ``at``.

    Rows are first reduced to one per order, so a reseller's many rows are counted by
    many tasks.
    """
    date = F.col("order_date")
    past, ahead = date < at, (date >= at) & (date < at + F.lit(MONTH))
    per_order = (rows.where(F.col("customer_id").isNotNull() & (past | ahead))
                 .groupBy("customer_id", "order_id")
                 .agg(F.min(F.when(past, date)).alias("first"), F.max(F.when(past, date)).alias("last"),
                      F.max(ahead).alias("ahead")))

    def log_days(since: Column) -> Column:
        return F.log1p((F.unix_micros(at) - F.unix_micros(since)) / 86_400e6)

    known = F.col("first").isNotNull() & F.col("order_id").isNotNull()
    return (per_order.groupBy("customer_id")
            .agg(F.count_if(known).alias("orders_before"),
                 F.count_if(known & (F.col("last") >= at - F.lit(MONTH))).alias("_recent"),
                 F.min("first").alias("_first"), F.max("last").alias("_last"),
                 F.max("ahead").alias("ordered"))
            .where("_first is not null")
            .select("customer_id", "orders_before", "ordered",
                    F.log1p("orders_before").alias("log_orders"),
                    F.log1p("_recent").alias("log_recent_orders"),
                    log_days(F.col("_last")).alias("log_days_since_last"),
                    log_days(F.col("_first")).alias("log_days_since_first")))


def repeat_purchase_scores(spark: SparkSession, tables_dir: str,
                           cutoff: datetime | str = CUTOFF) -> DataFrame:
    """The probability that each customer orders in the month from ``cutoff``.

    A logistic regression learns from the month before: from what was known at its start and
    who ordered in it.  Nothing from ``cutoff`` on influences a score.  Where that month has
    only customers of one kind, all scores are their share, or 0.5 if it has none.
    """
    rows = orders(spark, tables_dir).select("customer_id", "order_id", "order_date")
    at = timestamp_lit(cutoff)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = purchase_history(rows.where(F.col("order_date") < at), at - F.lit(MONTH))
    examples = vectors.transform(known.withColumn("label", F.col("ordered").cast("double")))
    share = examples.agg(F.avg("label")).first()[0]
    customers = vectors.transform(purchase_history(rows, at))
    if share in (None, 0.0, 1.0):
        score = F.lit(0.5 if share is None else share)
    else:
        model = LogisticRegression(regParam=0.001).fit(examples.select("features", "label"))
        customers = model.transform(customers)
        score = vector_to_array("probability")[1]
    return customers.select("customer_id", "orders_before", "ordered", score.alias("score"))


def anonymised_orders(rows: DataFrame, as_of: datetime | str, days: int = 90) -> DataFrame:
    """Order rows in which customers without an order since ``days`` before ``as_of`` can't
    be recognised; ``anonymised`` marks their rows.

    Each such customer gets one new id, so counts of orders, revenue and customers stay.
    The id is a hash with a secret drawn for this call and kept nowhere; the query plan shows
    it, so plans and event logs of the run need the care that the old table needs.
    Rows without a customer stay as they are.
    """
    since = timestamp_lit(as_of) - F.make_dt_interval(F.lit(days))
    inactive = (rows.groupBy("customer_id").agg(F.max("order_date").alias("_last"))
                .where(F.col("customer_id").isNotNull() & (F.col("_last").isNull() | (F.col("_last") < since)))
                .select("customer_id", F.lit(True).alias("_inactive")))
    gone = F.col("anonymised")
    new_id = F.sha2(F.concat(F.lit(secrets.token_hex(32)), "customer_id"), 256)
    address = F.col("shipping_address")
    blank = address.withField("street", F.lit("")).withField("city", F.lit(""))
    return (rows.join(inactive, "customer_id", "left")
            .withColumn("anonymised", F.coalesce("_inactive", F.lit(False)))
            .withColumn("customer_id", F.when(gone, new_id).otherwise(F.col("customer_id")))
            .withColumn("shipping_address", F.when(gone, blank).otherwise(address))
            .select(*rows.columns, "anonymised"))


def anonymise_inactive_customers(spark: SparkSession, tables_dir: str,
                                 as_of: datetime | str = "2027-01-01T00:00:00Z", days: int = 90,
                                 output_path: str | None = None) -> DataFrame:
    """Rewrite the order table without the names and addresses of inactive customers.

    The new table goes to ``output_path``, a new folder by default, and takes the old
    one's place; whoever owns the old table retires it.  No intermediate copy is made.
    """
    path = output_path or new_workspace(spark, "anonymised_orders")
    write_day_partitioned(anonymised_orders(orders(spark, tables_dir), as_of, days), path, "order_date",
                          ("customer_id", "status"))
    return spark.read.parquet(path).select(
        "order_id", "customer_id", "order_date", "status", "total_amount", "shipping_address.street",
        "shipping_address.city", "shipping_address.country", "ingestion_timestamp", "anonymised")
