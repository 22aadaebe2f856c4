"""Live orders with the customer's history from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.ordered import day_bucket, previous_in_key
from eventlake.plans.orders import MONEY, current_rows, orders
from eventlake.session import new_workspace, written
from eventlake.streaming.jobs import for_new_messages, routed_stream, write_part

KEY = ["customer_id", "day"]
ENRICHED = ("message_id long, order_id string, customer_id string, order_date timestamp, "
            "total_amount double, previous_orders long, previous_revenue double, last_order_at timestamp")


def order_history(rows: DataFrame) -> DataFrame:
    """Each order once, with the time of the customer's order before it."""
    current = (current_rows(rows, "order_id", "customer_id", "order_date", "total_amount")
               .where("customer_id is not null and order_id is not null and order_date is not null")
               .withColumn("day", day_bucket("order_date")))
    return previous_in_key(current, ["customer_id"], ["order_date", "order_id"], ["order_date"], "day")


def with_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """``live`` orders (message_id, order_id, customer_id, order_date, total_amount) with
    the number, revenue and latest time of the customer's earlier orders, the order's own
    row in ``history`` left out.

    Orders are put in sequence by customer and day.  Only one row of sums a day is
    carried on, so a reseller's live and past orders are never paired with each other.
    """
    past = (history.join(live.select("customer_id").distinct(), "customer_id", "left_semi")
            .select(*KEY, F.unix_micros("order_date").alias("at"), F.lit(1).alias("n"),
                    F.col("total_amount").cast(MONEY).alias("amount"),
                    F.struct("order_date", "order_id", "prev_order_date").alias("last")))
    now = live.withColumn("day", day_bucket("order_date")).withColumn("at", F.unix_micros("order_date"))
    both = past.unionByName(now.select(*KEY, "at", F.struct(*live.columns).alias("live")),
                            allowMissingColumns=True)
    sums = {"n": F.sum, "amount": F.sum, "last": F.max}
    earlier = Window.partitionBy(*KEY).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = both.select(*KEY, "live", *[f(c).over(earlier).alias(c) for c, f in sums.items()]).where(
        "live is not null")
    days_before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*KEY).agg(*[f(c).alias(c) for c, f in sums.items()])
               .select(*KEY, *[f(c).over(days_before).alias(f"{c}_before") for c, f in sums.items()]))
    own = history.select("order_id", F.col("customer_id").alias("own_customer"),
                         F.col("order_date").alias("own_date"), F.col("total_amount").cast(MONEY).alias("own"))
    joined = (same_day.join(carried, KEY).select("live.*", *sums, *[f"{c}_before" for c in sums])
              .join(own, "order_id", "left"))

    counted = F.coalesce((F.col("own_customer") == F.col("customer_id"))
                         & (F.col("own_date") < F.col("order_date")), F.lit(False))

    def total(name: str):
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))

    last = F.coalesce("last", "last_before")
    return joined.select(
        *live.columns, (total("n") - counted.cast("int")).cast("long").alias("previous_orders"),
        (total("amount") - F.when(counted, F.coalesce("own", F.lit(0))).otherwise(0))
        .cast("double").alias("previous_revenue"),
        F.when(last["order_id"] == F.col("order_id"), last["prev_order_date"])
        .otherwise(last["order_date"]).alias("last_order_at"))


def stream_order_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live order message once, with its customer's history in the warehouse.

    Each micro-batch writes its enriched orders as it ends; a replayed one replaces them.
    """
    root = new_workspace(spark, "order_enrichment")
    history = written(order_history(orders(spark, tables_dir)), "order_history")
    live = (routed_stream(spark, tables_dir)
            .where((F.col("route") == S.ROUTE_ORDER) & F.col("conforms"))
            .select("message_id", "publish_time", "order_row"))

    def enrich(fresh: DataFrame, epoch_id: int) -> None:
        rows = fresh.select("message_id", *[f"order_row.{c}" for c in
                                            ("order_id", "customer_id", "order_date", "total_amount")])
        write_part(with_history(rows, history), f"{root}/orders", epoch_id)

    for_new_messages(live, root, enrich)
    return spark.read.schema(ENRICHED).parquet(f"{root}/orders")
