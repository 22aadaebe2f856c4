"""Basket analysis and order-versus-stock reconciliation.

A basket is the set of distinct product ids of an order's current row.
Pair counting first drops products that are in fewer than ``min_orders``
baskets (a pair cannot be more frequent than either of its products), then
counts the remaining pairs of each basket; the pairs of one order are
bounded by its line count, not by the data volume.  Itemsets of any size
use Spark's FP-growth, which grows frequent itemsets from conditional
trees partitioned by item instead of enumerating subsets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.inventory import MOVEMENT_KEY, movements
from eventlake.plans.orders import CURRENT_ORDER_ROWS_SQL, current_rows, order_baskets, orders


def _frequent_products(baskets: DataFrame, min_orders: int) -> DataFrame:
    return (baskets.select(F.explode("basket").alias("product_id"))
            .groupBy("product_id").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_orders).select("product_id"))


def co_purchase_pairs(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """``product_a < product_b`` pairs in at least ``min_orders`` baskets."""
    frequent = _frequent_products(baskets, min_orders)
    lines = baskets.select("order_id", F.explode("basket").alias("product_id"))
    kept = lines.join(frequent, "product_id", "left_semi")
    pruned = kept.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("b"))
    pairs = pruned.select(F.explode(F.flatten(F.transform(
        "b", lambda a, i: F.transform(F.slice("b", i + 2, F.size("b")),
                                      lambda c: F.struct(a.alias("product_a"),
                                                         c.alias("product_b")))))).alias("p"))
    return (pairs.groupBy("p.product_a", "p.product_b").agg(F.count("*").alias("orders"))
            .where(F.col("orders") >= min_orders))


def product_co_purchase(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders."""
    return co_purchase_pairs(order_baskets(spark, tables_dir), min_orders)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_fraction: float = 0.001,
                      min_count: int = 2) -> DataFrame:
    """Every product set contained in at least ``max(min_count,
    ceil(min_fraction x baskets))`` baskets, with its support."""
    from pyspark.ml.fpm import FPGrowth
    baskets = order_baskets(spark, tables_dir).where(F.size("basket") > 0).cache()
    n = baskets.count()
    if n == 0:
        baskets.unpersist()
        return spark.createDataFrame([], "items array<string>, support bigint")
    support = max(min_count, math.ceil(min_fraction * n))
    # FP-growth keeps itemsets with count >= ceil(minSupport * n).
    model = FPGrowth(itemsCol="basket", minSupport=(support - 0.5) / n,
                     minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("support"))


def sales_vs_inventory_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ordered against units booked out as sales, per day and product."""
    lines = current_rows(orders(spark, tables_dir), "order_date", "items").select(
        F.to_date("order_date").alias("day"), F.explode("items").alias("item"))
    ordered = lines.groupBy("day", F.col("item.product_id").alias("product_id")).agg(
        F.sum("item.quantity").cast("bigint").alias("units_ordered"))
    sold = (movements(spark, tables_dir).where(F.col("reason") == "sale")
            .select(*MOVEMENT_KEY).dropDuplicates()
            .groupBy(F.to_date("timestamp").alias("day"), "product_id")
            .agg((-F.sum("quantity_change")).cast("bigint").alias("units_sold")))
    joined = ordered.join(sold, ["day", "product_id"], "full_outer")
    u_o = F.coalesce("units_ordered", F.lit(0)).cast("bigint")
    u_s = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return joined.select("day", "product_id", u_o.alias("units_ordered"),
                         u_s.alias("units_sold"), (u_o - u_s).alias("difference"))


# --- expected results as DuckDB SQL (tables as views under their names) -------

PRODUCT_CO_PURCHASE_SQL = f"""
WITH baskets AS (SELECT order_id, list_distinct(list_transform(items, lambda x: x.product_id)) AS b
                 FROM ({CURRENT_ORDER_ROWS_SQL})),
lines AS (SELECT order_id, unnest(b) AS product_id FROM baskets)
SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders
FROM lines a JOIN lines c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

SALES_VS_INVENTORY_RECONCILIATION_SQL = f"""
WITH ordered AS (
  SELECT CAST(order_date AS DATE) AS day, item.product_id AS product_id,
         CAST(SUM(item.quantity) AS BIGINT) AS units_ordered
  FROM (SELECT order_date, unnest(items) AS item FROM ({CURRENT_ORDER_ROWS_SQL})) GROUP BY 1, 2),
sold AS (
  SELECT CAST(timestamp AS DATE) AS day, product_id,
         CAST(-SUM(quantity_change) AS BIGINT) AS units_sold
  FROM (SELECT DISTINCT inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp
        FROM inventory_logs WHERE reason = 'sale') GROUP BY 1, 2)
SELECT COALESCE(o.day, s.day) AS day, COALESCE(o.product_id, s.product_id) AS product_id,
       COALESCE(units_ordered, 0) AS units_ordered, COALESCE(units_sold, 0) AS units_sold,
       COALESCE(units_ordered, 0) - COALESCE(units_sold, 0) AS difference
FROM ordered o FULL OUTER JOIN sold s ON o.day = s.day AND o.product_id = s.product_id
"""
