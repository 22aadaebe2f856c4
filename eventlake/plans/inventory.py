"""Reports over the stock-movement table (``inventory_logs``).

Retried inserts and replayed loads leave copies of a movement that differ at
most in ``ingestion_timestamp``; :func:`distinct_movements` keeps each
movement once.  Product popularity is heavily skewed, so per-product work is
either a map-side-combined aggregate or runs per (product, warehouse, day)
with a small per-pair carry (see ``operators.ordered``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.ordered import day_bucket, running_sum_in_key
from eventlake.session import clock, new_workspace, timestamp_lit
from eventlake.sources.tables import read_table

Instant = datetime | str | None
MOVEMENT_KEY = ("inventory_id", "product_id", "warehouse_id", "quantity_change", "reason",
                "timestamp")
PAIR = ("product_id", "warehouse_id")


def _as_of(as_of: Instant) -> Column:
    return clock(None) if as_of is None else timestamp_lit(as_of)


def movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_logs")


def distinct_movements(rows: DataFrame) -> DataFrame:
    """One row per movement; ``ingestion_timestamp`` is the earliest
    non-null load time of its copies (NULL if all are null)."""
    return rows.groupBy(*MOVEMENT_KEY).agg(
        F.min("ingestion_timestamp").alias("ingestion_timestamp"))


def dedupe_inventory_logs(spark: SparkSession, tables_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Rewrite the movement table with each movement once.

    The deduplicated rows are written to ``output_path`` (a new scratch
    folder by default) and read back; running the job on its own output
    gives the same rows.
    """
    out = output_path or f"{new_workspace(spark, 'inventory_dedupe')}/inventory_logs"
    distinct_movements(movements(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def inventory_low_stock(spark: SparkSession, tables_dir: str, as_of: Instant = None,
                        days: int = 7) -> DataFrame:
    """Product and warehouse pairs with negative net movement over the
    trailing ``days`` x 24 hours (no upper bound)."""
    rows = movements(spark, tables_dir).where(
        F.col("timestamp") >= _as_of(as_of) - F.make_dt_interval(F.lit(days)))
    return (rows.groupBy(*PAIR)
            .agg(F.sum("quantity_change").cast("bigint").alias("net_quantity_change"),
                 F.count("*").alias("transaction_count"),
                 F.max("timestamp").alias("last_update"))
            .where(F.col("net_quantity_change") < 0)
            .orderBy("net_quantity_change"))


def stock_on_hand(spark: SparkSession, tables_dir: str, as_of: Instant = None) -> DataFrame:
    """Stock per product and warehouse from all distinct movements up to
    ``as_of``."""
    rows = movements(spark, tables_dir).where(F.col("timestamp") <= _as_of(as_of))
    distinct = rows.select(*MOVEMENT_KEY).dropDuplicates()
    return distinct.groupBy(*PAIR).agg(
        F.sum("quantity_change").cast("bigint").alias("on_hand"),
        F.count("*").alias("movements"), F.max("timestamp").alias("last_movement"))


def stock_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance after every distinct movement of each product in each
    warehouse, and the first movement that takes it below zero."""
    distinct = movements(spark, tables_dir).select(*MOVEMENT_KEY).dropDuplicates() \
        .withColumn("_day", day_bucket("timestamp"))
    order = ["timestamp", "inventory_id", "quantity_change", "reason"]
    balanced = running_sum_in_key(distinct, PAIR, order, "quantity_change", "_day", "balance")
    first_neg = balanced.where(F.col("balance") < 0).groupBy(*PAIR).agg(
        F.min(F.struct(*order)).alias("_first"))
    flagged = balanced.join(first_neg, list(PAIR), "left")
    is_first = F.coalesce(F.struct(*order) == F.col("_first"), F.lit(False))
    return flagged.select("inventory_id", "product_id", "warehouse_id", "timestamp",
                          "quantity_change", "reason", "balance",
                          is_first.alias("first_negative"))


def warehouse_daily_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units booked in and out per warehouse, day and reason, every stored row counted.
    ``units_in`` sums positive changes, ``units_out`` the magnitude of negative ones."""
    q = F.col("quantity_change")
    return movements(spark, tables_dir).groupBy(
        "warehouse_id", F.to_date("timestamp").alias("day"), "reason").agg(
        F.count("*").alias("movements"),
        F.sum(F.when(q > 0, q).otherwise(0)).cast("bigint").alias("units_in"),
        F.sum(F.when(q < 0, -q).otherwise(0)).cast("bigint").alias("units_out"),
        F.coalesce(F.sum("quantity_change"), F.lit(0)).cast("bigint").alias("net"))


def product_demand_forecast(spark: SparkSession, tables_dir: str, as_of: Instant = None,
                            lookback_days: int = 28, horizon_days: int = 7) -> DataFrame:
    """Units expected to sell on each of the next ``horizon_days``, per product and warehouse.

    Daily units sold (minus the sum of ``sale`` movements, each distinct
    movement once) over the ``lookback_days`` whole UTC days before
    ``as_of`` are fitted with a least-squares line; days without sales count
    as zero.  The fit needs only per-pair sums, so it is one aggregate.  A
    day's forecast is the line's value, never below zero.  ``stock_after`` is the stock
    on hand at ``as_of`` less all sales forecast up to that day, and ``stockout_risk``
    tells whether it is below zero.
    """
    end_day = F.to_date(_as_of(as_of))
    rows = movements(spark, tables_dir).where(F.col("timestamp") <= _as_of(as_of))
    distinct = rows.select(*MOVEMENT_KEY).dropDuplicates()
    stock = distinct.groupBy(*PAIR).agg(F.sum("quantity_change").cast("bigint").alias("on_hand"))
    x = F.datediff(F.to_date("timestamp"), F.date_sub(end_day, lookback_days))
    sales = distinct.where((F.col("reason") == "sale")
                           & (F.to_date("timestamp") >= F.date_sub(end_day, lookback_days))
                           & (F.to_date("timestamp") < end_day))
    daily = sales.groupBy(*PAIR, x.alias("x")).agg(
        (-F.sum("quantity_change")).cast("double").alias("y"))
    n = float(lookback_days)
    sx = sum(range(lookback_days))
    sxx = sum(i * i for i in range(lookback_days))
    fit = daily.groupBy(*PAIR).agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y"))
                                   .alias("sxy"))
    slope = (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * sx) / n
    days, sold = [], F.lit(0.0)
    for ahead in range(horizon_days):
        units = F.greatest(intercept + slope * (lookback_days + ahead), F.lit(0.0))
        sold = sold + units
        days.append(F.struct(F.date_add(end_day, ahead).alias("day"), units.alias("forecast_units"),
                             sold.alias("sold")))
    forecast = fit.select(*PAIR, F.inline(F.array(*days)))
    left = F.coalesce("on_hand", F.lit(0)) - F.col("sold")
    return forecast.join(stock, list(PAIR), "left").select(
        *PAIR, "day", "forecast_units", left.alias("stock_after"), (left < 0).alias("stockout_risk"))


# --- expected results as DuckDB SQL (tables as views under their names) -------

DISTINCT_MOVEMENTS_SQL = """
SELECT DISTINCT inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp
FROM inventory_logs
"""

INVENTORY_LOW_STOCK_SQL = """
SELECT product_id, warehouse_id, CAST(SUM(quantity_change) AS BIGINT) AS net_quantity_change,
       COUNT(*) AS transaction_count, MAX(timestamp) AS last_update
FROM inventory_logs WHERE timestamp >= {as_of} - INTERVAL 7 DAY
GROUP BY 1, 2 HAVING SUM(quantity_change) < 0 ORDER BY 3
"""

STOCK_ON_HAND_SQL = f"""
SELECT product_id, warehouse_id, CAST(SUM(quantity_change) AS BIGINT) AS on_hand,
       COUNT(*) AS movements, MAX(timestamp) AS last_movement
FROM ({DISTINCT_MOVEMENTS_SQL}) WHERE timestamp <= {{as_of}} GROUP BY 1, 2
"""

STOCK_RUNNING_BALANCE_SQL = f"""
WITH m AS ({DISTINCT_MOVEMENTS_SQL}),
b AS (SELECT *, CAST(SUM(quantity_change) OVER (
        PARTITION BY product_id, warehouse_id
        ORDER BY timestamp, inventory_id, quantity_change, reason
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance FROM m),
f AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id, balance < 0
        ORDER BY timestamp, inventory_id, quantity_change, reason) AS neg_pos FROM b)
SELECT inventory_id, product_id, warehouse_id, timestamp, quantity_change, reason, balance,
       (balance < 0 AND neg_pos = 1) AS first_negative
FROM f
"""

DEDUPE_INVENTORY_LOGS_SQL = """
SELECT inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp,
       MIN(ingestion_timestamp) AS ingestion_timestamp
FROM inventory_logs GROUP BY 1, 2, 3, 4, 5, 6
"""

WAREHOUSE_DAILY_MOVEMENT_SQL = """
SELECT warehouse_id, CAST(timestamp AS DATE) AS day, reason, COUNT(*) AS movements,
       CAST(SUM(CASE WHEN quantity_change > 0 THEN quantity_change ELSE 0 END) AS BIGINT)
         AS units_in,
       CAST(SUM(CASE WHEN quantity_change < 0 THEN -quantity_change ELSE 0 END) AS BIGINT)
         AS units_out,
       CAST(COALESCE(SUM(quantity_change), 0) AS BIGINT) AS net
FROM inventory_logs GROUP BY 1, 2, 3
"""
