"""Reports over the order table (``shop_orders``).

An order has one row per status event, and rows repeat.  Reports that count
each order once reduce the table to its *current rows* first: per
``order_id`` the row with the most advanced status, then the latest
``ingestion_timestamp`` (null lowest), then the greatest ``customer_id``,
``order_date`` and ``total_amount``.  That reduction is a plain hash
aggregate (``max`` of an ordering struct), combined map-side.

Money is summed as ``decimal(20,6)`` and returned as double, so sums do not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.ordered import day_bucket, next_in_key, previous_in_key
from eventlake.session import clock, new_workspace, timestamp_lit
from eventlake.sources.tables import read_table

Instant = datetime | str | None
MONEY = "decimal(20,6)"


def money_sum(c: Column) -> Column:
    return F.sum(c.cast(MONEY)).cast("double")


def _as_of(as_of: Instant) -> Column:
    return clock(None) if as_of is None else timestamp_lit(as_of)


def status_rank(status: Column) -> Column:
    """0 for pending up to 3 for delivered; NULL for any other status."""
    expr = None
    for i, s in enumerate(S.STATUS_PROGRESSION):
        expr = F.when(status == s, F.lit(i)) if expr is None else expr.when(status == s, F.lit(i))
    return expr


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


# --- current state per order ------------------------------------------------

def _state_rows(rows: DataFrame) -> DataFrame:
    """Per-row contribution to the order state (mergeable)."""
    best = F.struct(status_rank(F.col("status")).alias("rank"),
                    F.col("ingestion_timestamp").alias("ingested"),
                    F.col("customer_id").alias("customer_id"),
                    F.col("order_date").alias("order_date"),
                    F.col("total_amount").alias("total_amount"),
                    F.col("status").alias("status"),
                    F.size("items").alias("item_count"))
    return rows.select("order_id", best.alias("best"), F.lit(1).cast("bigint").alias("events"),
                       F.col("ingestion_timestamp").alias("last_ingested"))


def merge_order_state(*parts: DataFrame) -> DataFrame:
    """Combine state frames (``order_id, best, events, last_ingested``)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("order_id").agg(F.max("best").alias("best"),
                                         F.sum("events").alias("events"),
                                         F.max("last_ingested").alias("last_ingested"))


def order_state(rows: DataFrame) -> DataFrame:
    return merge_order_state(_state_rows(rows))


def state_view(state: DataFrame) -> DataFrame:
    b = F.col("best")
    return state.select("order_id", b["status"].alias("status"),
                        b["customer_id"].alias("customer_id"),
                        b["order_date"].alias("order_date"),
                        b["total_amount"].alias("total_amount"),
                        b["item_count"].alias("item_count"), "events", "last_ingested")


def current_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per order_id: the named columns of its current row.  Only these and the
    columns that decide which row is current are read and shuffled."""
    best = F.max(F.struct(status_rank(F.col("status")).alias("rank"),
                          F.col("ingestion_timestamp").alias("ingested"),
                          F.col("customer_id").alias("customer_id"),
                          F.col("order_date").alias("order_date"),
                          F.col("total_amount").alias("total_amount"),
                          F.struct(*[F.col(c) for c in columns]).alias("row")))
    return rows.groupBy("order_id").agg(best.alias("_b")).select("_b.row.*")


def content_name(rows: DataFrame) -> str:
    """A name that the same rows always get, in whatever order and files they lie."""
    count, total = rows.select(F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("h")).agg(
        F.count("*"), F.sum("h")).first()
    return f"rows-{count}-{total or 0}"


def _refuse_overwriting(state_path: str | None, output_path: str | None) -> None:
    """A crash while a state is written over itself would lose it."""
    if state_path is not None and state_path == output_path:
        raise ValueError("write the merged state to a new folder, then switch to it")


def order_status_upsert(spark: SparkSession, tables_dir: str, state_path: str | None = None,
                        output_path: str | None = None, batch: str | None = None) -> DataFrame:
    """Merge the order table into a persistent order-state table.

    ``state_path`` is an existing state (absent on the first run);
    ``output_path`` receives the merged state (a new folder under the scratch
    root by default).  Merging is associative, so merging new rows into an
    old state equals a run over all rows.  The state lists the names of the
    batches in it, and merging a ``batch`` that it has changes nothing.  By default
    a batch is named by its rows, so the same rows never count twice.
    """
    _refuse_overwriting(state_path, output_path)
    rows = orders(spark, tables_dir)
    batch = batch or content_name(rows)
    merged, batches = order_state(rows), {batch}
    if state_path:
        known = {r.batch for r in spark.read.parquet(f"{state_path}/batches").collect()}
        earlier = spark.read.parquet(f"{state_path}/orders")
        merged = earlier if batch in known else merge_order_state(earlier, merged)
        batches |= known
    out = output_path or new_workspace(spark, "order_state")
    merged.write.mode("overwrite").parquet(f"{out}/orders")
    spark.createDataFrame([(b,) for b in sorted(batches)], "batch string").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/batches")
    return state_view(spark.read.parquet(f"{out}/orders"))


# --- reports ----------------------------------------------------------------

def orders_daily_summary(spark: SparkSession, tables_dir: str, as_of: Instant = None,
                         days: int = 30) -> DataFrame:
    """Daily orders, customers, revenue and status counts over the trailing
    ``days`` x 24 hours before ``as_of`` (no upper bound)."""
    rows = orders(spark, tables_dir).where(
        F.col("order_date") >= _as_of(as_of) - F.make_dt_interval(F.lit(days)))
    status = F.col("status")
    return (rows.groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 money_sum(F.col("total_amount")).alias("total_revenue"),
                 (money_sum(F.col("total_amount")) / F.count("*")).alias("avg_order_value"),
                 F.count_if(status == "pending").alias("pending_orders"),
                 F.count_if(status == "shipped").alias("shipped_orders"),
                 F.count_if(status == "delivered").alias("delivered_orders"))
            .orderBy(F.col("order_day").desc()))


def order_items_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every order row, with its 0-based position."""
    rows = orders(spark, tables_dir)
    flat = rows.select("order_id", "customer_id", "order_date", "status",
                       F.posexplode("items").alias("line_no", "item"))
    return flat.select("order_id", "customer_id", "order_date", "status",
                       F.col("line_no").cast("int").alias("line_no"),
                       F.col("item.product_id").alias("product_id"),
                       F.col("item.product_name").alias("product_name"),
                       F.col("item.quantity").alias("quantity"),
                       F.col("item.price").alias("price"),
                       (F.col("item.quantity") * F.col("item.price")).alias("line_amount"))


def items_total(items: Column) -> Column:
    """Sum of quantity x price over an items array (exact decimal sum)."""
    zero = F.lit(0).cast(MONEY)
    return F.aggregate(items, zero, lambda acc, x: (acc + (x["quantity"].cast(MONEY)
                                                          * x["price"].cast(MONEY))).cast(MONEY)
                       ).cast("double")


def order_total_check(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Order rows whose charged total differs from the sum of their lines."""
    rows = orders(spark, tables_dir).select(
        "order_id", "order_date", "total_amount", items_total(F.col("items")).alias("items_total"))
    diff = F.col("total_amount") - F.col("items_total")
    return (rows.where(F.abs(diff) > tolerance)
            .select("order_id", "order_date", "total_amount", "items_total",
                    diff.alias("difference"))
            .dropDuplicates(["order_id", "order_date", "total_amount", "items_total"]))


def normalise_country(country: Column) -> Column:
    return F.upper(F.trim(country))


def revenue_by_country_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per shipping country and day, each order once."""
    cur = current_rows(orders(spark, tables_dir), "order_date", "shipping_address", "total_amount")
    return (cur.groupBy(F.to_date("order_date").alias("order_day"),
                        normalise_country(F.col("shipping_address.country")).alias("country"))
            .agg(F.count("*").alias("orders"), money_sum(F.col("total_amount")).alias("revenue")))


def _current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_rows(orders(spark, tables_dir), "order_id", "order_date", "items")
    return cur.select("order_id", "order_date", F.explode("items").alias("item"))


def top_products_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units ordered per day.

    Units are summed per (day, product) first, so the ranking window holds
    one row per product and day; the product catalogue, not the data
    volume, bounds each day's partition.
    """
    lines = _current_lines(spark, tables_dir)
    per_product = lines.groupBy(F.to_date("order_date").alias("order_day"),
                                F.col("item.product_id").alias("product_id")).agg(
        F.sum("item.quantity").cast("bigint").alias("units"),
        F.sum(F.col("item.quantity").cast(MONEY) * F.col("item.price").cast(MONEY))
        .cast("double").alias("revenue"))
    w = Window.partitionBy("order_day").orderBy(F.col("units").desc(), F.col("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("order_day", F.col("rank").cast("int"), "product_id", "units", "revenue"))


def customer_order_stats(spark: SparkSession, tables_dir: str, as_of: Instant = None) -> DataFrame:
    """Recency, frequency and monetary figures per customer."""
    cur = current_rows(orders(spark, tables_dir), "customer_id", "order_date", "total_amount")
    stats = cur.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("total_amount").cast(MONEY)).alias("_rev"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    since = (F.unix_micros(_as_of(as_of)) - F.unix_micros(F.col("last_order"))) / 86_400_000_000
    revenue = F.col("_rev").cast("double")
    return stats.select("customer_id", "orders", revenue.alias("revenue"),
                        (revenue / F.col("orders")).alias("avg_order_value"),
                        "first_order", "last_order",
                        F.floor(since).cast("int").alias("days_since_last"))


def order_fulfilment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from placing each delivered order to its first delivery load."""
    rows = orders(spark, tables_dir)
    rank = status_rank(F.col("status"))
    delivered = F.when(F.col("status") == "delivered", F.col("ingestion_timestamp"))
    per_order = rows.groupBy("order_id").agg(
        F.min(delivered).alias("delivered_at"), F.min("order_date").alias("order_date"),
        F.max(F.when(rank < 3, F.col("ingestion_timestamp"))).alias("_earlier_latest"))
    done = per_order.where(F.col("delivered_at").isNotNull())
    hours = (F.unix_micros("delivered_at") - F.unix_micros("order_date")) / 3_600_000_000
    return done.select("order_id", "order_date", "delivered_at", hours.alias("hours"),
                       F.coalesce(F.col("_earlier_latest") > F.col("delivered_at"),
                                  F.lit(False)).alias("out_of_order"))


def address_rows(rows: DataFrame) -> DataFrame:
    """Distinct (customer, order_date, address) rows of order events."""
    return rows.select(
        "customer_id", "order_date", F.col("shipping_address.street").alias("street"),
        F.col("shipping_address.city").alias("city"),
        F.col("shipping_address.country").alias("country")).dropDuplicates()


def address_versions(rows: DataFrame) -> DataFrame:
    """Address versions with validity intervals from distinct address rows.

    A version starts at a customer's first row and wherever the address
    differs from the previous row's (by order_date, street, city, country).
    The previous and next rows are found per (customer, day) with a small
    per-customer carry, so a reseller with millions of orders does not land
    in one task.
    """
    rows = rows.withColumn("_day", day_bucket("order_date")).withColumn("_row", F.lit(True))
    order = ["order_date", "street", "city", "country"]
    with_prev = previous_in_key(rows, ["customer_id"], order,
                                ["street", "city", "country", "_row"], "_day")
    changed = ~(F.col("street").eqNullSafe(F.col("prev_street"))
                & F.col("city").eqNullSafe(F.col("prev_city"))
                & F.col("country").eqNullSafe(F.col("prev_country")))
    first_row = F.col("prev__row").isNull()
    starts = with_prev.where(first_row | changed).select(
        "customer_id", "order_date", "street", "city", "country", "_day")
    versions = next_in_key(starts, ["customer_id"], order, ["order_date"], "_day")
    return versions.select("customer_id", F.col("order_date").alias("valid_from"),
                           F.col("next_order_date").alias("valid_to"),
                           "street", "city", "country")


def merge_address_history(spark: SparkSession, new_rows: DataFrame, state_path: str | None,
                          output_path: str) -> DataFrame:
    """Merge new address rows into a history state and write the new state.

    The state (``<path>/rows`` and ``<path>/history``) keeps every distinct
    address row, because a late row can split a version anywhere.  Only the
    customers present in ``new_rows`` are recomputed; their previous open
    version is closed by the new one.  Everyone else's history is copied.
    """
    _refuse_overwriting(state_path, output_path)
    if state_path is None:
        rows, history = new_rows, address_versions(new_rows)
    else:
        old_rows = spark.read.parquet(f"{state_path}/rows")
        old_history = spark.read.parquet(f"{state_path}/history")
        touched = new_rows.select("customer_id").distinct()
        rows = old_rows.unionByName(new_rows).dropDuplicates()
        recomputed = address_versions(rows.join(touched, "customer_id", "left_semi"))
        history = old_history.join(touched, "customer_id", "left_anti").unionByName(recomputed)
    rows.write.mode("overwrite").parquet(f"{output_path}/rows")
    history.write.mode("overwrite").parquet(f"{output_path}/history")
    return spark.read.parquet(f"{output_path}/history")


def customer_address_history(spark: SparkSession, tables_dir: str,
                             state_path: str | None = None,
                             output_path: str | None = None) -> DataFrame:
    """Versions of each customer's shipping address with validity intervals,
    merged into a persistent history (a new scratch folder by default)."""
    out = output_path or new_workspace(spark, "address_history")
    return merge_address_history(spark, address_rows(orders(spark, tables_dir)), state_path, out)


def order_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per day
    (rank error at most 1/accuracy)."""
    cur = current_rows(orders(spark, tables_dir), "order_date", "total_amount")
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    per_day = cur.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count("*").alias("orders"), q.alias("_q"))
    return per_day.select("order_day", "orders", *[F.col("_q")[i].alias(n) for i, n in
                                                   enumerate(("p25", "p50", "p75", "p95"))])


def order_volume_anomalies(spark: SparkSession, tables_dir: str, weeks: int = 4,
                           z_threshold: float = 3.0) -> DataFrame:
    """Hours whose order count departs from the same hour of the previous
    ``weeks`` weeks by more than ``z_threshold`` standard deviations.

    Counts are taken per hour first; a dense spine of hours from the first
    to the last order gives empty hours their 0, and the baseline is read
    with lags of 168, 336, ... hours over that spine (one row per hour of
    the span, independent of the data volume).
    """
    cur = current_rows(orders(spark, tables_dir), "order_date")
    hour = F.date_trunc("hour", F.col("order_date"))
    per_hour = cur.groupBy(hour.alias("hour_start")).agg(F.count("*").alias("orders"))
    bounds = per_hour.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("make_dt_interval(0, 1)")))
                          .alias("hour_start"))
    dense = spine.join(per_hour, "hour_start", "left").select(
        "hour_start", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    w = Window.orderBy("hour_start")
    lags = [F.lag("orders", 168 * i).over(w) for i in range(1, weeks + 1)]
    with_base = dense.select("hour_start", "orders", *[l.alias(f"_b{i}") for i, l in
                                                        enumerate(lags)])
    base = [F.col(f"_b{i}") for i in range(weeks)]
    mean = sum(base[1:], base[0]) / weeks
    var = sum([(b - mean) * (b - mean) for b in base[1:]], (base[0] - mean) * (base[0] - mean)) \
        / weeks
    scored = with_base.where(F.col(f"_b{weeks - 1}").isNotNull()).select(
        "hour_start", "orders", mean.alias("mean"), F.sqrt(var).alias("sd"))
    z = (F.col("orders") - F.col("mean")) / F.col("sd")
    return scored.where((F.col("sd") > 0) & (F.abs(F.col("orders") - F.col("mean"))
                                             > z_threshold * F.col("sd"))) \
        .select("hour_start", "orders", "mean", "sd", z.alias("z"))


def order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product ids of each current order row (``order_id, items``)."""
    cur = current_rows(orders(spark, tables_dir), "order_id", "items")
    return cur.select("order_id", F.array_sort(F.array_distinct(
        F.transform("items", lambda x: x["product_id"]))).alias("basket"))


# --- expected results as DuckDB SQL (tables as views under their names) -------

CURRENT_ORDER_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY CASE status WHEN 'pending' THEN 0 WHEN 'processing' THEN 1
                         WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3 END DESC NULLS LAST,
             ingestion_timestamp DESC NULLS LAST, customer_id DESC, order_date DESC,
             total_amount DESC) AS rn
  FROM shop_orders) WHERE rn = 1
"""

ORDERS_DAILY_SUMMARY_SQL = """
SELECT CAST(order_date AS DATE) AS order_day,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(*) FILTER (WHERE status = 'pending') AS pending_orders,
       COUNT(*) FILTER (WHERE status = 'shipped') AS shipped_orders,
       COUNT(*) FILTER (WHERE status = 'delivered') AS delivered_orders
FROM shop_orders
WHERE order_date >= {as_of} - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

ORDER_ITEMS_FLAT_SQL = """
SELECT order_id, customer_id, order_date, status, CAST(line_no AS INTEGER) AS line_no,
       item.product_id AS product_id, item.product_name AS product_name,
       item.quantity AS quantity, item.price AS price, item.quantity * item.price AS line_amount
FROM (SELECT order_id, customer_id, order_date, status,
             generate_subscripts(items, 1) - 1 AS line_no, unnest(items) AS item
      FROM shop_orders)
"""

ORDER_TOTAL_CHECK_SQL = """
SELECT DISTINCT order_id, order_date, total_amount, items_total,
       total_amount - items_total AS difference
FROM (SELECT order_id, order_date, total_amount,
             CAST(COALESCE(list_sum(list_transform(items, lambda x:
                  CAST(x.quantity AS DECIMAL(20,6)) * CAST(x.price AS DECIMAL(20,6)))), 0)
                  AS DOUBLE) AS items_total
      FROM shop_orders)
WHERE abs(total_amount - items_total) > 0.005
"""

ORDER_STATUS_UPSERT_SQL = f"""
WITH cur AS ({CURRENT_ORDER_ROWS_SQL}),
agg AS (SELECT order_id, COUNT(*) AS events, MAX(ingestion_timestamp) AS last_ingested
        FROM shop_orders GROUP BY order_id)
SELECT cur.order_id, status, customer_id, order_date, total_amount,
       CAST(len(items) AS INTEGER) AS item_count, events, last_ingested
FROM cur JOIN agg ON cur.order_id = agg.order_id
"""

REVENUE_BY_COUNTRY_DAILY_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_day, upper(trim(shipping_address.country)) AS country,
       COUNT(*) AS orders, CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS revenue
FROM ({CURRENT_ORDER_ROWS_SQL}) GROUP BY 1, 2
"""

TOP_PRODUCTS_DAILY_SQL = f"""
SELECT order_day, CAST(rnk AS INTEGER) AS rank, product_id, units, revenue FROM (
  SELECT order_day, product_id, units, revenue,
         row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product_id) AS rnk
  FROM (SELECT CAST(order_date AS DATE) AS order_day, item.product_id AS product_id,
               CAST(SUM(item.quantity) AS BIGINT) AS units,
               CAST(SUM(CAST(item.quantity AS DECIMAL(20,6)) * CAST(item.price AS DECIMAL(20,6)))
                    AS DOUBLE) AS revenue
        FROM (SELECT order_date, unnest(items) AS item FROM ({CURRENT_ORDER_ROWS_SQL}))
        GROUP BY 1, 2))
WHERE rnk <= 10
"""

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT customer_id, COUNT(*) AS orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(20,6))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       CAST(floor((epoch_us({{as_of}}) - epoch_us(MAX(order_date))) / 86400000000.0) AS INTEGER)
         AS days_since_last
FROM ({CURRENT_ORDER_ROWS_SQL}) GROUP BY customer_id
"""

ORDER_FULFILMENT_TIMES_SQL = """
SELECT order_id, order_date, delivered_at,
       (epoch_us(delivered_at) - epoch_us(order_date)) / 3600000000.0 AS hours,
       COALESCE(earlier_latest > delivered_at, false) AS out_of_order
FROM (SELECT order_id, MIN(order_date) AS order_date,
             MIN(ingestion_timestamp) FILTER (WHERE status = 'delivered') AS delivered_at,
             MAX(ingestion_timestamp) FILTER (WHERE status IN ('pending', 'processing', 'shipped'))
               AS earlier_latest
      FROM shop_orders GROUP BY order_id)
WHERE delivered_at IS NOT NULL
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH rows AS (
  SELECT DISTINCT customer_id, order_date, shipping_address.street AS street,
         shipping_address.city AS city, shipping_address.country AS country FROM shop_orders),
marked AS (
  SELECT *, lag(struct_pack(street, city, country)) OVER w AS prev,
         row_number() OVER w AS pos
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, street, city, country)),
starts AS (
  SELECT customer_id, order_date, street, city, country FROM marked
  WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack(street, city, country))
SELECT customer_id, order_date AS valid_from,
       lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, street, city, country)
         AS valid_to, street, city, country
FROM starts
"""

ORDER_VOLUME_ANOMALIES_SQL = f"""
WITH cur AS ({CURRENT_ORDER_ROWS_SQL}),
per_hour AS (SELECT date_trunc('hour', order_date) AS hour_start, COUNT(*) AS orders
             FROM cur GROUP BY 1),
spine AS (SELECT unnest(generate_series(MIN(hour_start), MAX(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM per_hour),
dense AS (SELECT s.hour_start, COALESCE(p.orders, 0) AS orders
          FROM spine s LEFT JOIN per_hour p ON s.hour_start = p.hour_start),
base AS (SELECT hour_start, orders,
                lag(orders, 168) OVER w AS b0, lag(orders, 336) OVER w AS b1,
                lag(orders, 504) OVER w AS b2, lag(orders, 672) OVER w AS b3
         FROM dense WINDOW w AS (ORDER BY hour_start)),
scored AS (SELECT hour_start, orders, (b0 + b1 + b2 + b3) / 4 AS mean, b0, b1, b2, b3
           FROM base WHERE b3 IS NOT NULL),
sd AS (SELECT hour_start, orders, mean,
              sqrt(((b0 - mean) * (b0 - mean) + (b1 - mean) * (b1 - mean)
                    + (b2 - mean) * (b2 - mean) + (b3 - mean) * (b3 - mean)) / 4) AS sd
       FROM scored)
SELECT hour_start, orders, mean, sd, (orders - mean) / sd AS z FROM sd
WHERE sd > 0 AND abs(orders - mean) > 3 * sd
"""
