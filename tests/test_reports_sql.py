"""Reports compared with DuckDB SQL stating their results over the same tables."""

import pytest

from eventlake.plans import alerts, baskets, deadletters, inventory, orders
from oracle import assert_same, data_dir, duckdb_frame

AS_OF = "2027-01-01T00:00:00Z"
AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"

CASES = {
    "orders_daily_summary": (lambda s, d: orders.orders_daily_summary(s, d, as_of=AS_OF),
                             orders.ORDERS_DAILY_SUMMARY_SQL),
    "order_items_flat": (orders.order_items_flat, orders.ORDER_ITEMS_FLAT_SQL),
    "order_total_check": (orders.order_total_check, orders.ORDER_TOTAL_CHECK_SQL),
    "order_status_upsert": (orders.order_status_upsert, orders.ORDER_STATUS_UPSERT_SQL),
    "revenue_by_country_daily": (orders.revenue_by_country_daily,
                                 orders.REVENUE_BY_COUNTRY_DAILY_SQL),
    "top_products_daily": (orders.top_products_daily, orders.TOP_PRODUCTS_DAILY_SQL),
    "customer_order_stats": (lambda s, d: orders.customer_order_stats(s, d, as_of=AS_OF),
                             orders.CUSTOMER_ORDER_STATS_SQL),
    "order_fulfilment_times": (orders.order_fulfilment_times, orders.ORDER_FULFILMENT_TIMES_SQL),
    "customer_address_history": (orders.customer_address_history,
                                 orders.CUSTOMER_ADDRESS_HISTORY_SQL),
    "order_volume_anomalies": (orders.order_volume_anomalies, orders.ORDER_VOLUME_ANOMALIES_SQL),
    "product_co_purchase": (baskets.product_co_purchase, baskets.PRODUCT_CO_PURCHASE_SQL),
    "sales_vs_inventory_reconciliation": (baskets.sales_vs_inventory_reconciliation,
                                          baskets.SALES_VS_INVENTORY_RECONCILIATION_SQL),
    "inventory_low_stock": (lambda s, d: inventory.inventory_low_stock(s, d, as_of=AS_OF),
                            inventory.INVENTORY_LOW_STOCK_SQL),
    "stock_on_hand": (lambda s, d: inventory.stock_on_hand(s, d, as_of=AS_OF),
                      inventory.STOCK_ON_HAND_SQL),
    "stock_running_balance": (inventory.stock_running_balance, inventory.STOCK_RUNNING_BALANCE_SQL),
    "dedupe_inventory_logs": (inventory.dedupe_inventory_logs, inventory.DEDUPE_INVENTORY_LOGS_SQL),
    "warehouse_daily_movement": (inventory.warehouse_daily_movement,
                                 inventory.WAREHOUSE_DAILY_MOVEMENT_SQL),
    "dead_letter_summary": (deadletters.dead_letter_summary, deadletters.DEAD_LETTER_SUMMARY_SQL),
    "alert_dlq_backlog": (alerts.alert_dlq_backlog, alerts.ALERT_DLQ_BACKLOG_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name, sf):
    job, sql = CASES[name]
    tables = data_dir(sf)
    assert_same(job(spark, tables), duckdb_frame(tables, sql.replace("{as_of}", AS_OF_SQL)))


def test_daily_summary_sorted_newest_first(spark):
    rows = orders.orders_daily_summary(spark, data_dir("sf0.001"), as_of=AS_OF).collect()
    days = [r.order_day for r in rows]
    assert days == sorted(days, reverse=True)


def test_low_stock_sorted_by_net_change(spark):
    rows = inventory.inventory_low_stock(spark, data_dir("sf0.01"), as_of=AS_OF).collect()
    nets = [r.net_quantity_change for r in rows]
    assert nets == sorted(nets) and all(n < 0 for n in nets)


def test_address_history_merge_equals_full_run(spark, scratch):
    from pyspark.sql import functions as F
    rows = orders.address_rows(orders.orders(spark, data_dir("sf0.01")))
    cut = F.lit("2026-11-15").cast("timestamp")
    first = orders.merge_address_history(spark, rows.where(F.col("order_date") < cut), None,
                                         f"{scratch}/v1")
    assert first.count() > 0
    merged = orders.merge_address_history(spark, rows.where(F.col("order_date") >= cut),
                                          f"{scratch}/v1", f"{scratch}/v2")
    full = orders.address_versions(rows)
    assert sorted(merged.collect()) == sorted(full.select(merged.columns).collect())
