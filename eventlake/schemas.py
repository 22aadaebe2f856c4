"""Table schemas, enums and layouts of the three event tables.

These values define the event format: the typed tables' columns, which of
them may be null, the allowed words of each enum field, and the day-partition
and clustering keys of each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROUTE_ORDER = "order"
ROUTE_INVENTORY = "inventory"
ROUTE_ACTIVITY = "user_activity"
ROUTE_ERROR = "error"
EVENT_ROUTES = (ROUTE_ORDER, ROUTE_INVENTORY, ROUTE_ACTIVITY)

# Allowed enum words, sorted as error messages print them.
ORDER_STATUSES = ("delivered", "pending", "processing", "shipped")
INVENTORY_REASONS = ("damage", "restock", "return", "sale")
ACTIVITY_TYPES = ("add_to_cart", "login", "logout", "remove_from_cart", "view_product")
PLATFORMS = ("mobile", "tablet", "web")

# Order statuses from least to most advanced.
STATUS_PROGRESSION = ("pending", "processing", "shipped", "delivered")

# Required top-level fields per event type, in the order messages list them.
ORDER_REQUIRED = ("order_id", "customer_id", "order_date", "status",
                  "total_amount", "items", "shipping_address")
INVENTORY_REQUIRED = ("inventory_id", "product_id", "warehouse_id",
                      "quantity_change", "reason", "timestamp")
ACTIVITY_REQUIRED = ("user_id", "activity_type", "timestamp")
ITEM_KEYS = ("product_id", "product_name", "quantity", "price")
ADDRESS_KEYS = ("street", "city", "country")

# Fields tried, in order, for an event's time.
EVENT_TIME_FIELDS = ("timestamp", "order_date", "event_time")

ITEM_TYPE = T.StructType([
    T.StructField("product_id", T.StringType(), False),
    T.StructField("product_name", T.StringType(), False),
    T.StructField("quantity", T.LongType(), False),
    T.StructField("price", T.DoubleType(), False),
])
ADDRESS_TYPE = T.StructType([
    T.StructField("street", T.StringType(), False),
    T.StructField("city", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
])
METADATA_TYPE = T.StructType([
    T.StructField("session_id", T.StringType(), True),
    T.StructField("platform", T.StringType(), True),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("order_date", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("total_amount", T.DoubleType(), False),
    T.StructField("items", T.ArrayType(ITEM_TYPE, False), False),
    T.StructField("shipping_address", ADDRESS_TYPE, False),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])
INVENTORY_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), False),
    T.StructField("inventory_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("warehouse_id", T.StringType(), False),
    T.StructField("quantity_change", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("activity_type", T.StringType(), False),
    T.StructField("ip_address", T.StringType(), True),
    T.StructField("user_agent", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("metadata", METADATA_TYPE, True),
    T.StructField("ingestion_timestamp", T.TimestampType(), True),
])

# Route -> output table name, schema, day-partition column, clustering keys.
TABLES = {
    ROUTE_ORDER: ("orders", ORDERS_SCHEMA, "order_date", ("customer_id", "status")),
    ROUTE_INVENTORY: ("inventory_logs", INVENTORY_SCHEMA, "timestamp",
                      ("warehouse_id", "product_id", "reason")),
    ROUTE_ACTIVITY: ("user_activity", ACTIVITY_SCHEMA, "timestamp",
                     ("user_id", "activity_type")),
}

# The warehouse copies of the three tables, by their stored names.
STORED_TABLES = {
    "shop_orders": ("order_date", ("customer_id", "status")),
    "inventory_logs": ("timestamp", ("warehouse_id", "product_id", "reason")),
    "user_activity": ("timestamp", ("user_id", "activity_type")),
}

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("publish_time", T.TimestampType(), False),
    T.StructField("data", T.BinaryType(), False),
])
