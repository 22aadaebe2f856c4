"""Per-message routing: every rule of the validation order, one case each.

All event payloads below are made up for the tests, in the shape of shop
events; ids, names and addresses are invented.
"""

import json

import pytest
from pyspark.sql import functions as F

from eventlake.operators.route import classify, route_messages

NOW = "2030-01-01T00:00:00Z"

ORDER = {"event_type": "order", "order_id": "o-1", "customer_id": "c-1",
         "order_date": "2025-03-04T09:00:10Z", "status": "pending", "total_amount": 45.5,
         "items": [{"product_id": "p-1", "product_name": "Kettle", "quantity": 1, "price": 30.5},
                   {"product_id": "p-2", "product_name": "Mug", "quantity": 2, "price": 7.5}],
         "shipping_address": {"street": "1 Quay Road", "city": "Cork", "country": "IE"}}
INVENTORY = {"event_type": "inventory", "inventory_id": "i-1", "product_id": "p-1",
             "warehouse_id": "w-1", "quantity_change": -3, "reason": "sale",
             "timestamp": "2025-03-04T09:01:00Z"}
ACTIVITY = {"event_type": "user_activity", "user_id": "u-1", "activity_type": "view_product",
            "ip_address": "192.0.2.7", "user_agent": "test-agent/1.0",
            "timestamp": "2025-03-04T08:59:59Z",
            "metadata": {"session_id": "s-1", "platform": "web"}}


def with_(base, **changes):
    out = dict(base)
    for k, v in changes.items():
        if v is ...:
            out.pop(k, None)
        else:
            out[k] = v
    return out


def enc(obj):
    return json.dumps(obj, ensure_ascii=False).encode("utf-8")


# (payload bytes, route, error_code, error_type, message fragment)
CASES = [
    (enc(ORDER), "order", None, None, None),
    (enc(INVENTORY), "inventory", None, None, None),
    (enc(ACTIVITY), "user_activity", None, None, None),
    (enc(with_(ACTIVITY, user_agent="Café ünïcödé")), "user_activity", None, None, None),
    (b"\xff\xfe{}", "error", "bad_encoding", "UnicodeDecodeError", None),
    (b"{event_type: order}", "error", "bad_json", "JSONDecodeError", None),
    (b"", "error", "bad_json", "JSONDecodeError", None),
    (enc(ORDER) + b" trailing", "error", "bad_json", "JSONDecodeError", None),
    (b"{'event_type': 'order'}", "error", "bad_json", "JSONDecodeError", None),
    (b'{"event_type": "order", "total_amount": NaN}', "error", "bad_json", None, None),
    ("﻿".encode() + enc(ORDER), "error", "bad_json", None, None),
    (b"[1]", "error", "not_object", "AttributeError", None),
    (b"null", "error", "not_object", None, None),
    (b'"s"', "error", "not_object", None, None),
    (enc(with_(ORDER, event_type=...)), "error", "missing_event_type", "ValueError",
     "Missing required field: event_type"),
    (enc(with_(ORDER, event_type="")), "error", "missing_event_type", None, None),
    (enc(with_(ORDER, event_type=0)), "error", "missing_event_type", None, None),
    (enc(with_(ORDER, event_type="Order")), "error", "unknown_event_type", "ValueError",
     "Unknown event_type: Order"),
    (enc(with_(ORDER, event_type="error")), "error", "unknown_event_type", None, None),
    (enc(with_(INVENTORY, event_type="bogus", timestamp=1767225600)), "error", "bad_time_type",
     "AttributeError", None),
    (enc({"event_type": "order", "customer_id": "c-1", "status": "pending"}), "error",
     "missing_fields", "ValueError",
     "Order missing required fields: order_id, order_date, total_amount, items, shipping_address"),
    (enc(with_(ORDER, status="shipped")), "order", None, None, None),
    (enc(with_(ORDER, status="delivered")), "order", None, None, None),
    (enc(with_(ORDER, status="processing")), "order", None, None, None),
    (enc(with_(ORDER, status="cancelled")), "error", "bad_enum", "ValueError",
     "Invalid order status 'cancelled'. Must be one of: delivered, pending, processing, shipped"),
    (enc(with_(ORDER, status=["pending"])), "error", "bad_enum", "TypeError", None),
    (enc(with_(ORDER, items=[])), "error", "no_items", "ValueError",
     "Order must have at least one item"),
    (enc(with_(ORDER, items=[{"product_id": "p-1"}])), "error", "bad_item", "ValueError",
     "Order item[0] missing required fields: product_name, quantity, price"),
    (enc(with_(ORDER, items=[5])), "error", "bad_item", "TypeError",
     "Order item[0] missing required fields: product_id, product_name, quantity, price"),
    (enc(with_(ORDER, shipping_address={"street": "x"})), "error", "bad_address", "ValueError",
     "shipping_address missing required fields: city, country"),
    (enc(with_(ORDER, shipping_address="x")), "error", "bad_address", None,
     "shipping_address must be an object"),
    (enc(with_(ORDER, order_id="", total_amount=0)), "order", None, None, None),
    (enc(with_(INVENTORY, reason="lost")), "error", "bad_enum", "ValueError",
     "Invalid inventory reason 'lost'. Must be one of: damage, restock, return, sale"),
    (enc({"event_type": "inventory", "inventory_id": "i-1"}), "error", "missing_fields", None,
     "Inventory missing required fields: product_id, warehouse_id, quantity_change, reason, "
     "timestamp"),
    (enc(with_(INVENTORY, quantity_change="five")), "error", "not_numeric", "ValueError",
     "quantity_change must be numeric, got str"),
    (enc(with_(INVENTORY, quantity_change=[1])), "error", "not_numeric", None, "got list"),
    (enc(with_(INVENTORY, quantity_change=2.5)), "inventory", None, None, None),
    (enc(with_(INVENTORY, quantity_change=True)), "inventory", None, None, None),
    (enc(with_(ACTIVITY, activity_type="purchase")), "error", "bad_enum", "ValueError", None),
    (enc(with_(ACTIVITY, metadata={"platform": "watch"})), "error", "bad_enum", "ValueError",
     "Invalid platform 'watch' in metadata. Must be one of: mobile, tablet, web"),
    (enc(with_(ACTIVITY, metadata={"platform": ""})), "user_activity", None, None, None),
    (enc(with_(ACTIVITY, metadata="x")), "user_activity", None, None, None),
    (enc(with_(ACTIVITY, metadata=...)), "user_activity", None, None, None),
    (enc({"event_type": "user_activity", "user_id": "u-1"}), "error", "missing_fields", None,
     "Activity missing required fields: activity_type, timestamp"),
    (b'{"event_type": "inventory", "event_type": "order"}', "error", "missing_fields", None,
     "Order missing required fields"),
    (enc(with_(ORDER, extra_key={"nested": [1, 2]})), "order", None, None, None),
    (b"x" * 10_000, "error", "bad_json", None, None),
]


@pytest.fixture(scope="module")
def routed(spark):
    rows = [(i, bytearray(data)) for i, (data, *_) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "message_id bigint, data binary")
    out = route_messages(df, NOW).select("message_id", "route", "error_code", "error_type",
                                         "error_message").collect()
    return {r.message_id: r for r in out}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_case(routed, index):
    _, route, code, etype, fragment = CASES[index]
    row = routed[index]
    assert row.route == route
    assert row.error_code == code
    if etype is not None:
        assert row.error_type == etype
    if fragment is not None:
        assert fragment in row.error_message
    if route != "error":
        assert row.error_message is None


def test_one_output_per_message(spark):
    rows = [(i, bytearray(data)) for i, (data, *_) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "message_id bigint, data binary")
    routed = route_messages(df, NOW)
    assert routed.count() == len(CASES)
    assert routed.where(F.col("route").isNull()).count() == 0


def test_only_fields_of_the_own_type_are_looked_up(spark):
    movement = ORDER | {"event_type": "inventory", "reason": "sale"}
    df = spark.createDataFrame([(bytearray(json.dumps(movement).encode()),)], "data binary")
    row = classify(df, NOW, own_fields=True).select("_k_reason", "_k_status", "_k_order_date").first()
    assert tuple(row) == ("string", None, "string")
