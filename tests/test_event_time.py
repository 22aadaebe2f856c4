"""Event time: first truthy of timestamp, order_date, event_time; ISO text.

Payloads are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventlake.functions.timeparse import parse_iso8601
from eventlake.operators.route import route_messages

NOW = datetime(2030, 1, 1, tzinfo=timezone.utc)
BASE = {"event_type": "inventory", "inventory_id": "i-1", "product_id": "p-1",
        "warehouse_id": "w-1", "quantity_change": 1, "reason": "restock"}

CASES = [
    ({"timestamp": "2025-03-04T09:01:00Z"}, datetime(2025, 3, 4, 9, 1), "timestamp"),
    ({"timestamp": "2025-03-04T09:01:00+00:00"}, datetime(2025, 3, 4, 9, 1), "timestamp"),
    ({"timestamp": "2025-03-04T10:01:00+01:00"}, datetime(2025, 3, 4, 9, 1), "timestamp"),
    ({"timestamp": "2025-03-04T09:01:00"}, datetime(2025, 3, 4, 9, 1), "timestamp"),
    ({"timestamp": "2025-03-04T09:01:00.123456Z"}, datetime(2025, 3, 4, 9, 1, 0, 123456),
     "timestamp"),
    ({"timestamp": "20250304T090100Z"}, datetime(2025, 3, 4, 9, 1), "timestamp"),
    ({"timestamp": "", "order_date": "2025-03-04T09:01:00Z"}, datetime(2025, 3, 4, 9, 1),
     "order_date"),
    ({"event_time": "2025-03-04T09:01:00Z"}, datetime(2025, 3, 4, 9, 1), "event_time"),
    ({"timestamp": "not a time", "order_date": "2025-03-04T09:01:00Z"},
     datetime(2030, 1, 1), "fallback"),
    ({"timestamp": "2025-02-30T09:01:00Z"}, datetime(2030, 1, 1), "fallback"),
    ({}, datetime(2030, 1, 1), "fallback"),
]


@pytest.mark.parametrize("fields,expected,source", CASES)
def test_event_time(spark, fields, expected, source):
    payload = dict(BASE, **fields)
    df = spark.createDataFrame([(1, bytearray(json.dumps(payload).encode()))],
                               "message_id bigint, data binary")
    row = route_messages(df, NOW).collect()[0]
    assert row.event_time_source == source
    assert row.event_time.replace(tzinfo=None) == expected


def test_numeric_time_is_an_error(spark):
    payload = dict(BASE, timestamp=1767225600)
    df = spark.createDataFrame([(1, bytearray(json.dumps(payload).encode()))],
                               "message_id bigint, data binary")
    row = route_messages(df, NOW).collect()[0]
    assert (row.route, row.error_code, row.event_time) == ("error", "bad_time_type", None)


def test_usual_form_takes_only_real_times(spark):
    texts = ["2025-03-04T09:01:02.5Z", "2025-02-29T00:00:00Z", "2025-03-04T24:00:00Z", "2025-03-04T09:01:60Z"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = [r[0] for r in rows.orderBy("id").select(parse_iso8601(F.col("text"))).collect()]
    assert found == [datetime(2025, 3, 4, 9, 1, 2, 500000), None, None, None]
