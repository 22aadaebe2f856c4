"""Waits for the next order."""

from datetime import datetime

import pytest

from eventlake.plans import waits
from oracle import assert_same, data_dir, duckdb_frame


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_duckdb_sql(spark, sf):
    assert_same(waits.time_to_next_order(spark, data_dir(sf)),
                duckdb_frame(data_dir(sf), waits.TIME_TO_NEXT_ORDER_SQL), rel=1e-9)


def test_a_curve_worked_out_by_hand(spark):
    # a: waits of 0, 2 days and an open one of 3; b: an open one of 1 day; c orders too late.
    placed = spark.createDataFrame(
        [("a", datetime(2026, 5, 1)), ("a", datetime(2026, 5, 1)), ("a", datetime(2026, 5, 3, 12)),
         ("b", datetime(2026, 5, 5, 12)), ("c", datetime(2026, 5, 8)), (None, datetime(2026, 5, 1)), ("d", None)],
        "customer_id string, order_date timestamp")
    found = [tuple(r) for r in waits.reorder_curve(placed, "2026-05-07T00:00:00Z").orderBy("day").collect()]
    assert found == [(0, 4, 1, 0.75), (1, 3, 0, 0.75), (2, 2, 1, 0.375), (3, 1, 0, 0.375)]
    assert waits.reorder_curve(placed.limit(0), "2026-05-07T00:00:00Z").count() == 0
