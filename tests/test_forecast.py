"""Demand forecast on sales with a known trend."""

from datetime import date, datetime, timedelta

import pytest

from eventlake import schemas as S
from eventlake.plans.inventory import product_demand_forecast

END = datetime(2026, 12, 29)


def test_forecast_continues_each_trend(spark, scratch):
    schema = S.TABLES[S.ROUTE_INVENTORY][1]
    rows = []

    def move(product, change, reason, when):
        values = {"event_type": "inventory", "inventory_id": f"inv_{len(rows)}", "product_id": product,
                  "warehouse_id": "wh-a", "quantity_change": change, "reason": reason, "timestamp": when}
        rows.append(tuple(values.get(f) for f in schema.fieldNames()))

    for day in range(28):
        move("rising", -(day + 1), "sale", END - timedelta(days=28 - day))
        if day < 14:
            move("ending", -10, "sale", END - timedelta(days=28 - day))
    rows.append(rows[-1])  # a retried insert counts once
    move("rising", 406 + 60, "restock", END - timedelta(days=40))
    move("unsold", 5, "restock", END - timedelta(days=3))
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/inventory_logs.parquet")

    found = product_demand_forecast(spark, scratch, as_of="2026-12-29T00:00:00Z", horizon_days=3)
    by_product = {}
    for r in found.orderBy("day").collect():
        by_product.setdefault(r.product_id, []).append(r)
    assert set(by_product) == {"rising", "ending"}
    rising = by_product["rising"]
    assert [r.day for r in rising] == [date(2026, 12, 29), date(2026, 12, 30), date(2026, 12, 31)]
    assert [r.forecast_units for r in rising] == pytest.approx([29, 30, 31])
    assert [r.stock_after for r in rising] == pytest.approx([31, 1, -30])
    assert [r.stockout_risk for r in rising] == [False, False, True]
    assert [r.forecast_units for r in by_product["ending"]] == [0, 0, 0]
