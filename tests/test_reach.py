"""Numbers of customers from daily summaries."""

from datetime import date, datetime

import pytest

from eventlake.plans import reach
from oracle import assert_same, data_dir, duckdb_frame


def order_rows(spark, rows):
    return spark.createDataFrame([(c, d and datetime(*d)) for c, d in rows],
                                 "customer_id string, order_date timestamp")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_equals_an_exact_count(spark, sf):
    assert_same(reach.distinct_customers_any_period(spark, data_dir(sf)),
                duckdb_frame(data_dir(sf), reach.CUSTOMERS_BY_MONTHS_SQL))


def test_late_rows_and_odd_periods(spark, scratch):
    first = [("a", (2026, 1, 31, 23, 59)), ("b", (2026, 2, 1)), ("", (2026, 2, 3)), (None, (2026, 2, 3)),
             ("x", None)]
    late = [("c", (2026, 2, 1)), ("a", (2026, 3, 5)), ("b", (2026, 2, 1))]
    reach.summarise_days(order_rows(spark, first), f"{scratch}/one")
    reach.summarise_days(order_rows(spark, late), f"{scratch}/two", earlier=f"{scratch}/one")
    summaries = spark.read.parquet(f"{scratch}/two")
    assert summaries.count() == summaries.select("day").distinct().count() == 4
    periods = {(date(2026, 1, 31), date(2026, 2, 1)): 3, (date(2026, 1, 1), date(2026, 3, 31)): 4,
               (date(2026, 2, 2), date(2026, 3, 4)): 1, (date(2025, 1, 1), date(2025, 12, 31)): 0,
               (date(2026, 1, 31), date(2026, 3, 5)): 4}
    found = reach.customers_in(summaries, periods).collect()
    assert {(r.first_day, r.last_day): r.customers for r in found} == periods
    with pytest.raises(ValueError):
        reach.summarise_days(order_rows(spark, late), f"{scratch}/two", earlier=f"{scratch}/two")


def test_many_customers_stay_within_the_error(spark, scratch):
    rows = spark.range(300_000).selectExpr(
        "concat('customer-', id % 120000) as customer_id",
        "timestamp'2026-01-01 00:00:00' + make_dt_interval(cast(id % 59 as int)) as order_date")
    reach.summarise_days(rows, scratch)
    found = reach.customers_in(spark.read.parquet(scratch), [(date(2026, 1, 1), date(2026, 2, 28))]).first()
    assert found.customers == pytest.approx(120_000, rel=0.05)
