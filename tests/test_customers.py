"""Repeat-purchase scores and anonymised orders."""

import pytest
from pyspark.sql import functions as F

from eventlake.plans import customers
from eventlake.sources.tables import read_table
from oracle import data_dir


def _auc(rows, value):
    ranked = rows.assign(rank=rows[value].rank())
    hits = ranked[ranked.ordered]
    n = len(hits)
    return (hits["rank"].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


def test_scores_rank_and_calibrate(spark):
    rows = customers.repeat_purchase_scores(spark, data_dir("sf0.1")).toPandas()
    assert rows.customer_id.is_unique and rows.score.between(0, 1).all()
    assert _auc(rows, "score") >= _auc(rows, "orders_before") - 0.02
    assert abs(rows.score.mean() - rows.ordered.mean()) < 0.15


def test_later_orders_change_no_score(spark, scratch):
    tables = data_dir("sf0.01")
    (read_table(spark, tables, "shop_orders").where(F.col("order_date") < F.lit(customers.CUTOFF).cast("timestamp"))
     .write.parquet(f"{scratch}/shop_orders.parquet"))
    whole, cut = ({r.customer_id: r.score for r in customers.repeat_purchase_scores(spark, d).collect()}
                  for d in (tables, scratch))
    assert whole == pytest.approx(cut, abs=1e-6)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_anonymised_orders_keep_daily_figures(spark, sf):
    before = read_table(spark, data_dir(sf), "shop_orders")
    after = customers.anonymise_inactive_customers(spark, data_dir(sf))

    def daily(rows):
        return sorted(map(str, rows.groupBy(F.to_date("order_date")).agg(
            F.count("*"), F.count_distinct("order_id"), F.count_distinct("customer_id"),
            F.sum(F.col("total_amount").cast("decimal(20,6)"))).collect()))

    assert daily(before) == daily(after)
    gone = after.where("anonymised")
    assert gone.join(before, "customer_id", "left_semi").isEmpty()
    assert gone.where("street <> '' or city <> ''").isEmpty()
    active = [r.customer_id for r in before.where("order_date >= timestamp'2026-10-03 00:00:00'")
              .select("customer_id").distinct().collect()]
    assert set(active) - {None} == {r.customer_id for r in after.where("not anonymised").select(
        "customer_id").distinct().collect()} - {None}
