"""Basket analysis: FP-growth itemsets agree with pair counting and keep the
subset law."""

from itertools import combinations

from pyspark.sql import functions as F

from eventlake.plans import baskets
from oracle import data_dir


def test_itemsets_consistent_with_pairs(spark):
    tables = data_dir("sf0.001")
    sets = {tuple(r.items): r.support for r in baskets.frequent_itemsets(spark, tables).collect()}
    pairs = {(r.product_a, r.product_b): r.orders
             for r in baskets.product_co_purchase(spark, tables, min_orders=2).collect()}
    # At this size the minimum support is 2, the pair job's default.
    assert {k: v for k, v in sets.items() if len(k) == 2} == pairs
    for items, support in sets.items():
        assert list(items) == sorted(items)
        for size in range(1, len(items)):
            for sub in combinations(items, size):
                assert sets[sub] >= support


def test_reconciliation_difference(spark):
    rows = baskets.sales_vs_inventory_reconciliation(spark, data_dir("sf0.001"))
    bad = rows.where(F.col("difference") != F.col("units_ordered") - F.col("units_sold"))
    assert bad.count() == 0
