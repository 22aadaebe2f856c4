import numpy as np
import pytest

from eventlake.plans import recommendations as R


def table(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, product_id string")


@pytest.fixture(scope="module")
def tastes(spark):
    """Made-up customers of two kinds, each of which buys from one half of the products."""
    random = np.random.default_rng(1)
    rows = [(f"c{c}", f"p{20 * (c % 2) + p}") for c in range(200) for p in random.choice(20, 8, replace=False)]
    return rows


def test_recommends_what_similar_customers_bought(spark, tastes, monkeypatch):
    monkeypatch.setattr(R, "SLICE_PRODUCTS", 15)
    found = R.recommend(table(spark, tastes), table(spark, tastes)).collect()
    fits = [(int(r.product_id[1:]) >= 20) == int(r.customer_id[1:]) % 2 for r in found]
    assert len(found) == 2000 and np.mean(fits) > 0.9
    assert not {(r.customer_id, r.product_id) for r in found} & set(tastes)
    assert len({(r.customer_id, r.product_id) for r in found}) == 2000
    assert {r.rank for r in found} == set(range(1, 11))


def test_few_open_products_and_customers_without_purchases(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("c", None), (None, "z"), ("d", "x"), ("d", "y")]
    found = sorted(map(tuple, R.recommend(table(spark, rows), table(spark, rows).dropna(subset="customer_id")).collect()))
    assert found == [("b", 1, "y"), ("c", 1, "x"), ("c", 2, "y")]
    assert R.recommend(table(spark, rows[4:5]), table(spark, rows)).count() == 0


def test_equal_numbers_for_equal_tables(spark):
    rows = spark.range(1000).repartition(7)
    assert sorted(r.n for r in R.numbered(rows, "n").collect()) == list(range(1000))
