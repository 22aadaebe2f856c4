"""Products for each customer that they haven't bought yet.

Customers and products get short vectors by matrix factorisation of who bought what.  A
product's score for a customer is its share of all buyers, raised or lowered by how well
the two vectors fit; so a customer with few purchases gets what sells well.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.plans.orders import orders
from eventlake.session import timestamp_lit, written

CUTOFF = "2026-12-01T00:00:00Z"
FACTORS = 8
#: How much the fit of two vectors counts beside a product's number of buyers.
FIT_WEIGHT = 2.0
#: Products whose vectors are sent to the tasks at once.
SLICE_PRODUCTS = 100_000
#: Customers that a task scores together.
SCORED_TOGETHER = 256


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number from 0 on in the new column ``name``, without gaps.

    Only the number of rows of each partition is put in sequence.
    """
    rows = written(rows, "numbered").withColumn("_at", F.monotonically_increasing_id())
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_part", part).join(F.broadcast(sizes), "_part")
            .withColumn(name, (F.col("_before") + place).cast("int")).drop("_at", "_part", "_before"))


def recommend(purchases: DataFrame, customers: DataFrame, count: int = 10, fit_weight: float = FIT_WEIGHT) -> DataFrame:
    """The ``count`` best products for each of ``customers`` (customer_id) that they have
    not bought, by ``rank``.

    ``purchases`` has customer_id and product_id; repeats count once, and rows without
    either are left out.  A customer without purchases gets the best-selling products.
    """
    bought = written(purchases.select("customer_id", "product_id").dropna().distinct(), "purchases")
    products = written(numbered(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product"), "products")
    people = written(numbered(customers.select("customer_id").distinct(), "customer"), "customers")
    pairs = written(bought.join(people, "customer_id").join(products, "product_id").select("customer", "product"), "pairs")
    if pairs.isEmpty():
        return people.select("customer_id", F.lit(1).alias("rank"), F.lit("").alias("product_id")).limit(0)

    model = ALS(rank=FACTORS, maxIter=8, regParam=0.1, alpha=10.0, implicitPrefs=True, userCol="customer",
                itemCol="product", ratingCol="one", seed=7, checkpointInterval=4).fit(pairs.withColumn("one", F.lit(1.0)))
    wanted = (people.join(pairs.groupBy("customer").agg(F.collect_set("product").alias("bought")), "customer", "left")
              .join(model.userFactors.toDF("customer", "vector"), "customer", "left")
              .select("customer", "bought", "vector"))
    described = products.join(model.itemFactors.toDF("product", "vector"), "product").select("product", "buyers", "vector")

    lists = None
    for start in range(0, products.count(), SLICE_PRODUCTS):
        part = described.where(F.col("product").between(start, start + SLICE_PRODUCTS - 1)).orderBy("product").toPandas()
        shared = products.sparkSession.sparkContext.broadcast(
            (part["product"].to_numpy(), np.log(part["buyers"].to_numpy()), np.stack(part["vector"]).astype(np.float32)))
        found = wanted.mapInArrow(_best_of(shared, count, fit_weight), "customer int, product int, score double")
        lists = found if lists is None else lists.unionByName(found)
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product_id")
    return (lists.join(products.select("product", "product_id"), "product").join(people, "customer")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("customer_id", "rank", "product_id"))


def _best_of(shared, count: int, fit_weight: float):
    def best(batches):
        products, sales, vectors = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_TOGETHER):
                customers, bought, own = batch.slice(at, SCORED_TOGETHER).columns
                mine = np.zeros((len(customers), FACTORS), np.float32)
                known = np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False))
                mine[known] = own.drop_null().flatten().to_numpy().reshape(-1, FACTORS)
                scores = sales + fit_weight * (mine @ vectors.T).astype(float)
                for row, ids in enumerate(bought.to_pylist()):
                    place = np.searchsorted(products, ids or [])
                    place = np.minimum(place, len(products) - 1)
                    scores[row, place[products[place] == np.asarray(ids or [], int)]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                values = np.take_along_axis(scores, top, axis=1)
                rows, columns = np.nonzero(values > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [customers.take(pa.array(rows)), pa.array(products[top[rows, columns]], pa.int32()),
                     pa.array(values[rows, columns])], ["customer", "product", "score"])
    return best


def product_recommendations(spark: SparkSession, tables_dir: str, cutoff: datetime | str = CUTOFF) -> DataFrame:
    """Ten products for each customer with an order before ``cutoff``, from the orders
    before it alone."""
    rows = orders(spark, tables_dir).where(F.col("order_date") < timestamp_lit(cutoff))
    purchases = rows.select("customer_id", F.explode("items.product_id").alias("product_id"))
    return recommend(purchases, rows)
