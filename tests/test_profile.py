"""Column profile of tables with nested columns."""

from eventlake.plans.profile import profile, warehouse_table_profile
from oracle import data_dir, duckdb_frame

SCHEMA = "name string, price double, at struct<city: string>, items array<struct<id: string, n: int>>"


def _profile(spark, rows):
    return {r.column_name: tuple(r)[1:] for r in profile(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_counts_by_hand(spark):
    nan = float("nan")
    rows = [("Ab", 0.0, ("x",), [("p", 1), (None, 1)]),
            (" ab ", -0.0, (None,), []),
            ("  ", nan, None, None),
            (None, nan, ("X",), [None, ("P", 2)])]
    assert _profile(spark, rows) == {
        "name": (4, 1, 1, 3, 1),
        "price": (4, 0, 0, 2, 0),
        "at.city": (4, 2, 0, 2, 1),
        "items.id": (4, 2, 0, 2, 1),
        "items.n": (4, 1, 0, 2, 0)}


def test_empty_table_has_zeros(spark):
    assert set(_profile(spark, []).values()) == {(0, 0, 0, 0, 0)}


def test_stored_tables_match_sql(spark):
    tables = data_dir("odd")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in warehouse_table_profile(spark, tables).collect()}
    sql = """SELECT COUNT(*), COUNT(*) - COUNT(v), COUNT(*) FILTER (trim(v, ' ') = ''), COUNT(DISTINCT v),
             COUNT(DISTINCT v) - COUNT(DISTINCT lower(trim(v, ' '))) FROM ({})"""
    cases = {("shop_orders", "items.product_id"):
             "SELECT i.product_id AS v FROM (SELECT unnest(items) AS i FROM shop_orders)",
             ("shop_orders", "shipping_address.country"): "SELECT shipping_address.country AS v FROM shop_orders",
             ("user_activity", "metadata.platform"): "SELECT metadata.platform AS v FROM user_activity",
             ("inventory_logs", "warehouse_id"): "SELECT warehouse_id AS v FROM inventory_logs"}
    for key, values in cases.items():
        assert found[key] == tuple(duckdb_frame(tables, sql.format(values)).iloc[0]), key


def test_a_large_file_is_profiled_in_parts(spark, scratch):
    """One task reads the file, but no task holds the distinct values of all its rows."""
    spark.range(40000).selectExpr("uuid() AS name").coalesce(1).write.parquet(scratch)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        counts = profile(spark.read.parquet(scratch))
        assert counts.first().distinct_values == 40000
        assert "RebalancePartitions" in counts._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(size, before)
