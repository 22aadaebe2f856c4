"""Customer history of live orders, against a join that pairs all orders."""

from pyspark.sql import functions as F

from eventlake.operators.conform import conform
from eventlake.plans import messages
from eventlake.plans.orders import current_rows, orders
from eventlake.streaming import stream_order_enrichment
from oracle import data_dir


def test_history_equals_a_plain_join(spark):
    tables = data_dir("sf0.001")
    live = (conform(messages.routed(spark, tables, "2027-01-01T00:00:00Z").dropDuplicates(["message_id"]))
            .where("order_row is not null").select("message_id", "order_row.*"))
    past = current_rows(orders(spark, tables), "order_id", "customer_id", "order_date", "total_amount")
    past = past.toDF("past_id", "past_customer", "past_date", "amount")
    expected = live.join(past, (F.col("customer_id") == F.col("past_customer"))
                         & (F.col("order_id") != F.col("past_id"))
                         & (F.col("past_date") < F.col("order_date")), "left").groupBy(
        "message_id").agg(F.count("past_id"), F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 4), F.max("past_date"))
    found = stream_order_enrichment(spark, tables).select(
        "message_id", "previous_orders", F.round("previous_revenue", 4), "last_order_at")
    rows = sorted(map(tuple, found.collect()))
    assert rows == sorted(map(tuple, expected.collect()))
    assert any(r[1] for r in rows)
