"""The rebuilt warehouse holds each event once."""

import json

from pyspark.sql import functions as F

from eventlake.plans.rebuild import rebuild_tables, warehouse_rebuild
from oracle import data_dir


def _view(user, **fields):
    return json.dumps({"event_type": "user_activity", "user_id": user, "activity_type": "login",
                       "timestamp": "2026-10-01T10:00:00Z"} | fields)


def test_copies_across_archive_and_log(spark, scratch):
    lines = spark.createDataFrame([("f", 1, _view("a")), ("f", 2, _view("a", ip_address=None)), ("g", 1, "{")],
                                  "path string, line_number long, line string")
    log = spark.createDataFrame([(1, bytearray(_view("a", extra=1), "utf8")), (2, bytearray(_view("b"), "utf8"))],
                                "message_id long, data binary")
    for _ in range(2):
        rows = rebuild_tables(lines, log, scratch).collect()
        assert [(r.table_name, str(r.day), r.events, r.copies) for r in rows] == [
            ("user_activity", "2026-10-01", 2, 2)]
        assert spark.read.parquet(f"{scratch}/tables/user_activity").count() == 2
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/dead_letters").select(
            "path", "line_number", "error_code").collect()] == [("g", 1, "bad_json")]


def test_archive_files_give_the_same_tables(spark, scratch):
    tables = data_dir("sf0.001")
    spark.read.parquet(f"{tables}/backfill_lines.parquet").select(F.col("line").alias("value")).write.text(scratch)
    from_files = warehouse_rebuild(spark, tables, archive=scratch)
    assert sorted(from_files.collect()) == sorted(warehouse_rebuild(spark, tables).collect())
