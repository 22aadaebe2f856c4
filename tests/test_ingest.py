"""Ingestion outputs: invariants between routes, tables, lake and dead letters,
and idempotent replays."""

from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.plans import ingest, messages
from eventlake.session import path_exists
from eventlake.sources.tables import read_table
from oracle import data_dir

NOW = "2027-01-01T00:00:00Z"


def test_tables_have_declared_schema(spark, scratch):
    ingest.ingest_frame(read_table(spark, data_dir("sf0.001"), "inbound_messages")
                        .dropDuplicates(["message_id"]), scratch, "b1", NOW)
    for route in S.EVENT_ROUTES:
        table, schema, _, _ = S.TABLES[route]
        df = spark.read.parquet(f"{scratch}/tables/{table}")
        got = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for fld in schema.fields:
            assert got[fld.name] == fld.dataType.simpleString()


def test_stream_equals_batch(spark):
    tables = data_dir("sf0.001")
    streamed = ingest.stream_ingest(spark, tables, now=NOW)
    batch = messages.routed(spark, tables, NOW).dropDuplicates(["message_id"]).select(
        "message_id", "route", "error_code", "event_time", "event_time_source")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_lake_lines_per_window(spark):
    tables = data_dir("sf0.001")
    lake = ingest.lake_jsonl_sink(spark, tables, now=NOW)
    windows = messages.tumbling_windows(spark, tables, now=NOW).groupBy(
        "route", "window_start").agg(F.count("*").alias("lines"))
    assert sorted(lake.collect()) == sorted(windows.select(lake.columns).collect())


def test_one_file_is_routed_by_several_tasks(spark, scratch, monkeypatch):
    """The made-up messages lie in one file."""
    spark.range(200).select(F.col("id").alias("message_id"), F.lit(NOW).cast("timestamp").alias("publish_time"),
                            F.lit("{").cast("binary").alias("data")).coalesce(1).write.parquet(f"{scratch}/in")
    tasks = []
    prepare = ingest.prepare_batch
    monkeypatch.setattr(ingest, "prepare_batch", lambda routed, now: prepare(routed, now).withColumn("task", F.spark_partition_id()))
    monkeypatch.setattr(ingest, "write_batch", lambda batch, *_: tasks.extend(batch.select("task").distinct().collect()))
    ingest.run_stream_ingest(spark, ingest.message_stream(spark, f"{scratch}/in"), scratch, f"{scratch}/_checkpoint", now=NOW)
    assert len(tasks) > 1


def test_outputs_read_a_batch_from_files(spark, scratch, monkeypatch):
    """Every output reads the batch; none computes or carries the plan of its routing.  The message is made up."""
    spark.range(1).select(F.col("id").alias("message_id"), F.lit(NOW).cast("timestamp").alias("publish_time"),
                          F.lit("{").cast("binary").alias("data")).write.parquet(f"{scratch}/in")
    files = []
    monkeypatch.setattr(ingest, "write_batch", lambda batch, *_: files.extend(batch.inputFiles()))
    ingest.run_stream_ingest(spark, ingest.message_stream(spark, f"{scratch}/in"), scratch, f"{scratch}/_checkpoint", now=NOW)
    assert files and not any(path_exists(spark, file) for file in files)
