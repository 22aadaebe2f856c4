"""Rebuild of the warehouse tables from the archive and the live message log."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.route import route_messages, text_messages
from eventlake.plans.ingest import read_text_files
from eventlake.session import clock, new_workspace, prepare_session, written
from eventlake.sinks.layout import write_day_partitioned
from eventlake.sinks.outputs import prepare_batch, write_dead_letters
from eventlake.sources.tables import read_messages, read_table, widen

ORIGIN = ("path", "line_number", "message_id")


def rebuild_tables(lines: DataFrame, messages: DataFrame, root: str,
                   now: datetime | str | None = None) -> DataFrame:
    """Write the three typed tables and the dead letters under ``root`` from archived
    ``lines`` and logged ``messages``.

    Inputs whose typed columns are all equal are one event, wherever they came from.
    Returns ``events`` stored and ``copies`` left out by table and day.  Running again
    writes the same tables.
    """
    spark = prepare_session(lines.sparkSession)
    now = now if now is not None else datetime.now(timezone.utc)
    inputs = text_messages(lines).select("path", "line_number", "data").unionByName(
        messages.select("message_id", "data"), allowMissingColumns=True)
    batch = written(prepare_batch(route_messages(inputs, now), clock(now)), "rebuild")
    write_dead_letters(batch, root, "rebuild", ORIGIN)

    reports = []
    for route in S.EVENT_ROUTES:
        table, schema, time_col, keys = S.TABLES[route]
        row, path = F.col(f"{route}_row"), f"{root}/tables/{table}"
        events = batch.where(row.isNotNull()).select(
            *[row[c].alias(c) for c in schema.names if c != "ingestion_timestamp"])
        write_day_partitioned(events.distinct().withColumn("ingestion_timestamp", clock(now)), path,
                              time_col, keys)
        stored = (spark.read.schema(f"{time_col} timestamp, day date").parquet(path)
                  .groupBy("day").agg(F.count("*").alias("events")))
        found = events.groupBy(F.to_date(time_col).alias("day")).agg(F.count("*").alias("inputs"))
        reports.append(found.join(stored, "day").select(
            F.lit(table).alias("table_name"), "day", "events", (F.col("inputs") - F.col("events")).alias("copies")))
    return reduce(DataFrame.unionByName, reports)


def warehouse_rebuild(spark: SparkSession, tables_dir: str, archive: str | None = None,
                      output_root: str | None = None, now: datetime | str | None = None) -> DataFrame:
    """Rebuild the warehouse so that it holds every event once.

    ``archive`` is a pattern of JSON Lines files; without it the lines come from the
    ``backfill_lines`` table.
    """
    lines = read_text_files(spark, archive) if archive else read_table(spark, tables_dir, "backfill_lines")
    return rebuild_tables(widen(lines), read_messages(spark, tables_dir),
                          output_root or new_workspace(spark, "warehouse"), now)
