"""Ingestion jobs: the live message stream, JSON Lines backfills, dead-letter
redrive.

All three run the same per-batch step: route (column expressions only),
prepare every output in one pass, persist or stage that frame, and write the
outputs of :mod:`eventlake.sinks.outputs`.

* The stream reads new files of the message log with a checkpoint and hands
  each micro-batch to ``foreachBatch``, which leaves out messages that an
  earlier batch had before it routes the rest.  No message is too late.  Batch ids are
  ``<run>-<epoch>``, so a replayed epoch overwrites itself.
* A backfill stages the prepared frame as a table under the output root
  (cutting lineage, so a lost executor does not re-parse the input) and
  fans the outputs out from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.operators.deliveries import first_deliveries
from eventlake.operators.route import route_messages, text_messages
from eventlake.session import clock, new_workspace, partition_folder, path_exists, prepare_session, staged
from eventlake.sinks.outputs import (output_counts, prepare_batch, read_events,
                                     read_lake_counts, read_routing, write_batch)
from eventlake.sources.tables import read_table, table_path, widen

Now = datetime | str | None
#: Files of the message log that one micro-batch takes at most.
FILES_PER_BATCH = 200


def _batch_clock(now: Now) -> datetime | str:
    """The clock of one batch: the given value, else the time it starts."""
    return now if now is not None else datetime.now(timezone.utc)


def ingest_routed(routed: DataFrame, root: str, batch_id: str, now: Column,
                  id_cols: tuple[str, ...] = ("message_id",), stage: bool = True) -> None:
    """Write all outputs of one routed batch; ``now`` is the batch clock."""
    spark = routed.sparkSession
    prepared = prepare_batch(routed, now)
    if stage:
        staging = partition_folder(f"{root}/_staging", "batch_id", batch_id)
        prepared.write.mode("overwrite").parquet(staging)
        write_batch(spark.read.parquet(staging), root, batch_id, id_cols)
    else:
        batch = prepared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch, root, batch_id, id_cols)
        finally:
            batch.unpersist()


def ingest_frame(messages: DataFrame, root: str, batch_id: str, now: Now = None,
                 id_cols: tuple[str, ...] = ("message_id",), stage: bool = True) -> None:
    """Route one batch of messages (binary ``data``) and write all outputs."""
    prepare_session(messages.sparkSession)
    clock_value = _batch_clock(now)
    ingest_routed(route_messages(messages, clock_value), root, batch_id, clock(clock_value),
                  id_cols, stage)


# --- backfill -----------------------------------------------------------------

def backfill_lines_frame(lines: DataFrame) -> DataFrame:
    """JSON Lines rows (``path, line_number, line``) as router input."""
    return text_messages(lines, "line")


def run_backfill(lines: DataFrame, root: str, run_name: str = "backfill",
                 now: Now = None) -> DataFrame:
    """Ingest JSON Lines rows as one batch named ``run_name``.

    Running again with the same run name replaces that batch's outputs.
    Returns the routing of every line, read back from the routing log.
    """
    ingest_frame(backfill_lines_frame(widen(lines)), root, run_name, now,
                 id_cols=("path", "line_number"))
    spark = lines.sparkSession
    return read_routing(spark, root).where(F.col("batch_id") == run_name)


def read_text_files(spark: SparkSession, glob: str) -> DataFrame:
    """JSON Lines files as ``path, line_number, line`` (1-based numbers).

    Large files are read in parts by several tasks.  A line's number is its place in its
    part plus the lines of the file's earlier parts, so only one row per part is ordered.
    """
    prepare_session(spark)
    part = ["path", "_part"]
    raw = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_part"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos"))
    parts = raw.groupBy(*part).agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return raw.join(parts, part).select(
        "path", (F.col("_pos") - F.col("_first") + F.col("_before") + 1).alias("line_number"), "line")


def backfill_files(spark: SparkSession, glob: str, root: str, run_name: str, now: Now = None) -> DataFrame:
    """Ingest the JSON Lines files that ``glob`` matches as one batch named ``run_name``."""
    return run_backfill(read_text_files(spark, glob), root, run_name, now)


def backfill_ingest(spark: SparkSession, tables_dir: str, now: Now = None,
                    run_name: str = "backfill", output_root: str | None = None) -> DataFrame:
    """Batch-ingest the historical JSON Lines rows with the stream's rules."""
    root = output_root or new_workspace(spark, "backfill")
    routing = run_backfill(read_table(spark, tables_dir, "backfill_lines"), root, run_name, now)
    return routing.select("path", "line_number", "route", "error_code", "event_time",
                          "event_time_source")


# --- live stream --------------------------------------------------------------

def message_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """New message-log files as a stream; ``source`` is a folder or a pattern of paths."""
    prepare_session(spark)
    return (spark.readStream.schema(S.MESSAGE_SCHEMA).option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def message_log(tables_dir: str) -> str:
    """The message table as a stream source, be it one file or a folder of part files.

    Only a pattern may name either; the brackets make it one.
    """
    return table_path(tables_dir, "inbound_messages")[:-1] + "[t]"


class IngestStopped(RuntimeError):
    """Raised inside a micro-batch to stop the stream at a chosen point."""


def run_stream_ingest(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                      run_name: str = "live", now: Now = None,
                      stop_after_batches: int | None = None) -> bool:
    """Run the streaming ingest until the available input is processed.

    Each micro-batch is routed, staged and written by ``foreachBatch``
    under batch id ``<run_name>-<epoch>``.  With ``stop_after_batches`` the
    query is stopped right after the outputs of that many batches are
    written but before the last one is committed, as a crash would; a later
    call with the same checkpoint replays that batch, whose writes replace
    its earlier files, and goes on.  Returns True when the input was
    exhausted, False when the run was stopped.
    """
    from pyspark.errors import StreamingQueryException

    done = {"n": 0, "stopped": False}
    cores = stream.sparkSession.sparkContext.defaultParallelism

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{run_name}-{epoch_id:09d}"
        with first_deliveries(batch, f"{root}/_seen", batch_id) as fresh:
            # A micro-batch may be a single file, which one task would route alone.
            routed = route_messages(fresh.repartition(cores, "message_id"), F.col("_clock") if now is None else now)
            with staged(prepare_batch(routed, F.col("_clock")), "micro_batch") as prepared:
                write_batch(prepared, root, batch_id)
        done["n"] += 1
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            done["stopped"] = True
            raise IngestStopped(f"stopped after {done['n']} batches")

    # In a streaming plan current_timestamp() is the micro-batch time, so
    # each batch routes and stamps with one clock.
    query = (stream.withColumn("_clock", clock(now)).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not done["stopped"]:
            raise
        return False
    return True


def stream_ingest(spark: SparkSession, tables_dir: str, now: Now = None,
                  output_root: str | None = None) -> DataFrame:
    """Ingest the message log as a stream; one row per distinct message."""
    root = output_root or new_workspace(spark, "stream_ingest")
    stream = message_stream(spark, message_log(tables_dir))
    run_stream_ingest(spark, stream, root, f"{root}/_checkpoint", now=now)
    return read_routing(spark, root).select("message_id", "route", "error_code", "event_time",
                                            "event_time_source")


def ingest_new_files(spark: SparkSession, source: str, root: str, now: Now = None) -> DataFrame:
    """One scheduled run: ingest the message files that ``source`` got since the last run.

    All runs into one ``root`` share its checkpoint and its table of seen messages, so
    each file is read once and each message counts once.  Returns the routing of the
    messages that this run took: none if no file is new, though the first run needs some.
    A batch that a failed run had written before it stopped is replaced, and stays with
    that run.
    """
    last = ""
    if path_exists(spark, f"{root}/routing/*"):
        last = read_routing(spark, root).agg(F.max("batch_id")).first()[0] or ""
    run_stream_ingest(spark, message_stream(spark, source), root, f"{root}/_checkpoint", now=now)
    return read_routing(spark, root).where(F.col("batch_id") > last)


def ingest_output_counts(spark: SparkSession, root: str) -> DataFrame:
    return output_counts(spark, root)


# --- sinks as jobs -------------------------------------------------------------

def _ingested(spark: SparkSession, tables_dir: str, now: Now, job: str) -> str:
    root = new_workspace(spark, job)
    stream = message_stream(spark, message_log(tables_dir))
    run_stream_ingest(spark, stream, root, f"{root}/_checkpoint", now=now)
    return root


def table_append(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Rows appended to each typed table by the streaming ingest."""
    root = _ingested(spark, tables_dir, now, "table_append")
    frames = [read_events(spark, root, r).agg(F.count("*").alias("rows"))
              .select(F.lit(S.TABLES[r][0]).alias("table_name"), "rows") for r in S.EVENT_ROUTES]
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def lake_jsonl_sink(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """Lines written to the lake per route and event-time window."""
    root = _ingested(spark, tables_dir, now, "lake")
    return read_lake_counts(spark, root)


def dlq_sink(spark: SparkSession, tables_dir: str, now: Now = None) -> DataFrame:
    """The dead-letter table written by the streaming ingest."""
    root = _ingested(spark, tables_dir, now, "dlq")
    return spark.read.parquet(f"{root}/dead_letters").select(
        "message_id", "error_code", "error_type", "error_message", "raw_data", "timestamp",
        "raw")


def route_counter_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The published route counters of all batches of an output root."""
    return spark.read.parquet(f"{root}/metrics").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("num_orders", "num_inventory", "num_activity", "num_errors")])


__all__ = ["backfill_ingest", "stream_ingest", "table_append", "lake_jsonl_sink", "dlq_sink",
           "run_stream_ingest", "ingest_new_files", "run_backfill", "backfill_files",
           "ingest_frame", "message_stream", "message_log"]
