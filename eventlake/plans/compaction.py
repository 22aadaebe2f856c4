"""Compaction of the JSON Lines lake: few large files for each route and day in place of
many small ones for each minute.

The merged lines of a run go to a folder of their own, which counts for nothing until one
small file commits it.  That file names the folder and the minute folders that it replaces,
and it appears at once or not at all.  Readers (:func:`read_lake`) follow the commits, so
they see each line once at every moment, also after a crash halfway.

``<root>/output/<route>/batch_id=<b>/window_start=<w>/``   the lake as the ingest writes it
``<root>/output_days/run=<r>/route=<route>/day=<d>/``      merged lines
``<root>/output_commits/``                                 one file for each run

Batches are compacted once they are complete; one that is written again afterwards stays
as it was compacted.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.plans.ingest import message_log, message_stream, run_stream_ingest
from eventlake.session import new_workspace, path_exists, prepare_session, written
from eventlake.sinks.outputs import LAKE_WINDOWS, WINDOW_FORMAT

FILE_BYTES = 64 << 20
MINUTE = ["route", "batch_id", "window_start"]
DAY = ["route", "day"]
COMMITS = "version int, run string, route string, day date, batch_id string, window_start string"


def _day(window_start: str) -> Column:
    return F.to_date(F.to_timestamp(window_start, WINDOW_FORMAT))


def _minutes(spark: SparkSession, root: str, what: str) -> DataFrame:
    """The minute folders' lines, or with ``what="files"`` the sizes of their files."""
    frames = []
    for route in S.EVENT_ROUTES:
        path = f"{root}/output/{route}"
        if not path_exists(spark, f"{path}/{LAKE_WINDOWS}"):
            continue
        if what == "files":
            rows = spark.read.format("binaryFile").load(path).select("length", "batch_id", "window_start")
        else:
            rows = spark.read.schema("value string, batch_id string, window_start string").option(
                "lineSep", "\n").text(path)
        frames.append(rows.withColumns({"route": F.lit(route), "batch_id": F.col("batch_id").cast("string"),
                                        "window_start": F.col("window_start").cast("string")}))
    if not frames:
        return spark.createDataFrame([], "value string, length long, route string, batch_id string, window_start string")
    return reduce(DataFrame.unionByName, frames)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/output_commits"
    if not path_exists(spark, f"{path}/*.parquet"):
        return spark.createDataFrame([], COMMITS)
    return spark.read.schema(COMMITS).parquet(path)


def _merged(spark: SparkSession, root: str, commits: DataFrame) -> DataFrame:
    """The lines of the newest committed folder of each route and day, with their file."""
    path = f"{root}/output_days"
    newest = commits.groupBy(*DAY).agg(F.max_by("run", "version").alias("run"))
    if not path_exists(spark, f"{path}/run=*/route=*"):
        return newest.select(*DAY, F.lit("").alias("value"), F.lit("").alias("file"), F.lit(0).alias("length")).limit(0)
    lines = spark.read.schema("value string, run string, route string, day date").option("lineSep", "\n").text(path)
    return lines.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("length")).join(
        newest, ["run", *DAY], "left_semi").select(*DAY, "value", "file", "length")


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the lake once, as ``route``, ``day`` and ``value``, be it compacted or not."""
    prepare_session(spark)
    commits = _commits(spark, root)
    small = _minutes(spark, root, "lines").join(commits, MINUTE, "left_anti")
    return _merged(spark, root, commits).select(*DAY, "value").unionByName(
        small.select("route", _day("window_start").alias("day"), "value"))


def compact_lake(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge all minute folders that no earlier run has merged into their days.

    Returns the folders that this run replaced (route, batch_id, window_start).  Readers
    pass over them from now on; whoever owns the lake may delete them.
    """
    prepare_session(spark)
    commits = written(_commits(spark, root), "lake_commits")
    small = (_minutes(spark, root, "files").join(commits, MINUTE, "left_anti")
             .withColumn("day", _day("window_start")))
    small = written(small.groupBy(*MINUTE, "day").agg(F.sum("length").alias("length")), "minute_folders")
    if small.isEmpty():
        return small.select(*MINUTE)

    days = small.groupBy(*DAY).agg(F.sum("length").alias("new"))
    old = _merged(spark, root, commits).join(days, DAY, "left_semi")
    old_sizes = old.select(*DAY, "file", "length").distinct().groupBy(*DAY).agg(F.sum("length").alias("old"))
    files = days.join(old_sizes, DAY, "left").select(
        *DAY, F.expr(f"1 + (new + coalesce(old, 0)) div {file_bytes}").alias("files"))
    lines = _minutes(spark, root, "lines").join(small.select(*MINUTE), MINUTE, "left_semi").select(
        "route", _day("window_start").alias("day"), "value").unionByName(old.select(*DAY, "value"))
    run = uuid.uuid4().hex
    (lines.join(files, DAY).withColumn("part", F.monotonically_increasing_id() % F.col("files"))
     .repartition(*DAY, "part").select("value", *DAY)
     .write.partitionBy(*DAY).option("lineSep", "\n").text(f"{root}/output_days/run={run}"))

    version = (commits.agg(F.max("version")).first()[0] or 0) + 1
    (small.select(F.lit(version).alias("version"), F.lit(run).alias("run"), *DAY, "batch_id", "window_start")
     .coalesce(1).write.mode("append").parquet(f"{root}/output_commits"))
    return small.select(*MINUTE)


def compacted_days(spark: SparkSession, root: str) -> DataFrame:
    """``lines`` and data ``files`` of each compacted route and day."""
    return _merged(spark, root, _commits(spark, root)).groupBy(*DAY).agg(
        F.count("*").alias("lines"), F.count_distinct("file").alias("files"))


def lake_compaction(spark: SparkSession, tables_dir: str,
                    now: datetime | str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Write the lake of the message log, merge its files by route and day, and delete the
    small files that were replaced."""
    root = new_workspace(spark, "lake_compaction")
    run_stream_ingest(spark, message_stream(spark, message_log(tables_dir)), root, f"{root}/_checkpoint", now=now)
    compact_lake(spark, root)
    # This run wrote these folders itself, and all of them are merged.
    small = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/output")
    small.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(small, True)
    return compacted_days(spark, root)
