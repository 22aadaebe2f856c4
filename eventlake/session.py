"""Session settings the jobs rely on, and the shared scratch folder.

Every job calls :func:`prepare_session` first: times are UTC and JSON objects
with a repeated key keep the last value, as a JSON decoder that builds a
dictionary does.  Jobs that persist intermediate state (stream checkpoints,
written tables, lineage cuts) put it under the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A lake has a folder for each minute; by default nearly every folder is listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Rows may hold long texts; a batch of them is held several times by a Python task.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every eventlake job depends on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without it is an error, because a machine-local folder is
    not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="eventlake-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the scratch root for one run of ``job``."""
    return f"{scratch_root(spark)}/eventlake/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder: computed once, and safe to read
    again after an executor is lost."""
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a table in the shared scratch folder for as long as the context lasts.

    Unlike tasks over a persisted frame, those over the table know nothing of the plan
    that computed it, and read only the columns that they need.
    """
    spark, path = df.sparkSession, new_workspace(df.sparkSession, job)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def partition_folder(path: str, column: str, value: str) -> str:
    """The folder of one partition of a table, named as Spark reads it back."""
    return f"{path}/{column}={quote(value, safe=' ')}"


def replace_partition(rows: DataFrame, path: str, column: str, value: str, *within: str) -> None:
    """Make ``rows`` all that the table in ``path`` holds under ``column = value``, also if
    there are none; the partition may have partitions ``within`` it."""
    (rows.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*within).parquet(partition_folder(path, column, value)))


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, in whatever store it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(store.globStatus(path))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs on this machine name it if it lies on a disk, be it a shared one;
    None for other stores."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def clock(now: datetime | str | Column | None) -> Column:
    """The batch clock as a timestamp column: one value for the whole batch.

    ``None`` takes Spark's ``current_timestamp()``, which is fixed for the
    duration of one query.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        return F.to_timestamp(F.lit(now))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


def timestamp_lit(value: datetime | str) -> Column:
    """A fixed instant as a timestamp literal (zoneless text is UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
