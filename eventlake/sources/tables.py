"""Readers for the stored tables: ``<root>/<name>.parquet`` for each name.

``inbound_messages``  message_id, publish_time, data (the live stream's log)
``backfill_lines``    path, line_number, line (historical JSON Lines)
``dead_letters``      message_id, publish_time, data, acked_at
``shop_orders``, ``inventory_logs``, ``user_activity``  the typed tables
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


def widen(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Per-row JSON work is CPU-heavy; a small or unsplittable file would
    otherwise run in one task.  A scan over many files is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message log, spread for the per-row JSON work."""
    return widen(read_table(spark, root, "inbound_messages"))
