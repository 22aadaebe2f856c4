"""Layout jobs for the three typed tables: day partitions, clustering and
retention, each run against copies written under a scratch folder."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.session import new_workspace
from eventlake.sinks.layout import (expire_partitions, files_sorted, partition_counts,
                                    write_day_partitioned)
from eventlake.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def write_layouts(spark: SparkSession, tables_dir: str, root: str,
                  cluster: bool = True) -> dict[str, str]:
    """Write each stored typed table day-partitioned (and clustered) under
    ``root``; returns the folder of each table."""
    paths = {}
    for name, (time_col, keys) in S.STORED_TABLES.items():
        path = f"{root}/{name}"
        write_day_partitioned(read_table(spark, tables_dir, name), path, time_col,
                              keys if cluster else ())
        paths[name] = path
    return paths


def day_partitioned_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day partition after writing each table by UTC day."""
    paths = write_layouts(spark, tables_dir, new_workspace(spark, "day_layout"), cluster=False)
    return _union([partition_counts(spark, p, n) for n, p in paths.items()])


def clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day partition and whether every file of it is sorted by the
    table's clustering keys."""
    paths = write_layouts(spark, tables_dir, new_workspace(spark, "clustered_layout"))
    frames = []
    for name, path in paths.items():
        keys = S.STORED_TABLES[name][1]
        counts = partition_counts(spark, path, name)
        sorted_files = files_sorted(spark, path, keys).groupBy("day").agg(
            (F.min("ok") == 1).alias("sorted"))
        frames.append(counts.join(sorted_files, "day").select("table_name", "day", "rows",
                                                               "sorted"))
    return _union(frames)


def partition_retention(spark: SparkSession, tables_dir: str, as_of: date | str | None = None,
                        days: int = 0) -> DataFrame:
    """Partitions kept after expiring those older than ``as_of - days``
    (``days == 0`` keeps everything); a second run removes nothing more."""
    as_of = as_of or datetime.now(timezone.utc).date().isoformat()
    paths = write_layouts(spark, tables_dir, new_workspace(spark, "retention"), cluster=False)
    for path in paths.values():
        expire_partitions(spark, path, as_of, days)
    return _union([partition_counts(spark, p, n) for n, p in paths.items()])
