"""Order-dependent operations per key that stay balanced when a key is hot.

A window partitioned by a key alone sends all rows of that key to one task;
one user or product holding a third of the rows would then stall the job.
These helpers partition by ``(key, bucket)`` instead, where the bucket is a
coarse, order-preserving function of the ordering column (typically its
day).  Only a summary with one row per ``(key, bucket)`` is ordered per key,
and its size is bounded by the number of buckets in the time span, not by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: str) -> Column:
    return F.to_date(F.col(ts))


def previous_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], bucket: str, prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<v>`` for each value column: its value on the previous
    row of the same key in ``order`` (NULL on the key's first row).

    ``bucket`` must be non-decreasing along ``order`` within a key.  Rows
    tied in ``order`` must agree on ``values``.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.select("*", F.row_number().over(inner).alias("_pos"),
                      *[F.lag(v).over(inner).alias(f"_lag_{v}") for v in values])
    last = df.groupBy(*keys, bucket).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy(bucket)
    carry = last.select(*keys, bucket, F.lag("_last").over(per_key).alias("_carry"))
    joined = local.join(carry, [*keys, bucket], "left")
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_pos") == 1, F.col("_carry")[v])
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_pos", "_carry", *[f"_lag_{v}" for v in values])


def next_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                values: Sequence[str], bucket: str, prefix: str = "next_") -> DataFrame:
    """Adds ``next_<v>``: the value on the following row of the same key."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c).desc() for c in order])
    local = df.select("*", F.row_number().over(inner).alias("_pos"),
                      *[F.lag(v).over(inner).alias(f"_lead_{v}") for v in values])
    first = df.groupBy(*keys, bucket).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first"))
    per_key = Window.partitionBy(*keys).orderBy(bucket)
    carry = first.select(*keys, bucket, F.lead("_first").over(per_key).alias("_carry"))
    joined = local.join(carry, [*keys, bucket], "left")
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.when(F.col("_pos") == 1, F.col("_carry")[v])
                             .otherwise(F.col(f"_lead_{v}")))
    return out.drop("_pos", "_carry", *[f"_lead_{v}" for v in values])


def running_sum_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: str, bucket: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over this row and all earlier rows
    of the same key in ``order`` (a total order within the key)."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    local = df.withColumn("_local", F.sum(value).over(inner))
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias("_total"))
    per_key = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket,
                            F.coalesce(F.sum("_total").over(per_key), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, bucket], "left")
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_local", "_offset"))


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int,
             sums: dict[str, Column] | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions per key: a new session starts at a row more than
    ``gap_seconds`` after the previous row of the key (a gap of exactly
    ``gap_seconds`` continues it).

    Returns ``key, session_start, session_end, events`` plus one column per
    entry of ``sums`` (name -> numeric per-row expression).

    Rows are first cut into fragments inside each ``(key, time bucket)``;
    fragments are then stitched per key.  A key has at most two fragments per
    bucket of an hour, so the stitching step stays small however many rows
    a key has.
    """
    sums = sums or {}
    micros = F.unix_micros(F.col(ts))
    gap = gap_seconds * 1_000_000
    rows = df.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"),
                     F.floor(micros / (bucket_seconds * 1_000_000)).alias("_bucket"),
                     *[expr.alias(f"_sum_{name}") for name, expr in sums.items()])
    inner = Window.partitionBy("_key", "_bucket").orderBy("_ts")
    prev = F.lag("_ts").over(inner)
    starts = rows.withColumn(
        "_new", F.when(prev.isNull(), 1).when(
            F.unix_micros(F.col("_ts")) - F.unix_micros(prev) > gap, 1).otherwise(0))
    frag_id = starts.withColumn("_frag", F.sum("_new").over(
        inner.rowsBetween(Window.unboundedPreceding, 0)))
    fragments = frag_id.groupBy("_key", "_bucket", "_frag").agg(
        F.min("_ts").alias("_start"), F.max("_ts").alias("_end"),
        F.count("*").alias("_events"),
        *[F.sum(f"_sum_{name}").alias(f"_sum_{name}") for name in sums])
    return stitch_fragments(fragments.drop("_bucket", "_frag"), key, gap_seconds, list(sums))


def stitch_fragments(fragments: DataFrame, key: str, gap_seconds: int,
                     sums: Sequence[str] = ()) -> DataFrame:
    """Merge session fragments (``_key, _start, _end, _events`` and
    ``_sum_<name>``) of each key whose gap is at most ``gap_seconds``.

    Fragments may come from different buckets, batches or earlier results;
    sessions are fragments too, so stitching old sessions with new
    fragments updates them.
    """
    gap = gap_seconds * 1_000_000
    per_key = Window.partitionBy("_key").orderBy("_start", "_end")
    prev_end = F.max("_end").over(per_key.rowsBetween(Window.unboundedPreceding, -1))
    stitched = fragments.withColumn(
        "_new", F.when(prev_end.isNull(), 1).when(
            F.unix_micros(F.col("_start")) - F.unix_micros(prev_end) > gap, 1).otherwise(0))
    numbered = stitched.withColumn("_session", F.sum("_new").over(
        per_key.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_key", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        *[F.sum(f"_sum_{name}").cast("bigint").alias(name) for name in sums]
    ).select(F.col("_key").alias(key), "session_start", "session_end", "events", *sums)


def as_fragments(sessions_df: DataFrame, key: str, sums: Sequence[str] = ()) -> DataFrame:
    """Sessions in the fragment shape :func:`stitch_fragments` takes."""
    return sessions_df.select(F.col(key).alias("_key"), F.col("session_start").alias("_start"),
                              F.col("session_end").alias("_end"),
                              F.col("events").alias("_events"),
                              *[F.col(n).alias(f"_sum_{n}") for n in sums])
