"""When the share of rejected messages moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.plans.messages import routed

PENALTY = 20.0
#: Costs that differ by less are equal: they are sums of rounded logarithms.
ROUNDING = 1e-7


def stretch_costs(messages: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of stretches with one error share each."""
    other = messages - errors

    def part(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1) / messages)

    return -2 * (part(errors) + part(other))


def split_series(messages: np.ndarray, errors: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of the cheapest split start, the first at 0.

    The cheapest split up to each point extends the cheapest one up to some earlier point.
    A point that can't begin the last stretch now can't do so later either and is left out
    from then on, since cutting a stretch in two never raises what it costs by itself.
    """
    if not len(messages):
        return []
    n, e = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (messages, errors))
    best, parts, previous = np.zeros(len(n)), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    best[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(n)):
        reached = best[starts] + stretch_costs(n[end] - n[starts], e[end] - e[starts])
        least = reached.min()
        equal = starts[reached <= least + ROUNDING]
        chosen = equal[parts[equal].argmin()]
        best[end], parts[end], previous[end] = least + penalty, parts[chosen] + 1, chosen
        starts = np.append(starts[reached <= best[end] + ROUNDING], end)
    found, at = [], len(messages)
    while at:
        at = int(previous[at])
        found.append(at)
    return found[::-1]


def rate_shifts(hours: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Stretches of successive hours with a steady error share.

    ``hours`` holds ``hour``, ``messages`` and ``errors``, one row for each hour with
    messages.  The split is the one that explains the counts best when each further stretch
    costs ``penalty``.  The series grows with the time span only, so one task splits it.
    """
    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour", ignore_index=True)
        starts = split_series(series.messages.to_numpy(), series.errors.to_numpy(), penalty)
        group = np.searchsorted(starts, np.arange(len(series)), side="right")
        out = series.groupby(group).agg(first_hour=("hour", "first"), last_hour=("hour", "last"),
                                        messages=("messages", "sum"), errors=("errors", "sum"))
        return out.assign(error_rate=out.errors / out.messages)

    return hours.groupBy().applyInPandas(
        split, "first_hour timestamp, last_hour timestamp, messages bigint, errors bigint, error_rate double")


def error_rate_shifts(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Stretches of the message log between which the share of dead letters changed; each
    distinct message counts once, in the hour of its publication."""
    log = routed(spark, tables_dir).select("message_id", "publish_time", "route").dropDuplicates(["message_id"])
    hours = log.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("route") == S.ROUTE_ERROR).alias("errors"))
    return rate_shifts(hours, penalty)
