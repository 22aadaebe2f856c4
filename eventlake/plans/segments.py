"""Users grouped by how they use the shop."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake import schemas as S
from eventlake.plans.activity import activity
from eventlake.session import written

SEGMENTS = 5
#: Clusterings tried, each from other first centres; the tightest one is taken.
STARTS = 12


def usage_profiles(events: DataFrame) -> DataFrame:
    """``user_id``, ``events``, ``active_days`` and the logarithms of the user's rows of each
    activity type and of the active days.

    Rows are first counted by user and day, which a crawler's many rows share among tasks.
    """
    daily = (events.where("user_id is not null").groupBy("user_id", F.to_date("timestamp").alias("_day"))
             .agg(F.count("*").alias("events"),
                  *[F.count_if(F.col("activity_type") == t).alias(t) for t in S.ACTIVITY_TYPES]))
    users = daily.groupBy("user_id").agg(F.sum("events").alias("events"), F.count("_day").alias("active_days"),
                                         *[F.sum(t).alias(t) for t in S.ACTIVITY_TYPES])
    return users.select("user_id", "events", "active_days",
                        *[F.log1p(c).alias(f"log_{c}") for c in (*S.ACTIVITY_TYPES, "active_days")])


def segment_users(events: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """``user_id``, ``segment`` (1 for the largest), ``events`` and ``active_days``.

    Profiles are scaled to equal spread and clustered with k-means.  Equal profiles are
    clustered as one row with a weight, so the work grows with the kinds of users.
    """
    profiles = written(usage_profiles(events), "profiles")
    if profiles.isEmpty():
        return profiles.select("user_id", F.lit(1).alias("segment"), "events", "active_days")
    features = [c for c in profiles.columns if c.startswith("log_")]
    users = VectorAssembler(inputCols=features, outputCol="raw").transform(profiles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(users)
    kinds = written(scaler.transform(users).groupBy("features").agg(F.count("*").cast("double").alias("users")),
                    "profile_kinds")
    if kinds.count() > k:
        # Random first centres are k different rows.
        means = KMeans(k=k, initMode="random", maxIter=300, tol=1e-6, weightCol="users")
        models = [means.copy().setSeed(seed).fit(kinds) for seed in range(STARTS)]
        assign = min(models, key=lambda model: model.summary.trainingCost).transform
    else:
        own = kinds.select("features", F.row_number().over(Window.orderBy(F.hash("features"))).alias("prediction"))
        own = written(own, "profile_kinds")

        def assign(rows: DataFrame) -> DataFrame:
            return rows.join(own, "features")
    sizes = (assign(kinds).groupBy("prediction").agg(F.sum("users").alias("users"))
             .orderBy(F.desc("users"), "prediction").collect())
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(sizes, 1) for x in (r.prediction, i)])
    return assign(scaler.transform(users)).select(
        "user_id", ranks[F.col("prediction")].alias("segment"), "events", "active_days")


def user_segments(spark: SparkSession, tables_dir: str, k: int = SEGMENTS) -> DataFrame:
    """Segments of the activity table's users; rows that were only ingested again count once."""
    rows = activity(spark, tables_dir)
    return segment_users(rows.dropDuplicates([c for c in rows.columns if c != "ingestion_timestamp"]), k)
