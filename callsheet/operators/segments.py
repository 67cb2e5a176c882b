"""Account segmentation using k-means on behaviour proportions rather than event volume."""

from __future__ import annotations

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.errors import CheckFailed
from callsheet.functions.frames import (
    collect_at_most,
    typed_literal,
    materialize,
    create_literal_df,
)
from callsheet.operators.behavior import COUNT_COLUMNS

SEGMENTS = 4
MIN_EVENTS = 10
RESTARTS = 2
_MAX_SEEDS = 20
_PROFILES_PER_TASK = 20_000
_CENTRE_SCHEMA = "segment int, cluster int, accounts bigint, centre array<double>"


def build_behavior_profiles(
    org_behavior: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Compute each behaviour's share of total events for organizations with at least ``min_events`` events."""
    shares = F.array(
        *[F.try_divide(column, "total_events") for column in COUNT_COLUMNS]
    ).alias("profile")
    return org_behavior.where(F.col("total_events") >= min_events).select(
        "organization_id", "total_events", shares
    )


def _euclidean_distance(profile: Column, centroid: Column) -> Column:
    squared_diffs = F.zip_with(profile, centroid, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _fit_centres(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    distinct_profiles = materialize(
        profiles.groupBy("profile").agg(F.count("*").cast("double").alias("accounts"))
    )
    num_profiles = distinct_profiles.count()
    if num_profiles <= num_segments:
        return [
            row.profile
            for row in collect_at_most(
                distinct_profiles, num_segments, "the distinct profiles"
            )
        ]
    # K-means initialization samples each partition, so partition and sort by value to keep the result deterministic.
    training_data = (
        distinct_profiles.repartition(num_profiles // _PROFILES_PER_TASK + 1, "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector(F.col("profile")).alias("features"), "accounts")
    )
    kmeans = KMeans(k=num_segments, weightCol="accounts", maxIter=300, tol=5e-4)
    models = (kmeans.setSeed(seed).fit(training_data) for seed in range(_MAX_SEEDS))
    valid_models = (
        model
        for model in models
        if len(model.clusterCenters()) == num_segments
        and all(model.summary.clusterSizes)
    )
    best_model = min(
        islice(valid_models, RESTARTS),
        key=lambda model: model.summary.trainingCost,
        default=None,
    )
    if best_model is None:
        raise CheckFailed(f"k-means found no {num_segments} non-empty segments")
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def segment_accounts(
    profiles: DataFrame, num_segments: int = SEGMENTS
) -> tuple[DataFrame, DataFrame]:
    """Return the segment assignments, with distance to centroid, and the centroids. Segment 1 is the largest."""
    profiles = materialize(profiles)
    fitted_centroids = typed_literal(
        _fit_centres(profiles, num_segments), "array<array<double>>"
    )
    distances = F.transform(
        fitted_centroids,
        lambda centroid: _euclidean_distance(F.col("profile"), centroid),
    )
    assignments = profiles.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances)).cast("int")
    )

    mean_profile = F.array(
        *[F.avg(F.col("profile")[index]) for index in range(len(COUNT_COLUMNS))]
    )
    clusters = assignments.groupBy("cluster").agg(
        F.count("*").alias("accounts"),
        F.min("organization_id").alias("first"),
        mean_profile.alias("centre"),
    )
    sorted_clusters = sorted(
        collect_at_most(clusters, num_segments, "the segments"),
        key=lambda row: (-row.accounts, row.first),
    )
    segment_rows = [
        {"segment": segment_id, **row.asDict()}
        for segment_id, row in enumerate(sorted_clusters, start=1)
    ]
    centroids = create_literal_df(profiles.sparkSession, segment_rows, _CENTRE_SCHEMA)

    distance = _euclidean_distance(F.col("profile"), F.col("centre")).alias("distance")
    members = assignments.join(F.broadcast(centroids), "cluster")
    return members.select(
        "organization_id", "total_events", "segment", distance
    ), centroids.drop("cluster")
