"""Learner segmentation based on the parts of speech that users click."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtrail.operators.records import all_not_null
from wordtrail.session import materialize, run_concurrently

# Parts of speech for the first four dimensions of a profile. The fifth covers all others.
PROFILE_CLASSES = (("noun",), ("verb",), ("adjective", "adj-na"), ("particle",))
# k-means can converge to a poor local minimum, so keep the best of several initializations.
MIN_INITIALIZATIONS = 3
MAX_INITIALIZATIONS = 21


def build_click_profiles(checks: DataFrame, min_checks: int = 20) -> DataFrame:
    """Compute the part-of-speech distribution for each user with at least ``min_checks`` checks."""
    pos_counts = [
        F.count_if(F.col("pos_en").isin(*pos_tags)) for pos_tags in PROFILE_CLASSES
    ]
    total = F.count("*")
    proportions = F.array(
        *(count / total for count in (*pos_counts, total - sum(pos_counts)))
    )
    return (
        checks.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(total.alias("checks"), proportions.alias("profile"))
        .filter(F.col("checks") >= min_checks)
    )


def segment_learners(
    checks: DataFrame, num_segments: int = 4, min_checks: int = 20, seed: int = 1
) -> DataFrame:
    """Return each user's k-means ``segment`` and ``distance`` to that segment's centroid."""
    profiles = materialize(build_click_profiles(checks, min_checks))
    assigned = _assign_segments(profiles, num_segments, seed)
    dims = range(len(PROFILE_CLASSES) + 1)
    centroids = assigned.groupBy("segment").agg(
        F.array(*(F.avg(F.col("profile")[dim]) for dim in dims)).alias("mean")
    )
    squared_distance = sum(
        (F.col("profile")[dim] - F.col("mean")[dim]) ** 2 for dim in dims
    )
    # There is only one centroid per segment, so they are safe to broadcast.
    return assigned.join(F.broadcast(centroids), "segment").select(
        "user_id", "checks", "segment", F.sqrt(squared_distance).alias("distance")
    )


def _assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a ``segment`` column. No segment is empty if there are enough distinct profiles."""
    sample = profiles.select("profile").distinct().take(num_segments + 1)
    if len(sample) <= num_segments:
        distinct_profiles = F.lit(sorted(row.profile for row in sample)).cast(
            "array<array<double>>"
        )
        position = F.array_position(distinct_profiles, F.col("profile"))
        return profiles.withColumn("segment", (position - 1).cast("int"))

    points = profiles.withColumn("features", array_to_vector("profile"))
    for base_seed in range(seed, seed + MAX_INITIALIZATIONS, MIN_INITIALIZATIONS):
        estimators = (
            KMeans(k=num_segments, seed=init_seed, maxIter=100, predictionCol="segment")
            for init_seed in range(base_seed, base_seed + MIN_INITIALIZATIONS)
        )
        models = run_concurrently(
            points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        valid_models = [model for model in models if all(model.summary.clusterSizes)]
        if valid_models:
            return min(
                valid_models, key=lambda model: model.summary.trainingCost
            ).transform(points)
    raise RuntimeError(
        f"k-means left a segment empty from {MAX_INITIALIZATIONS} different starts."
    )
