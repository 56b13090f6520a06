"""Usage-based client segmentation, as an alternative to the age bands."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.numbers import squared_distance
from linetally.plans.rollups import PROFILE, usage_profiles
from linetally.sources.scratch import materialize, output_folder
from linetally.sources.sinks import replace_table
from linetally.sources.tables import Tables


def usage_segments(
    usage: DataFrame, output_dir: str, k: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster usage profiles with k-means and return each client's ``segment`` and ``distance`` to its mean.

    Produces ``k`` non-empty segments, or one per distinct profile if there are fewer than ``k``, numbered
    by their lowest client id. The saved model holds each segment's size and mean profile.
    """
    profiles = materialize(usage_profiles(usage))
    centroids = _fit_centres(profiles, k, seed)
    while True:
        assigned = _assign_nearest_centroid(profiles, centroids)
        segments = replace_table(_summarize_segments(assigned), f"{output_dir}/model")
        used_centroids = [
            centroids[row.centre] for row in segments.select("centre").collect()
        ]
        # k-means can leave a cluster empty. Reseed it with the client farthest from its assigned centroid.
        farthest = (
            len(used_centroids) < k
            and assigned.where(F.col("gap") > 0)
            .orderBy(F.desc("gap"), *PROFILE)
            .first()
        )
        if not farthest:
            break
        centroids = [*used_centroids, [farthest[name] for name in PROFILE]]
    sq_dist = squared_distance(
        map(F.col, PROFILE), [F.col(f"mean_{name}") for name in PROFILE]
    )
    segment_lookup = F.broadcast(segments)
    return assigned.join(segment_lookup, "centre").select(
        "id_cliente", "segment", F.sqrt(sq_dist).alias("distance")
    )


def _fit_centres(profiles: DataFrame, k: int, seed: int) -> list[Sequence[float]]:
    distinct_profiles = profiles.select(*PROFILE).distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return distinct_profiles or [[0.0] * len(PROFILE)]
    features = profiles.select(array_to_vector(F.array(*PROFILE)).alias("features"))
    return [
        centroid.tolist()
        for centroid in KMeans(k=k, seed=seed, tol=0.01).fit(features).clusterCenters()
    ]


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of the nearest centroid as ``centre`` and the squared distance to it as ``gap``."""
    sq_dists = F.array(
        *[squared_distance(map(F.col, PROFILE), centroid) for centroid in centroids]
    )
    return (
        profiles.withColumn("gaps", sq_dists)
        .withColumns(
            {
                "gap": F.array_min("gaps"),
                "centre": F.array_position("gaps", F.array_min("gaps")) - 1,
            }
        )
        .drop("gaps")
    )


def _summarize_segments(assigned: DataFrame) -> DataFrame:
    means = [F.avg(name).alias(f"mean_{name}") for name in PROFILE]
    return (
        assigned.groupBy("centre")
        .agg(
            F.min("id_cliente").alias("first_client"),
            F.count("*").alias("n_clients"),
            *means,
        )
        .withColumn("segment", F.row_number().over(Window.orderBy("first_client")))
    )


def run_usage_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the clients into five segments of similar usage."""
    return usage_segments(
        Tables.in_folder(spark, data_dir).usage,
        output_folder(spark, output_dir, "segments"),
    )
