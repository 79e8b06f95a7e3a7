"""Cluster authors by emotion profile using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.emotions import BASIC_EMOTIONS, score_sums
from moodmill.models.features import SEED, checkpoint_deterministically
from moodmill.operators.scoring import Scorer
from moodmill.reports.authors import score_authored_posts
from moodmill.stores.workspace import Workspace

NUM_CLUSTERS = 8
MIN_TOTAL_SCORE = 5
CLUSTER_PROFILES = "mood_cluster_profiles"


def build_mood_profiles(
    posts: DataFrame, scorer: Scorer, min_total: int = MIN_TOTAL_SCORE
) -> DataFrame:
    """Return each basic emotion's share of ``total``, for authors scoring at least ``min_total``."""
    return (
        score_authored_posts(posts, scorer)
        .groupBy("author_id")
        .agg(*score_sums())
        .withColumn("total", sum(map(F.col, BASIC_EMOTIONS)))
        .where(F.col("total") >= min_total)
        .select(
            "author_id",
            "total",
            *((F.col(name) / F.col("total")).alias(name) for name in BASIC_EMOTIONS),
        )
    )


def cluster_authors(
    profiles: DataFrame, workspace: Workspace, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster authors, save centroids and return (author_id, total, cluster, distance to centroid)."""
    features = array_to_vector(F.array(*BASIC_EMOTIONS))
    authors = checkpoint_deterministically(
        profiles.withColumn("features", features), "author_id"
    )
    if len(authors.select(*BASIC_EMOTIONS).distinct().take(2)) < 2:
        assignments = authors.withColumn("cluster", F.lit(0))
    else:
        model = KMeans(k=num_clusters, seed=SEED, predictionCol="cluster").fit(authors)
        assignments = model.transform(authors)

    # Training may stop before convergence, so recompute the centroids from the final assignments.
    centroids = workspace.save_output(
        CLUSTER_PROFILES,
        assignments.groupBy("cluster").agg(
            F.count("*").alias("authors"),
            *(F.avg(name).alias(f"mean_{name}") for name in BASIC_EMOTIONS),
        ),
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in BASIC_EMOTIONS)
    )
    # Safe to broadcast: there is only one row per cluster.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "author_id", "total", "cluster", distance.alias("distance")
    )
