"""Save the clusters from a run and assign new embeddings to them without updating the centroids."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, struct

from ledgerloom.llm.clustering import (
    ClusteringResult,
    ClusterSettings,
    assign_clusters,
    quantise_embeddings,
)


def save_clusters(
    result: ClusteringResult, settings: ClusterSettings, path: str
) -> None:
    """Write one row per cluster to a new Parquet directory, with the ``settings`` needed to interpret the centroids."""
    fields = (lit(value).alias(name) for name, value in asdict(settings).items())
    result.clusters.withColumn("settings", struct(*fields)).write.parquet(path)


def assign_to_saved_clusters(embeddings: DataFrame, path: str) -> DataFrame:
    """Assign each embedding to its nearest saved cluster, without a shuffle.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` and ``novelty``: the distance divided by the mean distance
    of the cluster's original vectors, or null if that mean is 0. Rows are scaled and filtered as in the original run.
    Duplicates are preserved, and empty input gives empty output. Only the clusters, whose count is bounded by their
    settings, are collected and broadcast. Raises an error if ``path`` contains no clusters.
    """
    clusters = embeddings.sparkSession.read.parquet(path)
    centroids = (
        clusters.select("cluster", "centroid", "settings").toArrow().sort_by("cluster")
    )
    if not len(centroids):
        raise ValueError(f"there are no clusters in {path}")
    settings = ClusterSettings(**centroids["settings"][0].as_py())
    assignments = assign_clusters(
        quantise_embeddings(embeddings, settings),
        np.stack(centroids["centroid"].to_numpy()),
    )
    mean_distances = clusters.selectExpr(
        "cluster", "try_divide(double(inertia), n_vectors) AS usual"
    )
    return assignments.join(broadcast(mean_distances), "cluster").selectExpr(
        "vec_id", "cluster", "distance", "try_divide(distance, usual) AS novelty"
    )
