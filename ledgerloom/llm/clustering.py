"""K-means clustering of embeddings (Lloyd's algorithm), using integer arithmetic to be deterministic on any cluster.

The nearest centroid is found by equal-average equal-variance search (Lee and Chen, 1994; Baek, Jeon and Sung, 1997).
A vector decomposes into a projection onto the diagonal, given by its mean, and an orthogonal residual, whose norm is
given by its standard deviation. These two values give a lower bound on the distance between two vectors. The search
moves outward from the vector's mean, stops in each direction once the means alone differ too much, and prunes any
centroid ruled out by mean and deviation together. Exact distances are computed only for the remaining centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.tasks import arrow_schema, prepare_session
from ledgerloom.sources.workspace import checkpoint

# The bounds are computed in floating point, so pruning allows this tolerance, relative to the largest vector norm.
ROUNDING_MARGIN = 1e-12

TOTALS_SCHEMA = "cluster int, n long, sums array<long>"
ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings.

    Each component ``x`` is quantised to ``floor(scale * x)``. The centroids (``n_clusters * dimensions`` values)
    are broadcast.
    """

    n_clusters: int = 16
    iterations: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self):
        if min(self.n_clusters, self.dimensions) < 1:
            raise ValueError("there must be at least one cluster and one dimension")

    @property
    def largest_component(self) -> int:
        """The maximum component magnitude for which every squared distance fits in 64 bits."""
        return isqrt((2**63 - 1) // self.dimensions) // 2


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance`` to that cluster's centroid.
    ``clusters`` has each ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia`` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def _diagonal_projections(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's mean and standard deviation, scaled to lengths along and orthogonal to the diagonal."""
    sqrt_dim = np.sqrt(vectors.shape[1])
    return vectors.mean(axis=1) * sqrt_dim, vectors.std(axis=1) * sqrt_dim


class Codebook:
    """Centroids sorted by mean for nearest-centroid search."""

    def __init__(self, centroids: np.ndarray):
        self._numbers = np.argsort(centroids.sum(axis=1), kind="stable")
        self._centroids = centroids[self._numbers]
        self._means, self._deviations = _diagonal_projections(self._centroids)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Find each vector's nearest centroid, breaking ties by lowest cluster id.

        Return the cluster ids, the squared distances and the total number of exact distance computations.
        """
        means, deviations = _diagonal_projections(vectors)
        margins = ROUNDING_MARGIN * (
            np.hypot(means, deviations) + np.hypot(self._means, self._deviations).max()
        )
        best_ids = np.full(len(vectors), len(self._numbers))
        min_dist = np.full(len(vectors), np.iinfo(np.int64).max)
        padded_means = np.concatenate((self._means, [np.inf, -np.inf]))
        above = self._means.searchsorted(means)
        below = above - 1
        active = np.arange(len(vectors))
        n_compared = 0
        while len(active):
            gap_above = padded_means[above[active]] - means[active]
            gap_below = means[active] - padded_means[below[active]]
            step_up = gap_above <= gap_below
            gap = np.minimum(gap_above, gap_below)
            candidates = np.where(step_up, above[active], below[active])
            above[active] += step_up
            below[active] -= ~step_up

            radius = np.sqrt(min_dist[active]) + margins[active]
            in_range = gap <= radius
            active = active[in_range]
            candidates = candidates[in_range]
            gap = gap[in_range]
            radius = radius[in_range]
            within_bound = (
                np.hypot(gap, deviations[active] - self._deviations[candidates])
                <= radius
            )
            rows = active[within_bound]
            candidates = candidates[within_bound]

            differences = vectors[rows] - self._centroids[candidates]
            distances = np.einsum("ij,ij->i", differences, differences)
            cluster_ids = self._numbers[candidates]
            is_better = (distances < min_dist[rows]) | (
                (distances == min_dist[rows]) & (cluster_ids < best_ids[rows])
            )
            best_ids[rows[is_better]], min_dist[rows[is_better]] = (
                cluster_ids[is_better],
                distances[is_better],
            )
            n_compared += len(rows)
        return best_ids, min_dist, n_compared


def quantise_embeddings(embeddings: DataFrame, settings: ClusterSettings) -> DataFrame:
    """Return the ``vec_id`` and quantised integer ``vector`` of each valid ``embedding``."""
    scaled = transform(
        col("embedding").cast("array<double>"),
        lambda component: component * settings.scale,
    )
    in_range = forall(
        "vector", lambda component: F.abs(component) <= settings.largest_component
    )
    scaled_df = embeddings.select(col("vec_id").cast("long"), scaled.alias("vector"))
    valid_df = scaled_df.filter((size("vector") == settings.dimensions) & in_range)
    return valid_df.withColumn(
        "vector", transform("vector", lambda component: floor(component).cast("int"))
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _init_centroids(vectors: DataFrame, settings: ClusterSettings) -> np.ndarray:
    sample_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    sampled_rows = (
        vectors.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(settings.n_clusters)
        .collect()
    )
    return np.array([row.vector for row in sampled_rows], np.int64).reshape(
        -1, settings.dimensions
    )


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Run one k-means iteration. Map-side aggregation avoids shuffling vectors, regardless of cluster size."""
    codebook = vectors.sparkSession.sparkContext.broadcast(Codebook(centroids))
    schema = arrow_schema(TOTALS_SCHEMA)
    dimensions = centroids.shape[1]

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in (_to_matrix(batch["vector"], dimensions) for batch in batches):
            labels = codebook.value.nearest(matrix)[0]
            order = np.argsort(labels)
            clusters, starts, sizes = np.unique(
                labels[order], return_index=True, return_counts=True
            )
            yield pa.record_batch(
                [clusters, sizes, list(np.add.reduceat(matrix[order], starts))],
                schema=schema,
            )

    partial_sums = (
        vectors.select("vector")
        .mapInArrow(sum_by_cluster, TOTALS_SCHEMA)
        .select("cluster", "n", posexplode("sums"))
    )
    totals = partial_sums.groupBy("cluster", "pos").agg(
        expr("sum(n) AS n"), expr("sum(col::decimal(38, 0)) AS total")
    )
    means = totals.selectExpr(
        "cluster", "pos", "(total - pmod(total, n)) DIV n AS mean"
    ).toArrow()
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["pos"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, nearest ``cluster`` and squared ``distance`` for each row from ``quantise_embeddings``."""
    prepare_session(vectors.sparkSession)
    codebook = vectors.sparkSession.sparkContext.broadcast(Codebook(centroids))
    schema = arrow_schema(ASSIGNMENTS_SCHEMA)
    dimensions = centroids.shape[1]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances, _ = codebook.value.nearest(
                _to_matrix(batch["vector"], dimensions)
            )
            yield pa.record_batch([batch["vec_id"], clusters, distances], schema=schema)

    return vectors.select("vec_id", "vector").mapInArrow(
        assign_batches, ASSIGNMENTS_SCHEMA
    )


def cluster_vectors(
    embeddings: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> ClusteringResult:
    """Run k-means on ``embedding``, initialising the centroids from the vectors with the lowest ``vec_id`` hashes.

    Each iteration updates a centroid to the mean of its vectors, rounded down; an empty cluster keeps its centroid.
    Distance ties go to the lowest cluster id.

    An embedding is dropped if it is null or has the wrong length, or if a component is null, non-finite or exceeds
    ``largest_component`` after scaling. All other rows are used, including duplicates; rows with a null id are picked
    last as initial centroids. With fewer vectors than clusters there is one cluster per vector, and empty input gives
    no clusters. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    prepare_session(spark)
    vectors = checkpoint(quantise_embeddings(embeddings, settings))
    centroids = _init_centroids(vectors, settings)
    for _ in range(settings.iterations):
        prev_centroids = centroids
        centroids = _update_centroids(centroids, vectors)
        if np.array_equal(prev_centroids, centroids):
            break

    assignments = checkpoint(assign_clusters(vectors, centroids))
    totals = assignments.groupBy("cluster").agg(
        count("*").alias("n_vectors"), expr("sum(distance::decimal(38, 0)) AS inertia")
    )
    schema = "cluster int, centroid array<long>"
    centroid_table = pa.table(
        [np.arange(len(centroids)), list(centroids)], schema=arrow_schema(schema)
    )
    return ClusteringResult(
        assignments,
        spark.createDataFrame(centroid_table, schema)
        .join(totals, "cluster", "left")
        .fillna(0),
    )
