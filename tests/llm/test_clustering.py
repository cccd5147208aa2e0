import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from ledgerloom.llm import queries
from ledgerloom.llm.clustering import ClusterSettings, Codebook, cluster_vectors
from tests.building import make_df, collect_sorted_tuples

SMALL_SETTINGS = ClusterSettings(n_clusters=5, dimensions=3, scale=4)


def nearest(vector, centroids):
    """Return (squared distance, index) of the nearest centroid using exact Python ints. Ties use the lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def brute_force_clusters(rows, settings):
    vectors = [
        (vec_id, [math.floor(settings.scale * x) for x in embedding])
        for vec_id, embedding in rows
        if len(embedding or ()) == settings.dimensions
        and all(x is not None and abs(x) < 1e20 for x in embedding)
    ]
    candidates = sorted(
        (
            vec_id is None,
            sha256(f"{settings.seed}:{vec_id}".encode()).hexdigest(),
            vector,
        )
        for vec_id, vector in vectors
    )
    centroids = [vector for *_, vector in candidates[: settings.n_clusters]]
    for _ in range(settings.iterations):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[nearest(vector, centroids)[1]].append(vector)
        centroids = [
            [sum(xs) // len(points) for xs in zip(*points)] or previous
            for points, previous in zip(members, centroids)
        ]
    return [
        (vec_id, *reversed(nearest(vector, centroids))) for vec_id, vector in vectors
    ], centroids


def run_clustering(spark, rows, settings):
    embeddings = make_df(
        spark, "vec_id long, embedding array<double>", rows
    ).repartition(3)
    return cluster_vectors(
        embeddings.withColumns(
            {name: lit(name) for name in ("vector", "cluster", "n")}
        ),
        settings,
    )


@given(st.data(), st.integers(1, 6), st.sampled_from([0, 2**28]))
def test_nearest_centroid_matches_brute_force_including_ties(data, dimensions, shift):
    matrices = arrays(
        np.int64,
        st.tuples(st.integers(1, 12), st.just(dimensions)),
        elements=st.integers(-3, 3),
    )
    vectors = data.draw(matrices)
    centroids = data.draw(matrices)
    vectors[:, 0] += shift
    centroids[1:, 0] += shift
    clusters, distances, _ = Codebook(centroids).nearest(vectors)
    assert list(zip(distances, clusters)) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


@pytest.mark.parametrize("differ_in", ["mean", "deviation"])
def test_mean_and_deviation_bounds_each_prune_most_comparisons(differ_in):
    rng = np.random.default_rng(1)
    pattern = np.ones(16, int) if differ_in == "mean" else np.resize([1, -1], 16)
    centroids = np.outer(rng.permutation(64) * 20, pattern)
    true_labels = rng.integers(0, 64, 1000)
    clusters, _, n_compared = Codebook(centroids).nearest(
        centroids[true_labels] + rng.integers(-3, 4, (1000, 16))
    )
    assert clusters.tolist() == true_labels.tolist() and n_compared < 8 * 1000


def test_clusters_match_brute_force_with_edge_case_rows(spark, huge):
    rng = np.random.default_rng(4)
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [None, 0.0, 0.0],
        [math.nan, 0, 0],
        [0, -math.inf, 0],
        [0, 0, 1e30],
    ]
    embeddings = [
        *rng.normal(size=(200, 3)).tolist(),
        *[[-0.25, 0.0, 0.25]] * 100,
        [1e8, -1e8, 0],
        *invalid_vectors,
    ]
    rows = [
        *enumerate(embeddings, start=-3),
        (None, [1.0, 2.0, 3.0]),
        (0, embeddings[3]),
    ]
    assignments, centroids = brute_force_clusters(rows, SMALL_SETTINGS)
    result = run_clustering(spark, rows, SMALL_SETTINGS)
    assert collect_sorted_tuples(result.assignments) == sorted(assignments, key=repr)
    distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(5)
    ]
    assert collect_sorted_tuples(result.clusters) == [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]


def test_identical_vectors_use_first_cluster_and_empty_clusters_keep_centroids(spark):
    result = run_clustering(
        spark, [(vec_id, [0.5, -0.1, 1.0]) for vec_id in range(3)], SMALL_SETTINGS
    )
    assert collect_sorted_tuples(result.clusters) == [
        (0, [2, -1, 4], 3, 0),
        (1, [2, -1, 4], 0, 0),
        (2, [2, -1, 4], 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = run_clustering(spark, rows, SMALL_SETTINGS)
    assert result.assignments.collect() == result.clusters.collect() == []


def test_report_includes_inertias_and_centroid_digests(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = zip(
        *pq.read_table(
            f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
        .to_pydict()
        .values()
    )
    assignments, centroids = brute_force_clusters(rows, ClusterSettings())
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert sorted(queries.embedding_clusters(spark, data_dir).collect()) == sorted(
        expected
    )
