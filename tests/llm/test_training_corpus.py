"""Tests for the steps that write texts and clusters for downstream use. All texts and vectors are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.__main__ import main
from ledgerloom.llm.clustering import ClusterSettings, cluster_vectors
from ledgerloom.llm.fill_in_middle import to_documents, to_examples
from ledgerloom.llm.saved_clusters import assign_to_saved_clusters, save_clusters
from ledgerloom.llm.suffix_dedup import cut_repeated_bytes
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents
from tests.llm.test_suffix_dedup import brute_force_suffix_dedup

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def text_outside_spans(text, spans):
    end_offsets = np.cumsum([len(character.encode()) for character in text], dtype=int)
    removed_indices = {
        int(end_offsets.searchsorted(offset, "right"))
        for span in spans
        for offset in range(*span)
    }
    return "".join(
        character
        for index, character in enumerate(text)
        if index not in removed_indices
    )


def test_removes_exactly_the_characters_overlapping_duplicate_spans(spark):
    rng = random.Random(4)
    shared = "".join(rng.choices("abcdéè©😀 ", k=50))
    padded_texts = [
        "".join([*rng.choices("xé©ĩè😀🐀", k=5), shared, *rng.choices("yéè😀😁", k=5)])
        for _ in range(6)
    ]
    rows = list(enumerate([*padded_texts, shared, "z" * 100_000, *EDGE_CASE_TEXTS]))
    removed = brute_force_suffix_dedup(rows, 40)
    deduplicated = [
        (doc_id, text_outside_spans(text or "", removed[doc_id][1]))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in deduplicated
        if text.strip() or not removed[doc_id][1]
    ]
    assert collect_sorted_tuples(
        cut_repeated_bytes(documents(spark, rows), 40)
    ) == sorted(expected, key=repr)


def test_dedup_drops_partial_utf8_characters_and_handles_duplicate_and_null_ids(
    spark, tmp_path
):
    shared = "a passage that is long enough to count as a repeat"
    rows = {
        "doc_id": [1, 2, 2, None],
        "text": [f"1é{shared}è!", f"2©{shared}à?", "0", "x"],
        "n_chars": [0] * 4,
    }
    pq.write_table(pa.table(rows), tmp_path / "docs.parquet")
    main(
        [
            "cut_repeated_bytes",
            f"{tmp_path}/docs.parquet",
            f"{tmp_path}/out",
            "--min-bytes",
            "40",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "1!", 2),
        (2, "2?", 2),
        (2, "2?", 2),
    ]


def test_empty_corpus_returns_empty_result_with_same_columns(spark):
    docs = documents(spark, [])
    for result in (cut_repeated_bytes(docs), to_documents(to_examples(docs))):
        assert result.columns == docs.columns and result.isEmpty()


def test_saved_fim_examples_round_trip_to_documents(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "holds <M> already", "long " * 50_000]),
        (None, "no id"),
        (3, "one"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    fim_args = ["--percent", "100", "--suffix-first-percent", "100"]
    main(["fill_in_middle", f"{tmp_path}/docs", f"{tmp_path}/examples", *fim_args])
    examples = spark.read.parquet(f"{tmp_path}/examples").collect()
    assert {row.doc_id for row in examples if row.fim_form == "plain"} == {
        0,
        1,
        len(EDGE_CASE_TEXTS),
        None,
    }
    assert all(
        row.text.startswith("<S>") for row in examples if row.fim_form != "plain"
    )

    main(["restore_middle", f"{tmp_path}/examples", f"{tmp_path}/back"])
    expected = [(doc_id, text or "", *CONFLICTING_COLUMNS) for doc_id, text in rows]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/back")) == sorted(
        expected, key=repr
    )


def test_assigns_new_vectors_to_nearest_saved_centroid(spark, tmp_path):
    batches = dict(
        zip(("first", "later"), np.random.default_rng(2).normal(size=(2, 200, 6)))
    )
    for name, vectors in batches.items():
        rows = [*enumerate(vectors.tolist()), (900, None), (901, [1.0])]
        make_df(spark, VECTORS_SCHEMA, rows).write.parquet(f"{tmp_path}/{name}")
    dir_args = ["--clusters-dir", f"{tmp_path}/clusters"]
    settings_args = ["--n-clusters=5", "--dimensions=6", "--scale=10"]
    main(
        [
            "cluster_vectors",
            f"{tmp_path}/first",
            f"{tmp_path}/members",
            *dir_args,
            *settings_args,
        ]
    )
    main(["assign_vectors", f"{tmp_path}/later", f"{tmp_path}/assigned", *dir_args])

    centroids = np.stack(
        pq.read_table(tmp_path / "clusters").sort_by("cluster")["centroid"].to_numpy()
    )
    distances = ((np.floor(batches["later"] * 10)[:, None] - centroids) ** 2).sum(
        axis=2
    )
    mean_distances = (
        pq.read_table(tmp_path / "members")
        .to_pandas()
        .groupby("cluster")
        .distance.mean()
        .to_numpy()
    )
    assigned = pq.read_table(tmp_path / "assigned").sort_by("vec_id").to_pydict()
    assert assigned["cluster"] == distances.argmin(axis=1).tolist()
    assert assigned["distance"] == distances.min(axis=1).tolist()
    assert assigned["novelty"] == pytest.approx(
        distances.min(axis=1) / mean_distances[distances.argmin(axis=1)]
    )


def test_zero_variance_cluster_has_null_novelty_and_empty_cluster_set_raises(
    spark, tmp_path
):
    settings = ClusterSettings(dimensions=1, scale=1)
    single_vector_df = make_df(spark, VECTORS_SCHEMA, [(1, [2.0])])
    for name, vectors in {
        "one": single_vector_df,
        "none": single_vector_df.limit(0),
    }.items():
        save_clusters(
            cluster_vectors(vectors, settings), settings, f"{tmp_path}/{name}"
        )
    assert (
        collect_sorted_tuples(
            assign_to_saved_clusters(
                make_df(spark, VECTORS_SCHEMA, [(7, [5.0])] * 2), f"{tmp_path}/one"
            )
        )
        == [(7, 0, 9, None)] * 2
    )
    assert assign_to_saved_clusters(
        single_vector_df.limit(0), f"{tmp_path}/one"
    ).isEmpty()
    with pytest.raises(ValueError, match="no clusters"):
        assign_to_saved_clusters(single_vector_df, f"{tmp_path}/none")
