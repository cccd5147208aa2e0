import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from ledgerloom.definitions import read_sql_definition
from ledgerloom.llm import queries
from ledgerloom.llm.tables import SCHEMAS, read_corpus_table
from ledgerloom.sources.tables import table_path
from tests.building import make_arrow_table
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize(
    "name",
    [
        *[
            "near_duplicate_components",
            "repeated_passage_removal",
            "benchmark_contamination",
            "repeated_line_removal",
        ],
        *["embedding_clusters", "fill_in_middle_examples", "repeated_byte_removal"],
    ],
)
def test_query_matches_sql_definition(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    assert_same_table(
        getattr(queries, name)(spark, data_dir).toArrow(),
        run_sql(connection, read_sql_definition(name)),
    )


def test_near_duplicate_report_counts_all_links_in_component(spark, tmp_path):
    # These documents are synthetic test data.
    prefix = " ".join(f"word{i}" for i in range(40))
    texts = [*(f"{prefix} {suffix}" for suffix in "abcdd"), "something else", "", None]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    report = (
        queries.near_duplicate_components(spark, str(tmp_path)).sort("doc_id").collect()
    )
    assert [(row.component_id, row.n_links) for row in report] == [(0, 4)] * 5 + [
        (5, 0),
        (6, 0),
        (7, 0),
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 4, 2),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, data_root, query, label, folds, fold
):
    data_dir = f"{data_root}/sf0.1"
    rows = (
        query(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    for target_class in (0, 1):
        is_correct = [
            row.predicted == target_class
            for row in rows
            if row.held_out and row[label] == target_class
        ]
        assert sum(is_correct) / len(is_correct) > 0.93


def test_learned_rules_agree_with_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir).filter(
        "NOT base_failed"
    )
    rows = verdicts_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.kept == row.quality for row in rows) / len(rows) > 0.97
