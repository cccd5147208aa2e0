"""Prepare tokenised training data from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Null text passes every filter
and empty input produces empty output. Long texts are not split, so each must fit in a single task.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerloom.llm.bpe import BpeCodec, with_tokens
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.expressions import unique_column_name
from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.queries import TOXICITY_THRESHOLD, token_digests
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.llm.toxicity import fit_toxicity, with_toxicity
from ledgerloom.llm.training import in_fold
from ledgerloom.session import build_session
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity report would flag, using a model trained on the same source rows.

    Rows are scored on text only, so null or duplicate ids do not affect the result.
    """
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~in_fold(4, 2))
    model = fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), train_labels)
    toxicity_col = unique_column_name(docs, "toxicity")
    return (
        with_toxicity(spread(docs), model, toxicity_col)
        .filter(col(toxicity_col).score < TOXICITY_THRESHOLD)
        .drop(toxicity_col)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and update ``n_chars``. Drop documents this leaves blank.

    Null ids sort first. Rows with the same id and text are treated as one document and lose the same lines; rows
    with the same id but different text are treated as separate documents.
    """
    removed_col = unique_column_name(docs, "removed")
    has_removed_lines = size(removed_col) > 0
    deduped_df = remove_repeated_lines(docs, name=removed_col).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.drop(removed_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group.

    Rows with a null id are dropped, and duplicate ids are reduced to one row with the maximum text. Similarity is
    computed on this stage's input, so a near duplicate whose shared lines were already removed no longer matches
    and its remaining text is kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark passages.

    Rows are checked on text only, so null or duplicate ids do not affect the result.
    """
    return drop_contaminated(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Produces one output row per input row, regardless of id. Null text has no tokens.
    """
    tokens = col("tokens")
    encoded_df = with_tokens(
        spread(docs.select("doc_id", "text")), BpeCodec.load(spark)
    )
    return encoded_df.select(
        "doc_id", *token_digests(tokens), tokens.ids.alias("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materialising each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        scratch_path = new_scratch_path(spark, name)
        stage_df.write.parquet(scratch_path)
        docs = spark.read.schema(stage_df.schema).parquet(scratch_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn landed documents into tokenised training text."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the Parquet result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
