"""Reports on an ingested corpus, with one row per document. Texts and token ids are reported as SHA-256 digests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
)

from ledgerloom.llm.bpe import BpeCodec, with_tokens
from ledgerloom.llm.clustering import cluster_vectors
from ledgerloom.llm.decontamination import with_contamination, word_count
from ledgerloom.llm.expressions import total_span_length
from ledgerloom.llm.fill_in_middle import restore_text, with_fill_in_middle
from ledgerloom.llm.jaccard_join import count_links
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.quality_model import fit_quality_model, with_quality_score
from ledgerloom.llm.quality_rules import fit_quality_rules, with_quality_verdict
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.llm.toxicity import fit_toxicity, with_toxicity
from ledgerloom.llm.training import in_fold
from ledgerloom.sources.tables import spread

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
LENGTH_BUCKET_EXPR = "floor(log2(n_chars))"
# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D]\s*| \s+"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _select_predictions(
    scored: DataFrame, held_out: Column, score: Column, threshold: float, *cols: str
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted, *cols
    )


def token_digests(tokens: Column) -> list[Column]:
    """Derive ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from the struct added by ``with_tokens``."""
    return [
        size(tokens.ids).cast("long").alias("n_tokens"),
        sha2(array_join(tokens.ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(tokens.decoded, 256).alias("decoded_sha256"),
    ]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of 0.75 or more, and count their links."""
    link_counts = count_links(_read_documents(spark, data_dir))
    return link_counts.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and count words removed per document."""
    normalised_text = trim(regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " "))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 13-gram overlap with the benchmark items."""
    docs = spread(_read_documents(spark, data_dir)).withColumn(
        "n_words", word_count("text")
    )
    docs = with_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return docs.select("doc_id", "n_words", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report each document's counts, verdict and rejecting rule."""
    docs = _read_documents(spark, data_dir)
    rules = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
    return with_quality_verdict(spread(docs), rules).select(
        "doc_id", *(f"verdict.{name}" for name in fields)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default tokenizer and decode it again."""
    docs = with_tokens(spread(_read_documents(spark, data_dir)), BpeCodec.load(spark))
    return docs.select("doc_id", *token_digests(col("tokens")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate the toxic spans, with a quarter of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    offsets = transform(
        "toxicity.spans", lambda span: concat_ws("-", span.start, span.stop)
    )
    scored = with_toxicity(spread(docs), model).withColumn(
        "toxic_offsets", array_join(offsets, ",")
    )
    return _select_predictions(
        scored, held_out, col("toxicity.score"), TOXICITY_THRESHOLD, "toxic_offsets"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-blank lines, keeping the first occurrence, and count lines removed per document."""
    docs = _read_documents(spark, data_dir).fillna({"text": ""})
    return remove_repeated_lines(
        docs.select("doc_id", "text", size(split("text", "\n")).alias("n_lines"))
    ).select(
        "doc_id",
        col("n_lines").cast("long"),
        total_span_length(col("removed_lines")).alias("n_removed"),
        size("removed_lines").cast("long").alias("n_runs"),
        sha2("text", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a factorisation machine, with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = with_quality_score(
        spread(docs),
        fit_quality_model(docs, train_labels, metadata=[LENGTH_BUCKET_EXPR]),
    )
    return _select_predictions(
        scored, held_out, col("quality_score"), QUALITY_THRESHOLD
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters and report the per-cluster and total inertia."""
    result = cluster_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    clusters = result.clusters.select(
        "cluster",
        col("inertia").try_cast("long").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).try_cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched = result.assignments.join(broadcast(clusters), "cluster")
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to 90% of documents and restore each text from its training example."""
    examples = with_fill_in_middle(_read_documents(spark, data_dir)).select(
        "doc_id", "example.*"
    )
    return examples.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(spark, "text", "form"), 256).alias("restored_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every duplicated 200-byte substring and count bytes removed per document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPORTS = {
    report.__name__: report
    for report in (
        *(
            near_duplicate_components,
            repeated_passage_removal,
            repeated_line_removal,
            benchmark_contamination,
        ),
        *(toxicity_scores, quality_rule_verdicts, quality_scores, bpe_round_trip),
        *(embedding_clusters, fill_in_middle_examples, repeated_byte_removal),
    )
}
