"""Run a corpus report or a single preprocessing step and write the result as Parquet."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.clustering import ClusterSettings, cluster_vectors
from ledgerloom.llm.fill_in_middle import FimSettings, to_documents, to_examples
from ledgerloom.llm.queries import REPORTS
from ledgerloom.llm.raw_files import list_files
from ledgerloom.llm.saved_clusters import assign_to_saved_clusters, save_clusters
from ledgerloom.llm.suffix_dedup import cut_repeated_bytes
from ledgerloom.llm.token_files import TokenFormat, count_tokens
from ledgerloom.llm.web_archives import convert_to_warc
from ledgerloom.session import build_session


def _add_settings_options(parser: argparse.ArgumentParser, settings: type) -> None:
    group = parser.add_argument_group("settings", settings.__doc__.replace("``", ""))
    for field in fields(settings):
        flag = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )


def _build_settings(settings: type, options: argparse.Namespace):
    return settings(
        **{field.name: getattr(options, field.name) for field in fields(settings)}
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return REPORTS[options.command](spark, options.source)


def _count_tokens(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return count_tokens(
        list_files(spark, options.source),
        TokenFormat(options.separator, options.id_bytes),
    )


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return convert_to_warc(list_files(spark, options.source), options.warc_dir)


def _cut(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return cut_repeated_bytes(spark.read.parquet(options.source), options.min_bytes)


def _apply_fim(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return to_examples(
        spark.read.parquet(options.source), _build_settings(FimSettings, options)
    )


def _invert_fim(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return to_documents(spark.read.parquet(options.source))


def _cluster(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _build_settings(ClusterSettings, options)
    clusters = cluster_vectors(spark.read.parquet(options.source), settings)
    save_clusters(clusters, settings, options.clusters_dir)
    return clusters.assignments


def _assign(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return assign_to_saved_clusters(
        spark.read.parquet(options.source), options.clusters_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, source_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(rows=handler)
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output_dir", help="a new folder for the resulting rows")
        return subparser

    for name, report in REPORTS.items():
        add_command(name, _run_report, report.__doc__, "the folder of landed tables")

    files_help = "a folder or pattern of files"
    count_parser = add_command(
        "count_tokens",
        _count_tokens,
        "Count each document's tokens in flat files.",
        files_help,
    )
    count_parser.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    count_parser.add_argument("--id-bytes", type=int, choices=(2, 4), default=2)
    convert_parser = add_command(
        "convert_to_warc", _convert, "Convert ARC files to WARC.", files_help
    )
    convert_parser.add_argument(
        "--warc-dir", required=True, help="the folder for the WARC files"
    )

    docs_help = "a Parquet table with doc_id and text"
    dedup_parser = add_command(
        "cut_repeated_bytes",
        _cut,
        "Write the documents without their long repeated strings.",
        docs_help,
    )
    dedup_parser.add_argument(
        "--min-bytes",
        type=int,
        default=200,
        help="the shortest repeat to cut; default: %(default)s",
    )
    _add_settings_options(
        add_command(
            "fill_in_middle",
            _apply_fim,
            "Write fill-in-the-middle training texts.",
            docs_help,
        ),
        FimSettings,
    )
    add_command(
        "restore_middle",
        _invert_fim,
        "Turn such training texts back into documents.",
        "the output of fill_in_middle",
    )

    vectors_help = "a Parquet table with vec_id and embedding"
    cluster_parser = add_command(
        "cluster_vectors",
        _cluster,
        "Cluster embeddings and keep the clusters.",
        vectors_help,
    )
    cluster_parser.add_argument(
        "--clusters-dir", required=True, help="a new folder for the clusters"
    )
    _add_settings_options(cluster_parser, ClusterSettings)
    assign_parser = add_command(
        "assign_vectors",
        _assign,
        "Sort later embeddings into the kept clusters.",
        vectors_help,
    )
    assign_parser.add_argument(
        "--clusters-dir", required=True, help="the clusters that cluster_vectors kept"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.rows(build_session(), options).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
