"""Run a job or a query from the command line. Options are generated from each job's function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from ledgerloom.catalog import QUERIES
from ledgerloom.functions.markup import Container
from ledgerloom.plans.credit import jobs as credit
from ledgerloom.plans.layoffs import jobs as layoffs
from ledgerloom.plans.market import jobs as market
from ledgerloom.plans.policy import jobs as policy
from ledgerloom.plans.results import JobResult, finish_job
from ledgerloom.plans.sales import jobs as sales
from ledgerloom.session import build_session
from ledgerloom.sources.store import StoredTable
from ledgerloom.streaming import jobs as streaming


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> JobResult:
    """Run a query by name (see ``list``) and write the result if ``output_dir`` is set."""
    if name not in QUERIES:
        raise SystemExit(f"there is no query {name!r}; 'list' names them all")
    result_df = QUERIES[name](spark, data_dir)
    if output_dir is None:
        return finish_job(name, result_df)
    table = StoredTable(spark, f"{output_dir}/queries/{name}")
    table.replace(result_df)
    return finish_job(name, table.read(), table=table.path)


JOBS = [
    *[layoffs.clean_layoffs, layoffs.report_layoffs, layoffs.merge_layoffs],
    *[sales.clean_sales, sales.audit_sales, sales.build_dashboard],
    *[
        market.ingest_bars,
        market.upsert_bars,
        market.study_phases,
        market.compare_markets,
        market.backtest_phases,
    ],
    *[
        credit.load_accounts,
        credit.scale_features,
        credit.train_model,
        credit.select_model,
        credit.score_accounts,
    ],
    *[
        credit.explain_model,
        credit.study_models,
        credit.evaluate_models,
        credit.diagnose_models,
    ],
    *[
        credit.compare_models,
        credit.calibrate_model,
        credit.forecast_losses,
        credit.give_reasons,
        credit.rank_features,
    ],
    *[
        credit.cross_validate,
        credit.trace_features,
        credit.monitor_model,
        credit.audit_flags,
    ],
    *[credit.train_points_card, credit.award_points, credit.boost_until_flat],
    *[
        policy.ingest_corpus,
        policy.study_statements,
        policy.train_tone_model,
        policy.score_tones,
    ],
    *[policy.build_scorecard, policy.screen_signals],
    *[
        streaming.follow_statements,
        streaming.follow_pages,
        streaming.follow_bars,
        streaming.follow_sales,
    ],
    query,
]

_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Container: lambda text: Container(*text.split(",", 3)),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    """Add a CLI option. Sequences accept multiple values, mappings accept JSON and unsupported types are skipped."""
    value_type = (get_args(annotation) or [annotation])[0]
    required = default is inspect.Parameter.empty
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif value_type in _OPTION_PARSERS:
        kwargs = {
            "type": _OPTION_PARSERS[value_type],
            "nargs": "*" if get_origin(annotation) is Sequence else None,
        }
    else:
        return
    help_text = None if required else f"default: {default}"
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=help_text, **kwargs
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per function parameter, expanding settings dataclasses into one option per field."""
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.default):
            for field in fields(parameter.default):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        else:
            _add_option(parser, name, parameter.annotation, parameter.default)


def _call_with_options(function: Callable, options: dict):
    """Call ``function``, passing matching options as arguments or as overrides to its settings dataclass defaults."""
    kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.default):
            overrides = {
                field.name: options[field.name]
                for field in fields(parameter.default)
                if field.name in options
            }
            kwargs[name] = replace(parameter.default, **overrides)
        elif name in options:
            kwargs[name] = options[name]
    return function(**kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the queries.").set_defaults(job=None)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print the first N rows"
        )
        subparser.add_argument(
            "--tail", type=int, default=0, metavar="N", help="print the last N rows"
        )
        subparser.add_argument(
            "--order-by",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="the order of those rows",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, function in QUERIES.items():
            print(f"{name:34}{_get_docstring_summary(function)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    result = _call_with_options(options.job, vars(options) | {"spark": build_session()})
    if options.show:
        result.head(options.show, options.order_by).show(options.show, truncate=40)
    if options.tail:
        result.tail(options.tail, options.order_by).show(options.tail, truncate=40)
    print(json.dumps(result.report))
