import json
import re
from pathlib import Path

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.cli import main
from ledgerloom.plans.credit.jobs import get_model_output
from ledgerloom.plans.credit.models import DefaultModel
from ledgerloom.sources.store import StoredTable
from tests.building import column, make_bar_delivery, write_source_table


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_docs_list_all_queries():
    docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert re.findall(r"^\| \[?`(\w+)`", docs, re.MULTILINE) == list(QUERIES)


def test_job_parses_typed_options_and_prints_report(spark, tmp_path, capsys):
    write_source_table(tmp_path, "assets", [("A", "Alpha", "m")])
    data_dir = write_source_table(
        tmp_path,
        "price_bars",
        [make_bar_delivery("A", 1, 1.25), make_bar_delivery("A", 2, 7.75)],
    )
    dir_args = ["--data-dir", data_dir, "--output-dir", f"{tmp_path}/out"]
    main(["ingest-bars", *dir_args, "--start", "2024-01-02", "--show", "5"])
    stdout = capsys.readouterr().out
    assert "7.75" in stdout and "1.25" not in stdout
    assert json.loads(stdout.splitlines()[-1]) == {"reused": False, "extended": True}


def test_train_model_applies_options_and_saves_model_for_scoring(
    spark, data_root, tmp_path, capsys
):
    common_args = [
        "--data-dir",
        f"{data_root}/sf0.001",
        "--output-dir",
        str(tmp_path),
        "--kind",
        "forest",
    ]
    main(["train-model", *common_args, "--forest-trees", "3"])
    assert (
        DefaultModel.load(
            get_model_output(spark, str(tmp_path), "forest")
        ).classifier.getNumTrees
        == 3
    )
    main(["score-accounts", *common_args, "--threshold", "0"])
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert report["n_flagged"] == report["n_accounts"] > 0


def test_show_and_tail_respect_order_by(spark, tmp_path, capsys):
    data_dir = write_source_table(
        tmp_path,
        "price_bars",
        [make_bar_delivery("A", *bar) for bar in enumerate([3.25, 1.25, 4.25, 2.25])],
    )
    display_args = ["--show", "1", "--tail", "2", "--order-by", "close"]
    main(
        [
            "query",
            "--name",
            "moving_averages_and_bands",
            "--data-dir",
            data_dir,
            *display_args,
        ]
    )
    assert re.findall(r"\d\.25", capsys.readouterr().out) == ["1.25", "3.25", "4.25"]


def test_build_scorecard_applies_text_rule_options(spark, tmp_path, capsys):
    write_source_table(tmp_path, "policy_terms", [])
    write_source_table(tmp_path, "word_valence", [])
    dir_args = [
        "--data-dir",
        write_source_table(
            tmp_path, "statements", [{"doc_id": 1, "text": "Draft: we pause"}]
        ),
    ]
    rule_args = [
        "--no-tone",
        "--boilerplate",
        "draft:",
        "--mentions",
        '{"pauses": ["paus"]}',
    ]
    main(["build-scorecard", *dir_args, "--output-dir", f"{tmp_path}/out", *rule_args])
    row = (
        StoredTable(spark, json.loads(capsys.readouterr().out)["table"]).read().first()
    )
    assert (row.cleaned_text, row.pauses) == ("we pause", 1)


def test_query_writes_result_to_output_dir(spark, tmp_path, capsys):
    data_dir = write_source_table(tmp_path, "layoff_reports", [{"total_laid_off": 12}])
    main(
        [
            "query",
            "--name",
            "layoffs_extremes",
            "--data-dir",
            data_dir,
            "--output-dir",
            f"{tmp_path}/out",
        ]
    )
    assert column(
        StoredTable(spark, json.loads(capsys.readouterr().out)["table"]).read(),
        "max_laid_off",
    ) == [12]


@pytest.mark.parametrize(
    "arguments", [["ingest-bars"], ["query", "--name", "nothing", "--data-dir", "x"]]
)
def test_exits_on_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
