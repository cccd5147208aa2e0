from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ledgerloom.sources.batches import split_by_arrival
from ledgerloom.sources.csv_files import read_csv, write_csv
from ledgerloom.sources.store import CsvExport, StoredTable
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workspace import get_shared_dir
from tests.building import column, day, make_df, collect_sorted_tuples


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        "a,b",
        '"',
        '""',
        'say "hi"',
        " x ",
        "\t",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "\\",
        '\\"',
        "#c",
        "null",
    ]
    texts += ["\ufeffmark", "nul\x00", "\x00", "茶\U0001f4c8", "long " * 20_000]
    df = make_df(spark, "a string, b string", [(text, text) for text in texts])
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_tuples(df)


def test_external_csv_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "till.csv").write_bytes(b"Item Name,Total Spent\r\nTea,1.5\r\nPie,\r\n")
    df = read_csv(spark, str(tmp_path), "item string, total string, card string")
    assert collect_sorted_tuples(df) == [("Pie", None, None), ("Tea", "1.5", None)]


@pytest.mark.parametrize("kind", [StoredTable, CsvExport])
def test_failed_write_preserves_last_committed_data(spark, tmp_path, kind):
    output = kind(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(spark.range(2))
    with pytest.raises(PySparkException):
        output.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert collect_sorted_tuples(output.read()) == [(0,), (1,)]
    output.replace(spark.range(5, 6))
    assert collect_sorted_tuples(output.read()) == [(5,)]
    (active_dir,) = {str(path) for path in tmp_path.glob("data-*")} - set(
        output.superseded()
    )
    assert all(active_dir in file for file in output.read().inputFiles())


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), part="id div 10").replace(
        make_df(spark, "id int", [(1,), (11,), (12,)])
    )
    table = StoredTable(spark, str(tmp_path))
    original_files = table.read([0]).inputFiles()
    table.replace_parts(make_df(spark, "id int", [(13,), (25,)]))
    table.append(make_df(spark, "id int", [(14,)]))
    assert column(table.read(), "id", "id") == [1, 13, 14, 25]
    assert table.read([0]).inputFiles() == original_files and not table.superseded()
    assert column(
        table.read_parts_of(make_df(spark, "id int", [(19,), (99,)])), "id", "id"
    ) == [13, 14]
    assert table.read_parts_of(make_df(spark, "id int", [])).count() == 0


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.sources.store.MAX_FOLDERS_PER_PART", 2)
    table = StoredTable(spark, str(tmp_path), part="id div 10")
    for row_id in range(5):
        table.append(spark.range(row_id, row_id + 1))
    assert column(table.read(), "id", "id") == [0, 1, 2, 3, 4]
    assert (len(table.read().inputFiles()), table.current()["version"]) == (1, 7)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.commit(None, parts={})


@pytest.mark.parametrize(
    "arrivals", [[None, *map(day, range(20))], [day(1)] * 5, [None], []]
)
def test_batches_contain_each_row_exactly_once(spark, arrivals):
    df = make_df(spark, "id int, arrived date", enumerate(arrivals))
    assert sorted(
        row.id
        for batch_df in split_by_arrival(df, "arrived", 3)
        for row in batch_df.collect()
    ) == [*range(len(arrivals))]


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=2 * parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(100, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


def mock_cluster_session(spark, settings):
    """Return a mock cluster session that records the checkpoint directory set on it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_shared_dir_requires_checkpoint_config_on_cluster(spark):
    assert (
        get_shared_dir(
            mock_cluster_session(spark, {"spark.checkpoint.dir": "/shared/jobs"})
        )
        == "/shared/jobs"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(spark, {}))


def test_shared_dir_requires_no_config_in_local_mode(spark):
    assert Path(get_shared_dir(spark).removeprefix("file:")).is_dir()
