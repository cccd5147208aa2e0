import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from ledgerloom.llm.raw_files import has_content, list_files
from ledgerloom.llm.token_files import (
    TokenFormat,
    count_tokens,
    count_written_documents,
    write_token_files,
)
from tests.building import make_df, collect_sorted_tuples

TOKENS_SCHEMA = "doc_id long, token_ids array<int>"


@pytest.mark.parametrize(
    ("id_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 10**6)]
)
def test_token_counts_are_independent_of_block_size(
    spark, tmp_path, id_bytes, block_tokens
):
    rng = random.Random(4)
    token_format = TokenFormat(separator=0x0101, id_bytes=id_bytes)
    lengths = [rng.choice((0, 0, 1, 6, 7, 13, 200)) for _ in range(40)]
    # When adjacent, these token IDs contain the separator's bytes at an unaligned offset.
    rows = [
        (doc_id, rng.choices((0x0100, 0x0001), k=length))
        for doc_id, length in enumerate(lengths)
    ]
    docs = make_df(spark, TOKENS_SCHEMA, [*rows, (40, None)]).repartition(3)
    files = write_token_files(docs, str(tmp_path / "a b"), token_format)
    doc_ids = {file.path: file.doc_ids for file in files.collect()}

    counts = count_tokens(files, token_format, block_tokens).collect()
    assert sorted(
        (doc_ids[row.path][row.number], row.n_tokens) for row in counts
    ) == list(enumerate([*lengths, 0]))
    assert all(row.terminated for row in counts)
    assert count_tokens(
        list_files(spark, str(tmp_path / "a b")), token_format
    ).count() == len(counts)


def test_writer_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    docs = spark.range(0, 45_000, 1, 1).selectExpr(
        "id AS doc_id", "array_repeat(5, int(id % 3)) AS token_ids"
    )
    files = write_token_files(docs, str(tmp_path), TokenFormat(0), file_bytes=60_000)
    assert [len(file.doc_ids) for file in sorted(files.collect())] == [
        20_000,
        20_000,
        5_000,
    ]
    counts = (
        count_tokens(files, TokenFormat(0), block_tokens=999)
        .sort("path", "number")
        .toArrow()
    )
    assert counts["n_tokens"].to_pylist() == [0, 1, 2] * 15_000


def test_count_tokens_handles_unterminated_empty_and_duplicate_files(spark, tmp_path):
    (tmp_path / "cut off.bin").write_bytes(
        np.array([5, 6, 9, 9, 7, 7, 7], "<u2").tobytes() + b"\x09"
    )
    (tmp_path / "empty.bin").touch()
    files = list_files(spark, str(tmp_path))
    files = files.union(files).union(
        make_df(spark, "path string, length long", [(None, 4), ("file:/none", 0)])
    )
    counts = count_tokens(
        files.selectExpr("*", "'x' AS block"), TokenFormat(separator=9), block_tokens=2
    )
    assert collect_sorted_tuples(counts.drop("path")) == [
        (0, 0, 2, True),
        (1, 3, 0, True),
        (2, 4, 3, False),
    ]


def test_reads_and_writes_token_files_on_spark_only_mount(spark, mount):
    rows = [(1, [5] * 10), (1, [5] * 10), (1, [6]), (None, [7, 7]), (2, None)]
    written_files = write_token_files(
        make_df(spark, TOKENS_SCHEMA, rows).coalesce(1),
        f"{mount}/tokens",
        TokenFormat(0),
    )
    counts = count_written_documents(written_files, TokenFormat(0))
    assert collect_sorted_tuples(counts) == [
        (1, 1, True),
        (1, 10, True),
        (1, 10, True),
        (2, 0, True),
        (None, 2, True),
    ]

    files = list_files(spark, f"{mount}/tokens")
    assert has_content(files)
    counts = count_tokens(files.union(files), TokenFormat(0), block_tokens=3).select(
        "number", "n_tokens"
    )
    assert collect_sorted_tuples(counts) == list(enumerate([10, 10, 1, 2, 0]))


def test_empty_input_writes_no_files(spark, tmp_path):
    files = write_token_files(
        make_df(spark, TOKENS_SCHEMA, []), str(tmp_path), TokenFormat(0)
    )
    assert count_tokens(files, TokenFormat(0)).collect() == []


@pytest.mark.parametrize("token", [9, 2**16, None])
def test_rejects_unencodable_token_ids(spark, tmp_path, token):
    with pytest.raises(PythonException, match="must fit"):
        write_token_files(
            make_df(spark, TOKENS_SCHEMA, [(1, [token])]), str(tmp_path), TokenFormat(9)
        )
