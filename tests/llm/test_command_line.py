import numpy as np
import pyarrow.parquet as pq

from ledgerloom.llm.__main__ import main
from tests.llm.test_web_archives import make_arc_file_header


def test_writes_report(spark, data_root, tmp_path):
    main(["bpe_round_trip", f"{data_root}/sf0.001", str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
    )


def test_counts_tokens_in_binary_files(spark, tmp_path):
    np.array([1, 70_000, 2, 3, 70_000], "<u4").tofile(tmp_path / "a.bin")
    main(
        [
            "count_tokens",
            f"{tmp_path}/*.bin",
            str(tmp_path / "out"),
            "--separator",
            "70000",
            "--id-bytes",
            "4",
        ]
    )
    assert pq.read_table(tmp_path / "out").sort_by("number")[
        "n_tokens"
    ].to_pylist() == [1, 2]


def test_converts_arc_to_warc(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(make_arc_file_header(1))
    main(
        [
            "convert_to_warc",
            f"{tmp_path}/*.arc",
            str(tmp_path / "out"),
            "--warc-dir",
            str(tmp_path / "warc"),
        ]
    )
    assert (
        len(pq.read_table(tmp_path / "out"))
        == len(list(tmp_path.glob("warc/*.warc.gz")))
        == 1
    )
