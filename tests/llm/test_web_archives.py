"""Tests for ARC and WARC processing. All archives, addresses and corrupted records are synthetic."""

import gzip
import io
from hashlib import sha256

import pytest

from ledgerloom.llm import archive_formats as formats
from ledgerloom.llm.raw_files import list_files
from ledgerloom.llm.web_archives import convert_to_warc, read_warc, with_originals
from tests.building import make_df, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE = "<p>größer</p>\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.1\n".encode().ljust(
    100
)


def make_arc_record(
    version: int, url: str, date: str, content: bytes, length: int | None = None
) -> bytes:
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_file_header(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://some.arc",
        "19960923142103",
        f"{version} 0 Tests\nURL IP-address\n".encode(),
    )


def test_converts_both_arc_versions_and_deduplicates_payloads(spark, tmp_path):
    v1_captures = [
        ("late", "19990101000000", HTTP_HEADER + PAGE),
        ("small 1", "199701021530", HTTP_HEADER + PAGE[:99]),
    ]
    v1_captures += [("none", "19970230", HTTP_HEADER)]
    v2_captures = [
        ("early", "19980101000000", HTTP_HEADER + PAGE),
        ("tied", "19980101000000", HTTP_HEADER + PAGE),
    ]
    v2_captures += [
        ("small2", "20000101000000", HTTP_HEADER + PAGE[:99]),
        ("dns:x", "20000101000000", PAGE),
    ]
    v2_captures += [
        ("long", "20000101000000", HTTP_HEADER + bytes(range(256)) * 20_000)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.arc").write_bytes(
        make_arc_file_header(1)
        + b"".join(make_arc_record(1, *capture) for capture in v1_captures)
    )
    members = [
        make_arc_file_header(2),
        *(make_arc_record(2, *capture) for capture in v2_captures),
    ]
    (tmp_path / "in/b.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "in/c.arc").write_bytes(make_arc_file_header(1))

    files = list_files(spark, str(tmp_path / "in"))
    files = files.union(files).union(
        make_df(spark, "path string, length long", [(None, 0)])
    )
    converted = convert_to_warc(
        files.selectExpr("*", "1 AS revisits"), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(converted.select("n_records", "n_revisits")) == [
        (0, 0),
        (3, 1),
        (5, 1),
    ]
    rows = read_warc(list_files(spark, str(tmp_path / "out"))).collect()
    assert len({row.record_id for row in rows}) == len(rows) == 11
    by_url = {row.url: row for row in rows if row.record_type != "warcinfo"}
    for url, _, content in v1_captures + v2_captures:
        row, payload = by_url[url.replace(" ", "%20")], content.removeprefix(
            HTTP_HEADER
        )
        assert row.payload_digest == f"sha256:{sha256(payload).hexdigest()}"
        if url in ("late", "tied"):
            assert (row.record_type, row.payload, row.refers_to) == (
                "revisit",
                b"",
                by_url["early"].record_id,
            )
        else:
            assert (row.record_type, row.payload) == (
                "resource" if url == "dns:x" else "response",
                payload,
            )
    assert by_url["late"].http_headers == {"server": "test"}
    assert (by_url["small%201"].date, by_url["none"].date) == (
        "1997-01-02T15:30:00Z",
        formats.UNKNOWN_DATE,
    )


def test_gzip_truncated_at_any_offset_yields_complete_records_and_at_most_one_partial():
    contents = [HTTP_HEADER + PAGE, bytes(range(256)), HTTP_HEADER + b"x" * 3_000_000]
    captures = [
        make_arc_record(1, f"page{index}", "19990101", content)
        for index, content in enumerate(contents)
    ]
    members = list(map(gzip.compress, [make_arc_file_header(1), *captures]))
    compressed = b"".join(members)
    for offset in [
        *range(len(b"".join(members[:3])) + 200),
        *range(len(compressed) - 20, len(compressed) + 1),
    ]:
        records = list(
            formats.read_arc(
                formats.open_archive("a.arc.gz", compressed[:offset], may_be_cut=True)
            )
        )
        complete_blocks = [
            record.block for record in records if not record.is_truncated
        ]
        assert (
            complete_blocks == contents[: len(complete_blocks)]
            and len(records) - len(complete_blocks) <= 1
        )
        assert len(complete_blocks) >= sum(
            offset >= len(b"".join(members[:end])) for end in (2, 3, 4)
        )
        assert all(
            content.startswith(record.block)
            for record, content in zip(records, contents)
        )
    with pytest.raises(ValueError, match="cut off"):
        formats.open_archive("a.warc.gz", compressed[:-1]).read()


def test_converts_truncated_gzip_and_resolves_revisits_to_originals(spark, tmp_path):
    contents = {
        "first": HTTP_HEADER + PAGE,
        "again": HTTP_HEADER + PAGE,
        "cut": HTTP_HEADER + bytes(range(256)),
    }
    captures = [
        make_arc_record(2, url, "19990101", content)
        for url, content in contents.items()
    ]
    (tmp_path / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_arc_file_header(2), *captures]))[:-100]
    )
    converted = convert_to_warc(
        list_files(spark, f"{tmp_path}/*.gz"), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(
        converted.select("n_records", "n_revisits", "n_truncated")
    ) == [(3, 1, 1)]
    records = with_originals(
        read_warc(converted).filter("url IS NOT NULL"), "url", "stored_bytes"
    )
    actual = collect_sorted_tuples(
        records.select("url", "original_url", "original_stored_bytes")
    )
    assert actual == [
        ("again", "first", len(PAGE)),
        ("cut", None, None),
        ("first", None, None),
    ]
    (output_file,) = (tmp_path / "out").iterdir()
    assert gzip.decompress(output_file.read_bytes()).count(b"WARC-Truncated") == 1


def test_converts_and_reads_archives_on_spark_only_mount(spark, tmp_path, mount):
    (tmp_path / "a.arc.gz").write_bytes(
        gzip.compress(
            make_arc_file_header(1)
            + make_arc_record(1, "a", "19990101", HTTP_HEADER + PAGE)
        )
    )
    (tmp_path / "b.arc").write_bytes(
        make_arc_file_header(2)
        + make_arc_record(2, "b", "19990102", HTTP_HEADER + PAGE)
    )
    files = list_files(spark, f"{mount}/*.arc*")
    assert convert_to_warc(files.union(files), f"{mount}/out").count() == 2
    records = read_warc(list_files(spark, f"{mount}/out")).filter("url IS NOT NULL")
    assert collect_sorted_tuples(records.select("url", "record_type", "payload")) == [
        ("a", "response", PAGE),
        ("b", "revisit", b""),
    ]


def test_files_are_distributed_across_partitions(spark):
    files = make_df(
        spark, "path string", [(f"file:/{index}.warc.gz",) for index in range(50)]
    )
    assert (
        read_warc(files).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )


def test_empty_file_list_yields_no_records(spark, tmp_path):
    assert (
        read_warc(
            convert_to_warc(make_df(spark, "path string", []), str(tmp_path))
        ).collect()
        == []
    )


def test_read_arc_handles_version_changes_skips_malformed_lines_and_flags_truncation():
    v1_archive = (
        make_arc_file_header(1)
        + make_arc_record(1, "a", "19990101", b"x")
        + b"rubbish\n"
        + make_arc_record(1, "b", "19990101", b"")
    )
    v2_archive = make_arc_file_header(2) + make_arc_record(
        2, "c", "19990101000000", b"short", length=10**15
    )
    records = formats.read_arc(io.BytesIO(v1_archive + v2_archive))
    actual = [
        (record.fields["url"], record.version, record.skipped, record.is_truncated)
        for record in records
    ]
    assert actual == [("a", 1, 0, False), ("b", 1, 8, False), ("c", 2, 0, True)]


@pytest.mark.parametrize("content", [b"WARC/1.1\r\n", make_arc_file_header(3)])
def test_read_arc_rejects_unsupported_formats(content):
    with pytest.raises(ValueError, match="not an ARC file"):
        list(formats.read_arc(io.BytesIO(content)))


def test_warc_record_serialization_format():
    serialized = formats.serialize_warc_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "a\r\nb", "Unset": None}, b"body"
    )
    expected_lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        "WARC-Target-URI: a%0D%0Ab",
        "Content-Length: 4",
        "",
        "body",
        "",
        "",
    ]
    assert serialized.decode().split("\r\n") == expected_lines
    with pytest.raises(ValueError, match="cut off"):
        list(formats.read_warc(io.BytesIO(serialized[:-6])))
