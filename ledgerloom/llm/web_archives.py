"""Convert legacy ARC archives to WARC, deduplicating payloads.

The first pass streams each ARC file and emits one metadata row per capture. Spark uses those rows to select the
original capture of each payload, and the second pass streams each ARC file into its WARC file. Payloads are only
shuffled if they come from storage that tasks cannot read directly.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from itertools import islice
from posixpath import basename
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from ledgerloom.llm import archive_formats as formats
from ledgerloom.llm.raw_files import (
    CONTENT_COLUMN,
    repartition_work,
    has_content,
    new_file,
)
from ledgerloom.llm.tasks import arrow_schema, prepare_session
from ledgerloom.operators.joins import join_lookup, join_skewed, semi_join
from ledgerloom.sources.files import HadoopFolder
from ledgerloom.sources.workspace import checkpoint

ROWS_PER_BATCH = 256
COMPRESSION_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES_SCHEMA = """
    path string, offset long, url string, date string, is_http boolean, http_headers map<string, string>,
    payload_bytes long, payload_digest string, truncated boolean"""
CONVERSION_REPORT_SCHEMA = "source string, path string, n_records long, n_revisits long, n_truncated long, skipped_bytes long"
RECORDS_SCHEMA = """
    path string, record_id string, record_type string, url string, date string, refers_to string,
    http_headers map<string, string>, payload_digest string, stored_bytes long, payload binary"""


def _flat_map_files(
    files: DataFrame, process_file: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Distribute files across tasks and stream the rows from calling ``process_file`` with each file's columns."""
    prepare_session(files.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            rows = process_file(**file)
            try:
                while chunk := list(islice(rows, ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, schema)
            except (OSError, ValueError, zlib.error) as error:
                error.add_note(f"in {file['path']}")
                raise

    return repartition_work(files, "path").mapInArrow(process_partition, schema_ddl)


def _distinct_files(files: DataFrame) -> DataFrame:
    columns = ["path", CONTENT_COLUMN] if has_content(files) else ["path"]
    return files.select(columns).dropna(subset="path").dropDuplicates(["path"])


def _record_id(path: str, offset: int) -> str:
    """Return a deterministic record ID, so that a retried task writes an identical file."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{path}#{offset}')}>"


def _digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _read_captures(path: str, file_content: bytes | None = None) -> Iterator[dict]:
    with formats.open_archive(path, file_content, may_be_cut=True) as stream:
        for record in formats.read_arc(stream):
            header_bytes, payload = formats.split_http(record.block)
            yield {
                "path": path,
                "offset": record.offset,
                "url": record.fields["url"],
                "date": formats.to_warc_date(record.fields["date"]),
                "is_http": bool(header_bytes),
                "http_headers": formats.parse_headers(header_bytes),
                "payload_bytes": len(payload),
                "payload_digest": _digest(payload),
                "truncated": record.is_truncated,
            }


def scan_arc(files: DataFrame) -> DataFrame:
    """Return one ``CAPTURES_SCHEMA`` row, without the payload, per capture in the ARC files listed in ``path``."""
    return _flat_map_files(_distinct_files(files), _read_captures, CAPTURES_SCHEMA)


def _build_warc_record(
    path: str, record: formats.ArcRecord, original: dict | None
) -> bytes:
    header_bytes, payload = formats.split_http(record.block)
    block = header_bytes if original else record.block
    headers = {
        "WARC-Type": (
            "revisit" if original else "response" if header_bytes else "resource"
        ),
        "WARC-Record-ID": _record_id(path, record.offset),
        "WARC-Date": formats.to_warc_date(record.fields["date"]),
        "WARC-Target-URI": record.fields["url"].replace(" ", "%20"),
        "WARC-IP-Address": (
            None if record.fields["ip"] in ("-", "0.0.0.0") else record.fields["ip"]
        ),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            "application/http; msgtype=response"
            if header_bytes
            else record.fields["content_type"]
        ),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["path"], original["offset"]),
            "WARC-Refers-To-Target-URI": original["url"].replace(" ", "%20"),
            "WARC-Refers-To-Date": original["date"],
        }
    return formats.serialize_warc_record(headers, block)


def _build_warcinfo(
    path: str, filename: str, first_record: formats.ArcRecord | None
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path, 0),
        "WARC-Date": (
            formats.to_warc_date(first_record.fields["date"])
            if first_record
            else formats.UNKNOWN_DATE
        ),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fields = f"software: ledgerloom\r\nformat: WARC File Format 1.1\r\ndescription: from {basename(path)}\r\n"
    return formats.serialize_warc_record(headers, fields.encode())


def _convert_file(
    folder: str, path: str, revisits: list | None, file_content: bytes | None = None
) -> Iterator[dict]:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or ()
    }
    filename = f"{basename(path).partition('.arc')[0]}-{sha256(path.encode()).hexdigest()[:12]}.warc.gz"
    report = {
        "n_records": 0,
        "n_revisits": len(originals_by_offset),
        "n_truncated": 0,
        "skipped_bytes": 0,
    }
    compress = partial(
        zlib.compress, level=COMPRESSION_LEVEL, wbits=formats.GZIP_FORMAT
    )
    with formats.open_archive(path, file_content, may_be_cut=True) as source, new_file(
        f"{folder}/{filename}"
    ) as target:
        records = formats.read_arc(source)
        record = next(records, None)
        target.write(compress(_build_warcinfo(path, filename, record)))
        while record:
            target.write(
                compress(
                    _build_warc_record(
                        path, record, originals_by_offset.get(record.offset)
                    )
                )
            )
            report["n_records"] += 1
            report["n_truncated"] += record.is_truncated
            report["skipped_bytes"] += record.skipped
            record = next(records, None)
    yield {"source": path, "path": f"{folder}/{filename}", **report}


def convert_to_warc(
    files: DataFrame,
    folder: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Convert each ARC file listed in ``path`` to a WARC file and return ``CONVERSION_REPORT_SCHEMA`` rows.

    Each record is written as a separate gzip member. HTTP captures become ``response`` records and all others become
    ``resource`` records. Untruncated responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``precedence``, an expression over ``CAPTURES_SCHEMA``, keeps the payload and the rest
    become ``revisit`` records. Ties are broken by path, then offset.

    Duplicate paths are converted once, and null paths and extra columns are ignored. A file without captures produces
    only a ``warcinfo`` record. Incomplete captures are kept and marked as truncated, in both plain and gzip files.
    Empty input returns no rows. Captures are never split, so each must fit in a single task's memory.
    """
    captures = scan_arc(files).filter(
        f"is_http AND NOT truncated AND payload_bytes >= {min_revisit_bytes}"
    )
    precedence_col = expr(precedence) if isinstance(precedence, str) else precedence
    sort_key = struct(
        precedence_col.alias("precedence"), "path", "offset", "url", "date"
    )
    captures = checkpoint(captures.select("payload_digest", sort_key.alias("place")))
    originals = captures.groupBy("payload_digest").agg(
        F.min("place").alias("original"), count("*").alias("n")
    )
    revisits = join_skewed(
        captures, originals.filter("n > 1"), ["payload_digest"]
    ).filter("place != original")
    by_file = revisits.groupBy("place.path").agg(
        collect_list(struct("place.offset", "original")).alias("revisits")
    )
    convert = partial(_convert_file, HadoopFolder(files.sparkSession, folder).create())
    return checkpoint(
        _flat_map_files(
            _distinct_files(files).join(by_file, "path", "left"),
            convert,
            CONVERSION_REPORT_SCHEMA,
        )
    )


def _read_records(
    with_payload: bool, path: str, file_content: bytes | None = None
) -> Iterator[dict]:
    with formats.open_archive(path, file_content) as stream:
        for headers, block in formats.read_warc(stream):
            expected = headers.get("warc-block-digest", "")
            if len(expected) == len(actual := _digest(block)) and expected != actual:
                raise ValueError(
                    f"the WARC record {headers.get('warc-record-id')} does not match its digest"
                )
            is_http = headers.get("content-type", "").startswith("application/http")
            header_bytes, payload = (
                formats.split_http(block) if is_http else (b"", block)
            )
            yield {
                "path": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "http_headers": formats.parse_headers(header_bytes),
                "payload_digest": headers.get("warc-payload-digest"),
                "stored_bytes": len(payload),
                "payload": payload if with_payload else None,
            }


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one ``RECORDS_SCHEMA`` row per record in the WARC files listed in ``path``.

    Hex-encoded SHA-256 block digests are verified. A revisit record stores no payload; its ``refers_to`` is the
    ``record_id`` of the original response.
    """
    return _flat_map_files(
        _distinct_files(files), partial(_read_records, with_payload), RECORDS_SCHEMA
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original_<column>`` for each of the flat ``columns``, looked up from the record a revisit refers to.

    The value is null for non-revisit records and for revisits whose original is missing from ``records``. The input
    must have ``record_id`` and ``refers_to`` columns; originals are deduplicated by ID. The join handles skew, so a
    payload with many revisits cannot overload a single task.
    """
    records = checkpoint(records)
    originals = semi_join(
        records, records.selectExpr("refers_to AS record_id"), "record_id"
    )
    original_cols = [col(name).alias(f"original_{name}") for name in columns]
    originals = originals.dropDuplicates(["record_id"]).select(
        col("record_id").alias("refers_to"), *original_cols
    )
    return join_lookup(records.drop(*originals.columns[1:]), originals, ["refers_to"])
