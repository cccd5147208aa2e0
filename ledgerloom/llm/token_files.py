"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of little-endian token ids, with a separator id terminating each document. Tasks scan blocks
of a file independently. Only the first document that ends in a block can have started outside it, possibly many
blocks earlier. A prefix scan over one summary row per block gives its start offset and the preceding document count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    substring,
    transform,
    when,
)

from ledgerloom.llm.expressions import index_range
from ledgerloom.llm.raw_files import (
    CONTENT_COLUMN,
    repartition_work,
    has_content,
    new_file,
    open_file,
)
from ledgerloom.llm.tasks import arrow_schema, prepare_session
from ledgerloom.llm.words import sizes_to_offsets
from ledgerloom.sources.files import HadoopFolder
from ledgerloom.sources.workspace import checkpoint

BLOCK_TOKENS = 2**21
FILE_BYTES = 2**28
FILES_SCHEMA = "path string, length long, doc_ids array<long>"
BLOCKS_SCHEMA = "path string, block long, ends array<long>, n_ids long"


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the document separator id and the number of bytes per id (2 or 4)."""

    separator: int
    id_bytes: int = 2

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


def _serialize_batch(
    batch: pa.RecordBatch, layout: TokenFormat
) -> tuple[list[int], bytes]:
    ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
    if (
        (ids < 0) | (ids > np.iinfo(layout.dtype).max) | (ids == layout.separator)
    ).any():
        raise ValueError(
            f"token ids must fit {layout.id_bytes} bytes and differ from the separator"
        )
    ends = sizes_to_offsets(batch["token_ids"].value_lengths().fill_null(0).to_numpy())[
        1:
    ]
    return (
        batch["doc_id"].to_pylist(),
        np.insert(ids.astype(layout.dtype), ends, layout.separator).tobytes(),
    )


def _write_files(
    prefix: str,
    layout: TokenFormat,
    file_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (_serialize_batch(batch, layout) for batch in batches if len(batch))
    for file_index, first_chunk in enumerate(chunks):
        path = f"{prefix}-{TaskContext.get().taskAttemptId():08}-{file_index:04}.bin"
        doc_ids = []
        length = 0
        with new_file(path) as stream:
            for chunk_doc_ids, content in chain([first_chunk], chunks):
                doc_ids += chunk_doc_ids
                length += stream.write(content)
                if length >= file_bytes:
                    break
        yield pa.record_batch([[path], [length], [doc_ids]], schema=schema)


def write_token_files(
    docs: DataFrame, folder: str, layout: TokenFormat, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``token_ids`` to flat files of about ``file_bytes`` each and return a manifest.

    Every row is written, with null arrays stored as empty documents. The manifest lists each file's ``path``,
    ``length`` and ``doc_ids``. Treat it as the source of truth, since task retries may leave orphan files in the folder.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    prefix = f"{HadoopFolder(spark, folder).create()}/{uuid4().hex}"
    write_partition = partial(
        _write_files, prefix, layout, file_bytes, arrow_schema(FILES_SCHEMA)
    )
    return checkpoint(
        docs.select("doc_id", "token_ids").mapInArrow(write_partition, FILES_SCHEMA)
    )


def _find_document_ends(
    layout: TokenFormat,
    block_tokens: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets: the separators, plus EOF if the file has no trailing separator."""
    for work_item in (row for batch in batches for row in batch.to_pylist()):
        start = work_item["block"] * block_tokens
        size = min(block_tokens, work_item["n_ids"] - start)
        if (content := work_item.get(CONTENT_COLUMN)) is None:
            with open_file(work_item["path"]) as stream:
                content = stream.read_at(
                    size * layout.id_bytes, start * layout.id_bytes
                )
        ids = np.frombuffer(content, layout.dtype, size)
        ends = start + np.flatnonzero(ids == layout.separator)
        if start + size == work_item["n_ids"] and ids[-1] != layout.separator:
            ends = np.append(ends, work_item["n_ids"])
        if len(ends):
            yield pa.RecordBatch.from_pylist([work_item | {"ends": ends}], schema)


def _scan_blocks(files: DataFrame, layout: TokenFormat, block_tokens: int) -> DataFrame:
    """Return the blocks that contain a document end. Content already loaded by Spark is scanned without shuffling it."""
    prepare_session(files.sparkSession)
    find_ends = partial(
        _find_document_ends, layout, block_tokens, arrow_schema(BLOCKS_SCHEMA)
    )
    files = files.withColumn("n_ids", expr(f"length DIV {layout.id_bytes}")).dropna(
        subset=["path", "n_ids"]
    )
    block = explode(
        index_range(expr(f"(n_ids + {block_tokens - 1}) DIV {block_tokens}"))
    ).alias("block")
    if not has_content(files):
        work_items = files.select("path", "n_ids").distinct().select("*", block)
        return repartition_work(work_items, "path", "block").mapInArrow(
            find_ends, BLOCKS_SCHEMA
        )
    block_bytes = block_tokens * layout.id_bytes
    block_content = substring(
        CONTENT_COLUMN, (col("block") * block_bytes + 1).cast("int"), block_bytes
    )
    work_items = files.select("path", "n_ids", CONTENT_COLUMN, block).withColumn(
        CONTENT_COLUMN, block_content
    )
    return work_items.mapInArrow(find_ends, BLOCKS_SCHEMA).dropDuplicates(
        ["path", "block"]
    )


def count_tokens(
    files: DataFrame, layout: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count tokens per document in ``files``, a listing with ``path`` and ``length`` as returned by ``list_files``.

    Returns one row per document with ``path``, its 0-based ``number`` within the file, its ``offset`` in ids,
    ``n_tokens`` excluding the separator, and ``terminated``. Consecutive separators delimit an empty document. Ids
    after a file's last separator form an unterminated document, and a trailing partial id is ignored.

    Duplicate files are counted once. Files that are empty or have a null path or length are skipped, other columns
    are ignored, and empty input returns no rows. Documents can be any length, since no task holds more than a block.
    """
    blocks = checkpoint(_scan_blocks(files, layout, block_tokens))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.select(
        "path", "block", F.size("ends").alias("n"), element_at("ends", -1).alias("last")
    )
    block_offsets = summaries.select(
        "path",
        "block",
        coalesce(F.sum("n").over(preceding_window), lit(0)).alias("n_before"),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias("end_before"),
    )

    def build_doc_struct(end: Column, index: Column) -> Column:
        offset = (
            when(index == 0, col("end_before")).otherwise(get("ends", index - 1)) + 1
        )
        return struct(
            (col("n_before") + index).alias("number"),
            offset.alias("offset"),
            (end - offset).alias("n_tokens"),
            (end < col("n_ids")).alias("terminated"),
        )

    return blocks.join(block_offsets, ["path", "block"]).select(
        "path", inline(transform("ends", build_doc_struct))
    )


def count_written_documents(files: DataFrame, layout: TokenFormat) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``terminated`` for each document in a ``write_token_files`` manifest.

    Counts are derived from the separators alone. Rows with null or duplicate ids are kept, each with its own count.
    """
    doc_ids = files.select("path", posexplode("doc_ids").alias("number", "doc_id"))
    counts = count_tokens(files.select("path", "length"), layout)
    return counts.join(doc_ids, ["path", "number"]).select(
        "doc_id", "n_tokens", "terminated"
    )
