"""Partition a corpus into blocks of consecutive documents and index the first occurrence of each fingerprint.

A block is small enough for one task. Fingerprints are deduplicated within each block, so even one shared by all
documents reaches its index shard only once per block. Index entries are shuffled as packed arrays of eight bytes
per fingerprint: the high bits come from the hash and the low bits store an *owner*, a block-local location id.
A *source* packs a block number and an owner into one integer; sources sort in corpus order.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length

from ledgerloom.llm.tasks import prepare_session, make_arrow_udf
from ledgerloom.llm.words import first_positions, hash_integers, to_text_array
from ledgerloom.operators.ordered import RangePartitionedOrder
from ledgerloom.sources.workspace import checkpoint

BLOCK_BYTES = 6 * 2**20
MAX_BROADCAST_BLOCKS = 2**23
OWNER_BITS = 16
OWNER_MASK = 2**OWNER_BITS - 1
MAX_DOCUMENTS = 2 ** (OWNER_BITS - 1)


@dataclass(frozen=True)
class Block:
    """The documents of one block, loaded in a task and sorted by id."""

    number: int
    ids: np.ndarray
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        rows = rows.filter(~pd.Index(rows["doc_id"].to_numpy()).duplicated())
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].to_numpy(),
            to_text_array(rows["text"]),
        )


def flatten_values(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of integer arrays into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def _group_into_arrays(
    key: str, group_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect the 64-bit ``columns`` into arrays, grouped by the sorted ``group_ids`` (output as column ``key``)."""
    starts = np.flatnonzero(np.diff(group_ids.astype(np.int64), prepend=-1))
    offsets = pa.array(np.append(starts, len(group_ids)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, values.view(np.int64))
        for name, values in columns.items()
    }
    return pa.table({key: group_ids[starts].astype(np.int64), **lists})


def _find_earlier_occurrences(announcements: pa.Table) -> pa.Table:
    """Within one shard, find each block's fingerprints that also occur in an earlier block."""
    announcements = announcements.sort_by("block")
    entries = flatten_values(announcements["entries"]).view(np.uint64)
    blocks = np.repeat(
        announcements["block"].to_numpy(),
        pc.list_value_length(announcements["entries"]).to_numpy(),
    )
    first_idx = first_positions(entries >> OWNER_BITS)
    dup_idx = np.flatnonzero(blocks[first_idx] < blocks)
    sources = blocks[first_idx[dup_idx]] << OWNER_BITS | (
        entries[first_idx[dup_idx]] & OWNER_MASK
    ).astype(np.int64)
    return _group_into_arrays(
        "block", blocks[dup_idx], keys=entries[dup_idx] >> OWNER_BITS, sources=sources
    )


class BlockedCorpus:
    """The ``doc_id`` and ``text`` of ``docs``, partitioned into blocks of at most ``block_bytes`` plus one document.

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the text that sorts last.

    For up to ``MAX_BROADCAST_BLOCKS`` blocks, each block's first id is broadcast as a range partition boundary.
    A larger corpus gets its block numbers from a join, which costs an extra shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        prepare_session(spark)
        docs = docs.select(col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        size = greatest(
            F.max(octet_length("text")), lit(block_bytes // MAX_DOCUMENTS + 1)
        )
        sizes = RangePartitionedOrder(
            checkpoint(docs.groupBy("doc_id").agg(size.alias("size"))), [], ["doc_id"]
        )
        doc_blocks = sizes.running_totals("size").selectExpr(
            "doc_id", f"(size_so_far - size) DIV {block_bytes} AS block"
        )
        block_starts = (
            doc_blocks.groupBy("block")
            .agg(F.min("doc_id").alias("first"))
            .select("first")
        )
        first_ids = (
            block_starts.limit(MAX_BROADCAST_BLOCKS + 1).toArrow()["first"].to_numpy()
        )
        if len(first_ids) > MAX_BROADCAST_BLOCKS:
            self._n_shards = block_starts.count()
            self._rows = docs.join(checkpoint(doc_blocks), "doc_id")
            return
        bounds = spark.sparkContext.broadcast(np.sort(first_ids)[1:])

        def assign_blocks(ids: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(bounds.value, ids.to_numpy(), "right"))

        self._n_shards = max(len(first_ids), 1)
        self._rows = docs.withColumn(
            "block", make_arrow_udf(spark, assign_blocks, "long")("doc_id")
        )

    def seen_earlier(
        self, fingerprint_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Find each block's fingerprints that also occur in an earlier block.

        ``fingerprint_fn`` returns a block's 64-bit hashes, in order, and their owners. Each result row has a
        ``block`` and two arrays: ``keys``, the hashes shifted right by ``OWNER_BITS``, and ``sources``, their
        first occurrences.
        """
        n_shards = self._n_shards

        def build_index_entries(rows: pa.Table) -> pa.Table:
            block = Block.of(rows)
            hashes, owners = fingerprint_fn(block)
            is_first = ~pd.Index(hashes).duplicated()
            hashes = hashes[is_first]
            owners = owners[is_first].astype(np.uint64)
            shards = (hash_integers(hashes) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shards, kind="stable")
            packed = _group_into_arrays(
                "shard",
                shards[order],
                entries=(hashes >> OWNER_BITS << OWNER_BITS | owners)[order],
            )
            return packed.append_column(
                "block", pa.array(np.full(len(packed), block.number))
            )

        entries = self._rows.groupBy("block").applyInArrow(
            build_index_entries, "shard long, entries array<long>, block long"
        )
        return entries.groupBy("shard").applyInArrow(
            _find_earlier_occurrences,
            "block long, keys array<long>, sources array<long>",
        )

    def map(self, func: Callable[[Block], pa.Table], columns: str) -> DataFrame:
        """Apply ``func`` to each block."""

        def process_block(rows: pa.Table) -> pa.Table:
            return func(Block.of(rows))

        return self._rows.groupBy("block").applyInArrow(process_block, columns)

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        columns: str,
    ) -> DataFrame:
        """Cogroup with ``side_df`` on ``block`` and apply ``func`` to each block and its matching rows."""

        def process_block(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            return func(Block.of(rows), side_rows)

        # Re-alias the columns to avoid self-join ambiguity, since side_df usually derives from the same rows.
        rows = self._rows.toDF(*self._rows.columns)
        return (
            rows.groupBy("block")
            .cogroup(side_df.groupBy("block"))
            .applyInArrow(process_block, columns)
        )
