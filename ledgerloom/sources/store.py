"""Versioned job outputs with atomic commits.

Each write goes to a new directory, and a numbered commit file then lists the directories in the current
snapshot. If a job fails partway, the previous snapshot stays readable. Jobs never delete data: ``superseded``
lists the directories that can be cleaned up. Each output supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from ledgerloom.sources.csv_files import read_csv, write_csv
from ledgerloom.sources.files import HadoopFolder

PARTITION_COLUMN = "part"
UNPARTITIONED = "all"
MAX_FOLDERS_PER_PART = 32


def month_partition_expr(date_col: str, months_per_partition: int = 1) -> str:
    """Return a month-based partition expression, suited to tables whose batches mostly contain recent dates."""
    return f"(year(`{date_col}`) * 12 + month(`{date_col}`) - 1) div {months_per_partition}"


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


class VersionedOutput:
    """A set of data directories with a commit log that tracks which ones are current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _commits(self) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/_commits")

    def last_commit(self) -> dict | None:
        """Return the latest commit, or ``None`` if there is none.

        Uses exponential search because a long-running stream creates too many commits to list.
        """
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            json.loads(self._commits.read(_commit_file_name(version)))
            if version
            else None
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commits.has(_commit_file_name(1))

    def current(self) -> dict:
        """Return the latest commit, or raise ``FileNotFoundError`` if there is none."""
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing has been completed in {self.path}")
        return commit

    def commit(self, after: dict | None, **content) -> None:
        """Commit ``content`` as the version following ``after``. Fails if another job already committed that version."""
        version = after["version"] + 1 if after else 1
        self._commits.add(
            _commit_file_name(version),
            json.dumps({"version": version, **content}).encode(),
        )

    def superseded(self) -> list[str]:
        """List data directories not referenced by the latest commit. They are safe to delete while no job is running."""
        commit = self.current()
        referenced = [
            commit.get("folder", ""),
            *(name for names in commit.get("parts", {}).values() for name in names),
        ]
        in_use = {name.split("/")[0] for name in referenced}
        unused = set(HadoopFolder(self.spark, self.path).names()) - in_use
        return sorted(
            f"{self.path}/{name}" for name in unused if name.startswith("data-")
        )

    @staticmethod
    def new_name() -> str:
        return f"data-{uuid4().hex}"


class CsvExport(VersionedOutput):
    """A table exported as CSV with a header row."""

    def replace(self, rows: DataFrame) -> None:
        prev_commit = self.last_commit()
        dir_name = self.new_name()
        write_csv(rows, f"{self.path}/{dir_name}")
        self.commit(prev_commit, schema=rows.schema.jsonValue(), folder=dir_name)

    def folder(self) -> str:
        """Return the directory that contains the current CSV files."""
        return f"{self.path}/{self.current()['folder']}"

    def read(self) -> DataFrame:
        commit = self.current()
        return read_csv(
            self.spark,
            f"{self.path}/{commit['folder']}",
            StructType.fromJson(commit["schema"]),
        )


class StoredTable(VersionedOutput):
    """A versioned Parquet table.

    ``part`` is an optional SQL partition expression with low-cardinality, non-null integer values, such as a year.
    Partitions can be read and overwritten independently. The expression is fixed when the table is created.
    Within a partition's files, rows are sorted by ``sort_by``, so filters on those columns skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self._initial_part = part
        self._sort_by = sort_by

    def read(self, partitions: Iterable[int | str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``."""
        commit = self.current()
        partition_keys = commit["parts"] if partitions is None else map(str, partitions)
        paths = [
            f"{self.path}/{name}"
            for key in partition_keys
            for name in commit["parts"].get(key, [])
        ]
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            *paths
        )

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        partition_expr = self.current()["part"]
        return self.read(
            partition_expr
            and [row[0] for row in rows.selectExpr(partition_expr).distinct().collect()]
        )

    def read_or_build(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first populating it from ``build`` if it has no commits."""
        if not self.exists():
            self.replace(build())
        return self.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, lambda old, new: new)

    def replace_parts(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, lambda old, new: old | new)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, then compact any partition that repeated appends have fragmented into small files."""
        self._write(
            rows,
            lambda old, new: {
                key: old.get(key, []) + new.get(key, []) for key in old | new
            },
        )
        fragmented = [
            key
            for key, dirs in self.current()["parts"].items()
            if len(dirs) > MAX_FOLDERS_PER_PART
        ]
        if fragmented:
            self.replace_parts(self.read(fragmented))

    def _write(
        self, rows: DataFrame, merge_partitions: Callable[[dict, dict], dict]
    ) -> None:
        prev_commit = self.last_commit()
        dir_name = self.new_name()
        partition_expr, existing = (
            (prev_commit["part"], prev_commit["parts"])
            if prev_commit
            else (self._initial_part, {})
        )
        output_dir = f"{self.path}/{dir_name}"
        if partition_expr is None:
            rows.write.parquet(output_dir)
            written = {UNPARTITIONED: [dir_name]}
        else:
            # Range partitioning gives a small partition one file and splits a large one evenly; the hash breaks ties.
            sort_cols = [PARTITION_COLUMN, *self._sort_by]
            repartitioned = rows.withColumn(
                PARTITION_COLUMN, expr(partition_expr)
            ).repartitionByRange(*sort_cols, xxhash64(*rows.columns))
            repartitioned.sortWithinPartitions(*sort_cols).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(output_dir)
            subdirs = [
                name
                for name in HadoopFolder(self.spark, output_dir).names()
                if name.startswith(f"{PARTITION_COLUMN}=")
            ]
            written = {
                subdir.removeprefix(f"{PARTITION_COLUMN}="): [f"{dir_name}/{subdir}"]
                for subdir in subdirs
            }
        self.commit(
            prev_commit,
            schema=rows.schema.jsonValue(),
            part=partition_expr,
            parts=merge_partitions(existing, written),
        )
