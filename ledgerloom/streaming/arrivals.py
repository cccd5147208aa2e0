"""Streaming file sources that read Parquet files as they arrive in a landing directory."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.sources.tables import SCHEMAS, read_table, rows_per_file


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory with its micro-batch size and trigger settings.

    If ``poll_every`` is set, for example to ``"1 minute"``, the query runs until stopped. Otherwise it processes
    all available files and terminates, and the next run resumes from its checkpoint.
    """

    folder: str
    files_per_batch: int | None = None
    poll_every: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of ``table_name``."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.folder)
        )

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    landing_dir: str,
    n_batches: int = 3,
) -> FileStreamSource:
    """Copy a raw table unchanged to a new directory and return a source that reads it in about ``n_batches`` batches."""
    df = read_table(spark, data_dir, table_name)
    df.write.option("maxRecordsPerFile", rows_per_file(df, n_batches)).parquet(
        landing_dir
    )
    n_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return FileStreamSource(landing_dir, files_per_batch=ceil(n_files / n_batches))
