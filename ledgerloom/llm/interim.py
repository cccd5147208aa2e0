"""Checkpoint helpers that limit the disk usage of operators that make multiple passes over a corpus."""

from threading import Lock

from pyspark.sql import DataFrame

from ledgerloom.sources.workspace import checkpoint

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_lock = Lock()


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and have Spark delete the shuffle files used to compute it immediately.

    Otherwise they would stay on disk alongside the next pass's shuffle files until garbage collection runs.
    """
    conf = rows.sparkSession.conf
    # A DataFrame captures this setting on creation, so it can be restored right away to avoid affecting others.
    with _conf_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, True)
        rows_with_cleanup = rows.select("*")
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(rows_with_cleanup)


class ScopedCheckpoint:
    """Context manager that creates a new checkpoint of ``rows`` and deletes it on exit.

    Any derived DataFrame must itself be checkpointed inside the ``with`` block. Only the directory that Spark created
    for this checkpoint is deleted.
    """

    def __init__(self, rows: DataFrame):
        self._rows = checkpoint_and_release(rows)

    def __enter__(self) -> DataFrame:
        return self._rows

    def __exit__(self, *exc_info) -> None:
        spark = self._rows.sparkSession
        checkpoint_dir = (
            self._rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
