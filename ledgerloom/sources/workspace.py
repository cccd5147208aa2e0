"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_FIELD = 16


def is_cluster_mode(spark: SparkSession) -> bool:
    return not spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session in local mode may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            HadoopFolder(spark, configured_dir).uri + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if is_cluster_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="ledgerloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that a plan can reuse it without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema by scanning it. Intended for checkpointed data."""
    size_exprs = [str(BYTES_PER_FIELD * len(df.columns))]
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size_exprs += [
        f"bigint(coalesce(octet_length(`{name}`), 0))" for name in variable_width_cols
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
