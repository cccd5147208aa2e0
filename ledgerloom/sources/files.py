"""Read and write small metadata files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory at a Hadoop path such as ``hdfs://...``, ``s3a://...`` or ``/data``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create the directory if needed and return its URI on the underlying file system, resolving any mount points."""
        self._fs.mkdirs(self._path)
        return self._fs.resolvePath(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def stamp(self) -> list[int]:
        """Return the total size, file count and modification time as a fingerprint for change detection."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modified_at]

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._to_path(self._path, f"draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._to_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )
