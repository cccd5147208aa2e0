"""Read and write CSV with a header row, preserving commas, quotes, line breaks and leading or trailing whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so file size determines the size of each read task.
MAX_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV to a new directory. Nulls are written as empty fields."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        maxRecordsPerFile=min(rows_per_file, MAX_ROWS_PER_FILE),
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, applying ``schema`` by position and ignoring header names. Empty fields are read as null."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
