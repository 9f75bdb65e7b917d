"""Read and write line-delimited text exports on any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file, directory or glob into a ``line`` column.

    Blank lines are preserved and quotes are not interpreted. If ``line_end`` is not set, LF, CR
    and CRLF are all treated as line separators.
    """
    return spark.read.text(path, lineSep=line_end).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the non-null lines to a new directory of text files with LF line endings."""
    lines.where(col("line").isNotNull()).select("line").write.text(path, lineSep="\n")
