"""Access to the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.tasks import prepare_session


class Corpus:
    """Reader for a directory of Parquet tables. Also prepares the session for the operators."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_session(spark)
        self._spark, self._path = spark, path

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang`` (language) and any other columns."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read ``quality`` (0 or 1) and the ``toxic`` grade for a subset of ``doc_id`` values."""
        return self._read("labels")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id`` and ``embedding`` (a numeric array)."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._path}/{table}.parquet")
