"""Store job results as JSON Lines, in one directory per job and run time."""

from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage import files

# Sorts chronologically and avoids colons, which Hadoop paths do not allow.
RUN_TIME_FORMAT = "%Y%m%d_%H%M%S"

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class RunFolder:
    """The results of a single job run, stored at ``<output>/<job>_<run time>/<result>/``.

    A result is complete once Spark has written its success marker. Partial output from an
    interrupted write is left in place; retries write to ``<result>.retry1`` and so on.
    """

    spark: SparkSession
    output: str
    job: str
    run_time: datetime

    @property
    def path(self) -> str:
        """The output directory for this run."""
        return f"{self.output}/{self.job}_{self.run_time.strftime(RUN_TIME_FORMAT)}"

    def _attempt(self, result_name: str) -> tuple[str, bool]:
        """Return ``(path, True)`` for a completed attempt, or ``(path, False)`` for the next."""
        for retry in count():
            attempt_dir = f"{self.path}/{result_name}" + (
                f".retry{retry}" if retry else ""
            )
            if not files.exists(self.spark, attempt_dir):
                return attempt_dir, False
            if files.exists(self.spark, f"{attempt_dir}/{SUCCESS_MARKER}"):
                return attempt_dir, True

    def is_finished(self, result_name: str) -> bool:
        """Return whether the result has been fully written."""
        return self._attempt(result_name)[1]

    def write(self, result_name: str, df: DataFrame) -> None:
        """Write a result, raising ``FileExistsError`` if it is already complete."""
        attempt_dir, is_complete = self._attempt(result_name)
        if is_complete:
            raise FileExistsError(f"{attempt_dir} already holds a finished result")
        df.write.option(SUCCESS_MARKER_SETTING, "true").json(attempt_dir)

    def read(self, result_name: str, schema: str) -> DataFrame:
        """Read a completed result. Schema mismatches raise an error instead of producing nulls."""
        attempt_dir, is_complete = self._attempt(result_name)
        if not is_complete:
            raise FileNotFoundError(
                f"{self.path} holds no finished result {result_name}"
            )
        return self.spark.read.json(attempt_dir, schema=schema, mode="FAILFAST")
