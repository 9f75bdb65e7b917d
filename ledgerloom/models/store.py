"""Read and write the training report stored alongside a fitted model."""

import json
from typing import Any

from pyspark.sql import SparkSession

from ledgerloom.storage import files

REPORT_FILE = "report.json"


def write_report(spark: SparkSession, model_dir: str, report: dict[str, Any]) -> None:
    """Write a training run's metrics. The report is written last and marks the run as complete."""
    files.write_text(spark, f"{model_dir}/{REPORT_FILE}", json.dumps(report, indent=2))


def read_report(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read the metrics of a completed training run."""
    return json.loads(files.read_text(spark, f"{model_dir}/{REPORT_FILE}"))
