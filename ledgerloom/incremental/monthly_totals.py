"""Monthly transaction counts and values, updated incrementally from new deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from ledgerloom.functions.amounts import safe_divide
from ledgerloom.plans.measures import dated_values
from ledgerloom.storage.table import Table

SCHEMA = (
    "month_start date, txn_count bigint, total_value decimal(38,0), avg_value double, "
    "late_count bigint, last_landed_on date"
)


class MonthlyTotals:
    """One row per month. Late-arriving records restate their month, with no lateness cutoff."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, SCHEMA)

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Merge a delivery of transaction lines, unless its ``batch_id`` is already committed."""
        is_late = col("landed_on") > add_months("month_start", 1)
        increments = dated_values(lines).select(
            "month_start",
            lit(1).alias("txn_count"),
            col("value").alias("total_value"),
            is_late.cast("int").alias("late_count"),
            col("landed_on").alias("last_landed_on"),
        )
        totals = (
            increments.unionByName(self.table.read().drop("avg_value"))
            .groupBy("month_start")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.sum("total_value").alias("total_value"),
                F.sum("late_count").alias("late_count"),
                F.max("last_landed_on").alias("last_landed_on"),
            )
            .withColumn("avg_value", safe_divide("total_value", "txn_count"))
        )
        self.table.replace(totals, batch_id)

    def read(self) -> DataFrame:
        """Return current totals. A record is late if it landed after the 1st of the next month."""
        return self.table.read()
