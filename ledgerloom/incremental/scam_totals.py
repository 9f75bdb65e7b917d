"""Incremental scam income totals, aggregated by the month in which the income became known.

Income becomes known once both the transaction and the scam listing of its recipient have landed.
A new listing can match older transactions, so the totals received by every address are persisted
to avoid re-reading raw lines.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, trunc, when

from ledgerloom.functions.amounts import exact_sum, coalesce_zero
from ledgerloom.operators.skew import skew_join
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scams import well_formed_listings
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table

TOTALS_SCHEMA = (
    "known_month date, category string, from_new_transactions decimal(38,0), "
    "from_new_listings decimal(38,0), running_total decimal(38,0)"
)
RECEIVED_SCHEMA = "address string, paid_month date, value decimal(38,0)"
LISTED_SCHEMA = "address string, category string, listed_month date, listings bigint"


class ScamTotals:
    """Append-only scam income totals, with one row per landing month and category."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.totals = Table(spark, f"{path}/totals", TOTALS_SCHEMA)
        self.received = Table(spark, f"{path}/received", RECEIVED_SCHEMA)
        self.listed = Table(spark, f"{path}/listed", LISTED_SCHEMA)

    def merge(
        self, transaction_lines: DataFrame, scam_lines: DataFrame, batch_id: str
    ) -> None:
        """Merge a batch of raw lines from the transaction and scam exports.

        The batch must cover complete landing months, all later than those already merged.
        The totals are committed first, while the two summary tables still contain only earlier
        batches. If the merge fails in between, retry the same batch to complete it.
        """
        if self.received.has_batch(batch_id) and self.listed.has_batch(batch_id):
            return
        self._require_earlier_batches_complete(batch_id)
        with Scratch(self.spark) as scratch:
            received, listed, months = self._summarize(
                transaction_lines, scam_lines, scratch
            )
            if not self.totals.has_batch(batch_id):
                last_month = self.totals.version().notes.get("last_month", "")
                if months and months[0] <= last_month:
                    raise ValueError(
                        f"batch {batch_id} has lines of the closed month {months[0]}"
                    )
                new_totals = self._newly_known(received, listed)
                self.totals.append(
                    new_totals, batch_id, last_month=max([last_month, *months])
                )
            summaries = {self.received: received, self.listed: listed}
            run_concurrently(
                self.spark,
                [
                    partial(table.append, df, batch_id)
                    for table, df in summaries.items()
                ],
            )

    def read(self) -> DataFrame:
        """Return all committed totals."""
        return self.totals.read()

    def _require_earlier_batches_complete(self, batch_id: str) -> None:
        last_batch_id = self.totals.version().last_batch
        if last_batch_id in (None, batch_id):
            return
        if not (
            self.received.has_batch(last_batch_id)
            and self.listed.has_batch(last_batch_id)
        ):
            raise ValueError(
                f"batch {last_batch_id} was interrupted and must be offered again first"
            )

    def _summarize(
        self, transaction_lines: DataFrame, scam_lines: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the batch's rows for the two summary tables and its sorted landing months."""
        month = trunc("landed_on", "month")
        received = (
            TRANSACTION.parse(transaction_lines)
            .groupBy(col("to_address").alias("address"), month.alias("paid_month"))
            .agg(F.sum("value").alias("value"))
        )
        listed = (
            well_formed_listings(scam_lines)
            .groupBy("address", "category", month.alias("listed_month"))
            .agg(count("*").alias("listings"))
        )
        (received, paid_stats), (listed, listed_stats) = run_concurrently(
            self.spark,
            [
                partial(
                    scratch.store_observing, received, months=collect_set("paid_month")
                ),
                partial(
                    scratch.store_observing, listed, months=collect_set("listed_month")
                ),
            ],
        )
        return (
            received,
            listed,
            sorted(map(str, paid_stats["months"] + listed_stats["months"])),
        )

    def _newly_known(self, new_received: DataFrame, new_listed: DataFrame) -> DataFrame:
        all_listed = self.listed.read().unionByName(new_listed)
        matches = skew_join(new_received, all_listed, "address").unionByName(
            skew_join(self.received.read(), new_listed, "address")
        )
        income = col("value") * col("listings")
        already_listed = col("paid_month") >= col("listed_month")
        monthly_totals = matches.groupBy(
            greatest("paid_month", "listed_month").alias("known_month"), "category"
        ).agg(
            coalesce_zero(exact_sum(when(already_listed, income))).alias(
                "from_new_transactions"
            ),
            coalesce_zero(exact_sum(when(~already_listed, income))).alias(
                "from_new_listings"
            ),
        )
        prior_totals = (
            self.read().groupBy("category").agg(F.max("running_total").alias("carried"))
        )
        window = Window.partitionBy("category").orderBy("known_month")
        batch_sum = F.sum(col("from_new_transactions") + col("from_new_listings")).over(
            window
        )
        return monthly_totals.join(prior_totals, "category", "left").withColumn(
            "running_total", coalesce_zero("carried") + batch_sum
        )
