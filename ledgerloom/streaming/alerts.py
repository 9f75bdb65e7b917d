"""Streaming jobs that emit each alert exactly once. Both require input in landing order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.amounts import AMOUNT_TYPE, UNITS_PER_COIN, exact_sum
from ledgerloom.operators.broadcast import distinct_semi_join, filter_by_batch_keys
from ledgerloom.operators.skew import not_among, tiled_join
from ledgerloom.sources.archive import TRANSACTION_LINES, read_landed_lines
from ledgerloom.sources.deliveries import read_complete_deliveries, with_folder
from ledgerloom.sources.scams import well_formed_listings
from ledgerloom.sources.transactions import TRANSACTION, filter_payments
from ledgerloom.storage.scratch import Scratch
from ledgerloom.storage.table import Table
from ledgerloom.storage.updates import UpdatableTable
from ledgerloom.streaming.dedup import (
    DEDUP_KEY,
    DEDUP_KEY_SCHEMA,
    parse_transactions_with_dedup_key,
    deduplicate_against_table,
)
from ledgerloom.streaming.job import StreamingJob

PAYMENT_COLUMNS = ("hash", "from_address", "to_address", "value")
LARGE_INCOME_THRESHOLD = 100 * UNITS_PER_COIN


@dataclass
class ScamAlerts(StreamingJob):
    """Emit one alert per payment and scam that listed its recipient as of the landing date.

    ``scam_list`` is the path to the landed scam lines, which are reloaded for every batch.
    """

    needs_landing_order = True

    scam_list: str

    @property
    def _alerts(self) -> Table:
        schema = (
            f"{TRANSACTION.schema(*PAYMENT_COLUMNS)}, scam_id string, alerted_on date"
        )
        return self.table("alerts", schema)

    @property
    def _seen(self) -> Table:
        """State table of landing dates for each payment to a listed address."""
        return self.table(
            "payments", f"{TRANSACTION.schema(*PAYMENT_COLUMNS)}, landed_on date"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        payments = filter_payments(TRANSACTION.parse(self.arriving())).select(
            *PAYMENT_COLUMNS, "landed_on"
        )
        return {"alerts": payments.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, payments: DataFrame, batch_id: int) -> None:
        """Emit scam alerts for a micro-batch of payments.

        A duplicate payment triggers alerts only for scams listed since it last landed, so
        existing alerts never need to be read.
        """
        listings = well_formed_listings(read_landed_lines(self.spark, self.scam_list))
        with Scratch(self.spark) as scratch:
            reports = scratch.store(
                listings.groupBy(col("address").alias("to_address"), "scam_id").agg(
                    F.min("landed_on").alias("listed_on")
                )
            )
            scam_addresses = reports.select("to_address")
            scam_payments = scratch.store(
                distinct_semi_join(payments, "to_address", scam_addresses, scratch)
            )
            history_df = filter_by_batch_keys(
                self._seen.read(), scam_payments, "hash", scratch
            )
            candidates = scratch.store(
                _with_previous_landing(scam_payments, history_df)
            )
            listed_on = col("listed_on")
            previous_landing = col("previous_landing")
            is_new_match = previous_landing.isNull() | (listed_on > previous_landing)
            should_alert = is_new_match & (listed_on <= col("landed_on"))
            alerts = tiled_join(candidates, reports, ["to_address"]).where(should_alert)
            self._alerts.append(
                alerts.withColumnRenamed("landed_on", "alerted_on"), str(batch_id)
            )
            self._seen.append(scam_payments, str(batch_id))

    def result(self) -> DataFrame:
        return self._alerts.read()


def _with_previous_landing(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add each payment's previous landing date, from this batch or ``history_df``."""
    window = Window.partitionBy(*PAYMENT_COLUMNS).orderBy("landed_on", "is_new")
    return (
        batch_df.withColumn("is_new", lit(True))
        .unionByName(history_df.withColumn("is_new", lit(False)))
        .withColumn("previous_landing", lag("landed_on").over(window))
        .where("is_new")
    )


class LargeReceiverAlerts(StreamingJob):
    """Emit an alert on the first landing day an address's cumulative income reaches 100 coins.

    Totals are evaluated at the end of each day. Duplicate lines count once, so an address's lines
    are tracked until its alert is emitted. Deliveries must consist of complete landing days, and
    each delivery is processed as a unit.
    """

    needs_landing_order = True

    @property
    def _alerts(self) -> Table:
        schema = "address string, reached_on date, total_value decimal(38,0), payment_count bigint"
        return self.table("alerts", f"{schema}, batch bigint")

    @property
    def _income(self) -> UpdatableTable:
        """Running totals for addresses with no alert yet, partitioned by month of last increase."""
        schema = "address string, value decimal(38,0), payments bigint, last_month date"
        return UpdatableTable(
            self.spark, f"{self.output}/income", schema, "address", "last_month"
        )

    @property
    def _counted(self) -> Table:
        return self.table("counted_lines", DEDUP_KEY_SCHEMA, "month_start")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "alerts": with_folder(self.arriving()).writeStream.foreachBatch(
                self._take_batch
            )
        }

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Emit threshold alerts and update running totals for a micro-batch.

        Each table is written before the tables it is derived from, so retries are safe.
        """
        payments = filter_payments(
            parse_transactions_with_dedup_key(
                read_complete_deliveries(batch_df, TRANSACTION_LINES)
            )
        )
        by_dedup_key = payments.groupBy(
            *DEDUP_KEY, col("to_address").alias("address"), "value"
        )
        with Scratch(self.spark) as scratch:
            deduped_df = scratch.store(
                by_dedup_key.agg(F.min("landed_on").alias("landed_on"))
            )
            prior_alerts = self._alerts.read().where(col("batch") < batch_id)
            alerted_df = filter_by_batch_keys(
                prior_alerts, deduped_df, "address", scratch
            ).select("address")
            unalerted_df = scratch.store(not_among(deduped_df, "address", alerted_df))
            new_df = scratch.store(
                deduplicate_against_table(self._counted, unalerted_df, scratch)
            )
            daily_df = scratch.store(
                _running_totals(new_df, self._income.matching(new_df, scratch))
            )

            total = col("total_value")
            threshold = lit(str(LARGE_INCOME_THRESHOLD)).cast(AMOUNT_TYPE)
            alerts = daily_df.where(
                (total >= threshold) & (total - col("value") < threshold)
            )
            self._alerts.append(
                alerts.withColumn("batch", lit(batch_id)), str(batch_id)
            )
            below_threshold_df = daily_df.where(
                col("is_last") & (total < threshold)
            ).select(
                "address",
                total.alias("value"),
                col("payment_count").alias("payments"),
                trunc("reached_on", "month").alias("last_month"),
            )
            self._income.update(
                below_threshold_df, daily_df.dropna(subset="row_id"), str(batch_id)
            )
            self._counted.append(new_df, str(batch_id))

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch")


def _running_totals(payments: DataFrame, state_df: DataFrame) -> DataFrame:
    """Compute end-of-day running totals for each address.

    The previous total from ``state_df`` has a null date, so it sorts first.
    """
    daily_df = payments.groupBy("address", col("landed_on").alias("reached_on")).agg(
        exact_sum("value").alias("value"), count("*").alias("payments")
    )
    window = Window.partitionBy("address").orderBy("reached_on")
    return daily_df.unionByName(
        state_df.drop("last_month"), allowMissingColumns=True
    ).withColumns(
        {
            "total_value": F.sum("value").over(window),
            "payment_count": F.sum("payments").over(window),
            "is_last": lead("reached_on").over(window).isNull(),
        }
    )
