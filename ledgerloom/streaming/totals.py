"""Running totals as streaming aggregations, which pre-aggregate hot keys before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions.amounts import exact_sum, safe_divide
from ledgerloom.functions.dates import month_label, utc_day
from ledgerloom.operators.ranking import top_n
from ledgerloom.plans.measures import dated_values
from ledgerloom.sources.archive import (
    CONTRACT_LINES,
    TRANSACTION_LINES,
    read_landed_lines,
)
from ledgerloom.sources.contracts import well_formed_contracts
from ledgerloom.sources.transactions import TRANSACTION
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import StreamingJob

GAS_WINDOW_DAYS = 7
GAS_ALLOWED_DELAY_DAYS = 3

# Each micro-batch writes every state partition, and one row per day or month needs only a few.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# Per-address state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MonthlyActivity(StreamingJob):
    """Maintain the transaction count and average value per month."""

    settings = SMALL_STATE_CONF

    @property
    def _months(self) -> Table:
        return self.table("months", "month string, txn_count bigint, avg_value double")

    def writers(self) -> dict[str, DataStreamWriter]:
        totals = (
            dated_values(self.arriving())
            .groupBy("month_start")
            .agg(count("*").alias("txn_count"), exact_sum("value").alias("value"))
        )
        return {
            "months": totals.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def _publish(self, totals: DataFrame, _batch_id: int) -> None:
        self._months.replace(
            totals.withColumns(
                {"month": month_label(), "avg_value": safe_divide("value", "txn_count")}
            )
        )

    def result(self) -> DataFrame:
        return self._months.read()


class TopContracts(StreamingJob):
    """Maintain the top ten contracts by total value received.

    Totals are kept for every recipient, since it may be listed as a contract later.
    """

    inputs = (TRANSACTION_LINES, CONTRACT_LINES)
    settings = LARGE_STATE_CONF

    @property
    def _leaders(self) -> Table:
        return self.table(
            "leaders",
            "rank int, address string, txn_count bigint, total_value decimal(38,0)",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        payments = TRANSACTION.parse(self.arriving()).select(
            col("to_address").alias("address"), "value"
        )
        contracts = well_formed_contracts(self.arriving(CONTRACT_LINES)).select(
            "address", lit(True).alias("is_contract")
        )
        totals = (
            payments.unionByName(contracts, allowMissingColumns=True)
            .groupBy("address")
            .agg(
                count("value").alias("txn_count"),
                exact_sum("value").alias("total_value"),
                bool_or("is_contract").alias("is_contract"),
            )
        )
        return {
            "totals": totals.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, updated_totals: DataFrame, _batch_id: int) -> None:
        """Re-rank only the previous top ten and updated contracts, since totals never decrease."""
        updated_contracts = updated_totals.where(
            col("is_contract") & (col("txn_count") > 0)
        )
        candidates = (
            updated_contracts.drop("is_contract")
            .unionByName(self._leaders.read().drop("rank"))
            .groupBy("address")
            .agg(
                F.max("txn_count").alias("txn_count"),
                F.max("total_value").alias("total_value"),
            )
        )
        self._leaders.replace(top_n(candidates, desc("total_value"), "address"))

    def result(self) -> DataFrame:
        return self._leaders.read()


class GasPriceWindows(StreamingJob):
    """Maintain gas price statistics over seven-day windows that slide by one day.

    A record that lands more than three days after its event goes to a side output. Lateness is
    evaluated per record, so an outlier timestamp cannot make others late, as with a watermark.
    The state holds one row per day, and the overlapping windows are aggregated from those rows.
    """

    settings = SMALL_STATE_CONF

    @property
    def _windows(self) -> Table:
        return self.table(
            "windows",
            "window_start date, txn_count bigint, avg_gas_price double, max_gas_price bigint",
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        transactions = TRANSACTION.parse(self.arriving())
        is_late = datediff("landed_on", utc_day()) > GAS_ALLOWED_DELAY_DAYS
        daily_totals = (
            transactions.where(~is_late)
            .groupBy(utc_day().alias("day"))
            .agg(
                count("*").alias("txn_count"),
                exact_sum("gas_price").alias("prices"),
                F.max("gas_price").alias("max_gas_price"),
            )
        )
        late_rows = transactions.where(is_late).select("file_id", "landed_on", "line")
        return {
            "days": daily_totals.writeStream.outputMode("complete").foreachBatch(
                self._publish
            ),
            "late": late_rows.writeStream.format("parquet").option(
                "path", f"{self.output}/late_lines"
            ),
        }

    def _publish(self, daily_totals: DataFrame, _batch_id: int) -> None:
        self._windows.replace(
            daily_totals.withColumn(
                "age", explode(sequence(lit(0), lit(GAS_WINDOW_DAYS - 1)))
            )
            .groupBy(date_sub("day", "age").alias("window_start"))
            .agg(
                F.sum("txn_count").alias("txn_count"),
                safe_divide(F.sum("prices"), F.sum("txn_count")).alias("avg_gas_price"),
                F.max("max_gas_price").alias("max_gas_price"),
            )
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    def late_lines(self) -> DataFrame:
        """Return the late records from the side output."""
        return read_landed_lines(self.spark, f"{self.output}/late_lines")
