"""Address-level analytics: totals, balances, and returned or forwarded payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from ledgerloom.functions.amounts import exact_sum, transaction_fee, coalesce_zero
from ledgerloom.functions.dates import SECONDS_PER_DAY, utc_day
from ledgerloom.operators.ranking import arg_max
from ledgerloom.operators.running import with_running
from ledgerloom.operators.skew import ROWS_PER_TASK, semi_join, find_hot_keys
from ledgerloom.storage.scratch import Scratch, materialize

# Sort key that orders transactions chronologically.
LEDGER_ORDER = ("block_timestamp", "transaction_index", "hash")

RETURN_WINDOW_SECONDS = 7 * SECONDS_PER_DAY
FORWARD_WINDOW_SECONDS = SECONDS_PER_DAY
FORWARD_MIN_PERCENT = 90


def explode_by_direction(transactions: DataFrame) -> DataFrame:
    """Explode into sender and recipient rows, adding ``address``, ``other`` and ``outgoing``."""
    directions = stack(
        lit(2),
        *("from_address", "to_address", lit(True)),
        *("to_address", "from_address", lit(False)),
    )
    return transactions.select("*", directions.alias("address", "other", "outgoing"))


def when_sent(column: Column) -> Column:
    """Return ``column`` for outgoing rows of ``explode_by_direction``, otherwise null."""
    return when(col("outgoing"), column)


def when_received(column: Column) -> Column:
    """Return ``column`` for incoming rows of ``explode_by_direction``, otherwise null."""
    return when(~col("outgoing"), column)


def directional_aggregates() -> list[Column]:
    """Build count and value aggregates per direction for the output of ``explode_by_direction``."""
    return [
        count_if("outgoing").alias("sent_count"),
        count_if(~col("outgoing")).alias("received_count"),
        coalesce_zero(exact_sum(when_sent(col("value")))).alias("sent_value"),
        coalesce_zero(exact_sum(when_received(col("value")))).alias("received_value"),
    ]


def summary(payments: DataFrame) -> DataFrame:
    """Summarize each address: totals, counterparty count, top counterparty and first/last seen."""
    by_counterparty = (
        explode_by_direction(payments)
        .groupBy("address", "other")
        .agg(
            *directional_aggregates(),
            F.min("block_timestamp").alias("earliest"),
            F.max("block_timestamp").alias("latest"),
        )
    )
    metric_cols = ("sent_count", "received_count", "sent_value", "received_value")
    return by_counterparty.groupBy("address").agg(
        *(F.sum(name).alias(name) for name in metric_cols),
        count("*").alias("counterparties"),
        arg_max("other", col("sent_value") + col("received_value")).alias(
            "top_counterparty"
        ),
        utc_day(F.min("earliest")).alias("first_seen_on"),
        utc_day(F.max("latest")).alias("last_seen_on"),
    )


def compute_daily_balances(current_transactions: DataFrame) -> DataFrame:
    """Compute inflows, outflows and the closing balance per address and active day.

    Balances start at 0 and may be negative, since mining rewards are not in the export. The
    running sum processes one row per day, regardless of the address's transaction count.
    """
    daily_flows = (
        explode_by_direction(current_transactions)
        .where(col("address") != "")
        .groupBy("address", utc_day().alias("day"))
        .agg(
            coalesce_zero(exact_sum(when_received(col("value")))).alias("received"),
            coalesce_zero(exact_sum(when_sent(col("value")))).alias("sent"),
            coalesce_zero(exact_sum(when_sent(transaction_fee()))).alias("fees"),
        )
    )
    net_change = col("received") - col("sent") - col("fees")
    balance_window = Window.partitionBy("address").orderBy("day")
    return daily_flows.withColumn("balance", F.sum(net_change).over(balance_window))


def find_returned_payments(
    payments: DataFrame, within_seconds: int = RETURN_WINDOW_SECONDS
) -> DataFrame:
    """Match payments to the first return of the exact amount, at most ``within_seconds`` later.

    Payments are grouped by unordered address pair and amount. Scanning each group in reverse
    chronological order while tracking the last payment seen in each direction finds every first
    return without a self-join.
    """
    address_cols = ("from_address", "to_address")
    address_pair = {"low": least(*address_cols), "high": greatest(*address_cols)}
    is_low_to_high = col("from_address") < col("to_address")
    with Scratch(payments.sparkSession) as scratch:
        materialized = scratch.store(
            payments.select(*address_cols, "value", *LEDGER_ORDER)
        )
        keyed = materialized.withColumns(address_pair).withColumn(
            "key", xxhash64(*address_pair, "value")
        )
        # Few groups have payments in both directions, and a narrow aggregate is enough to find them.
        directions = keyed.groupBy("key").agg(
            (F.min(is_low_to_high) < F.max(is_low_to_high)).alias("two_way")
        )
        bidirectional_keys = scratch.store(directions.where("two_way").select("key"))
        with_next_payment = with_running(
            semi_join(keyed, "key", bidirectional_keys),
            [*address_pair, "value"],
            [desc(column) for column in LEDGER_ORDER],
            up=(F.min, when(is_low_to_high, struct(*LEDGER_ORDER))),
            down=(F.min, when(~is_low_to_high, struct(*LEDGER_ORDER))),
        )
    return_payment = when(is_low_to_high, col("down_before")).otherwise(
        col("up_before")
    )
    return with_next_payment.select(
        "hash",
        *address_cols,
        "value",
        return_payment["hash"].alias("return_hash"),
        (return_payment["block_timestamp"] - col("block_timestamp")).alias(
            "seconds_between"
        ),
    ).where(col("seconds_between") <= within_seconds)


def find_forwarded_payments(
    payments: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Find payments where the recipient's next payment forwards 90-100% to a third party.

    The next payment must occur within a day. This pattern is typical of funds relayed through
    throwaway addresses. Each address's incoming and outgoing payments are scanned together in
    reverse chronological order: with a window for regular addresses, and in slices for hot keys.
    """
    materialized = materialize(
        payments.select("from_address", "to_address", "value", *LEDGER_ORDER)
    )
    timeline = explode_by_direction(materialized).drop("from_address", "to_address")
    descending_order = [desc(column) for column in LEDGER_ORDER]
    sent_payment = when_sent(struct(*LEDGER_ORDER, "other", "value"))
    next_payment = col("onward_before")
    address_window = Window.partitionBy("address").orderBy(*descending_order)
    hot_keys = broadcast(
        find_hot_keys(timeline, "address", rows_per_task).select("address")
    )
    with_next_payment = timeline.join(hot_keys, "address", "left_anti").withColumn(
        "onward_before",
        F.min(sent_payment).over(
            address_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    if not hot_keys.isEmpty():
        hot_rows = timeline.join(hot_keys, "address", "left_semi")
        hot_with_next = with_running(
            hot_rows, ["address"], descending_order, onward=(F.min, sent_payment)
        )
        with_next_payment = with_next_payment.unionByName(
            hot_with_next.drop("onward_overall")
        )
    pairs = with_next_payment.where(
        ~col("outgoing") & (next_payment["other"] != col("other"))
    ).select(
        "hash",
        col("other").alias("from_address"),
        col("address").alias("via_address"),
        "value",
        next_payment["hash"].alias("onward_hash"),
        next_payment["other"].alias("onward_address"),
        next_payment["value"].alias("onward_value"),
        (next_payment["block_timestamp"] - col("block_timestamp")).alias(
            "seconds_held"
        ),
    )
    value = col("value")
    onward_value = col("onward_value")
    is_value_in_range = (onward_value <= value) & (
        onward_value * 100 >= value * FORWARD_MIN_PERCENT
    )
    return pairs.where(
        is_value_in_range & (col("seconds_held") <= FORWARD_WINDOW_SECONDS)
    )
