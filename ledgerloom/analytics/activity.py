"""Ledger activity over time: transaction volume, transaction types and active addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    unix_date,
    when,
)

from ledgerloom.functions.amounts import (
    exact_sum,
    transaction_fee,
    coalesce_zero,
    safe_divide,
)
from ledgerloom.functions.dates import enclosing_periods, utc_day, utc_month
from ledgerloom.operators.broadcast import try_broadcast
from ledgerloom.operators.running import with_position
from ledgerloom.operators.skew import with_membership

ALL_KINDS = "all"
MOVING_AVERAGE_DAYS = 7
DORMANT_DAYS = 180


def count_transactions_by_type(
    transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Aggregate creations, contract calls and plain transfers by month and year, with subtotals."""
    txn_type = (
        when(col("to_address") == "", "creation")
        .when(col("to_contract"), "contract_call")
        .otherwise("plain")
    )
    txn_metrics = transactions.withColumns(
        {"month_start": utc_month(), "txn_count": lit(1), "fee": transaction_fee()}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("txn_count", "value", "fee")]
    if (broadcast_contracts := try_broadcast(contracts)) is not None:
        contracts = broadcast_contracts
    else:
        txn_metrics = txn_metrics.groupBy(
            "from_address", "to_address", "month_start"
        ).agg(*sum_exprs)
    by_sender = (
        with_membership(txn_metrics, "to_address", contracts, "to_contract")
        .groupBy("from_address", "month_start", txn_type.alias("kind"))
        .agg(*sum_exprs)
    )
    # Repartition by sender before the 6x explode, so deduplicating senders needs no extra shuffle.
    return (
        by_sender.repartition("from_address")
        .withColumn("period", explode(enclosing_periods()))
        .withColumn("kind", explode(array("kind", lit(ALL_KINDS))))
        .groupBy("period", "kind")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            count_distinct("from_address").alias("sender_count"),
            F.sum("value").alias("total_value"),
            F.sum("fee").alias("total_fee"),
        )
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily totals, new senders, a moving average and a cumulative transaction count.

    Days without activity are zero-filled.
    """
    # Grouping sets yield a row per day and a row per sender in one pass. Each sender row then
    # counts as a new sender on its first active day.
    is_day_row = col("from_address").isNull()
    active_days = (
        transactions.withColumn("day", utc_day())
        .groupingSets([["day"], ["from_address"]], "day", "from_address")
        .agg(
            F.min("block_timestamp").alias("earliest"),
            count("*").alias("lines"),
            exact_sum("value").alias("value"),
        )
        .groupBy(utc_day("earliest").alias("active_day"))
        .agg(
            F.sum(when(is_day_row, col("lines"))).alias("txn_count"),
            F.sum(when(is_day_row, col("value"))).alias("total_value"),
            count("from_address").alias("new_senders"),
        )
    )

    # The unpartitioned windows below process at most one row per calendar day.
    day_before_next = lead("active_day").over(Window.orderBy("active_day")) - 1
    metric_cols = ("txn_count", "total_value", "new_senders")
    is_active = col("day") == col("active_day")
    daily_totals = (
        active_days.withColumn("until", coalesce(day_before_next, "active_day"))
        .withColumn(
            "day", explode(sequence(unix_date("active_day"), unix_date("until")))
        )
        .withColumn("day", date_from_unix_date("day"))
        .select(
            "day",
            *(
                coalesce_zero(when(is_active, col(name))).alias(name)
                for name in metric_cols
            ),
        )
    )
    day_window = Window.orderBy("day")
    moving_avg_window = day_window.rowsBetween(1 - MOVING_AVERAGE_DAYS, 0)
    return daily_totals.select(
        "*",
        avg("txn_count").over(moving_avg_window).alias("avg_count_7d"),
        F.sum("txn_count").over(day_window).alias("cumulative_count"),
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly sender retention, with cohorts defined by first active month."""
    cohort_month = F.min("month_start").over(Window.partitionBy("from_address"))
    months_since = months_between("month_start", "cohort_month").cast("int")
    return (
        transactions.select("from_address", utc_month().alias("month_start"))
        .distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_senders"))
        .withColumn(
            "cohort_size",
            F.max("active_senders").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", safe_divide("active_senders", "cohort_size"))
    )


def find_reactivations(
    current_transactions: DataFrame, min_days: int = DORMANT_DAYS
) -> DataFrame:
    """Return sender totals for days on which activity resumes after a gap of ``min_days`` or more.

    A dormant address that suddenly moves funds often has a new owner.
    """
    daily_totals = current_transactions.groupBy(
        "from_address", utc_day().alias("day")
    ).agg(count("*").alias("txn_count"), exact_sum("value").alias("total_value"))
    previous_day = lag("day").over(Window.partitionBy("from_address").orderBy("day"))
    gaps = daily_totals.withColumn("days_since_last", datediff("day", previous_day))
    return gaps.where(col("days_since_last") >= min_days)


def compute_income_inequality(payments: DataFrame) -> DataFrame:
    """Compute monthly income inequality across recipients.

    ``gini`` is 0 if all receive the same amount, and approaches 1 if one receives everything.
    ``top_share`` is the share received by the top 1% of recipients, with their count rounded up.
    """
    income = payments.groupBy(utc_month().alias("month_start"), "to_address").agg(
        exact_sum("value").alias("value")
    )
    value = col("value")
    position = col("position")
    recipient_count = col("group_size")
    # The fraction of recipients ranked below this one minus the fraction ranked above it.
    gini_weight = (recipient_count + 1 - 2 * position) / recipient_count
    is_top_percentile = (position - 1) * 100 < recipient_count
    return (
        with_position(income, ["month_start"], [desc("value"), "to_address"])
        .groupBy("month_start")
        .agg(
            count("*").alias("recipients"),
            F.sum(value).alias("total_value"),
            safe_divide(F.sum(value * gini_weight), F.sum(value)).alias("gini"),
            safe_divide(F.sum(when(is_top_percentile, value)), F.sum(value)).alias(
                "top_share"
            ),
        )
    )
