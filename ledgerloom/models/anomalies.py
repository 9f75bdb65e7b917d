"""Score each transaction by its deviation from the sender's baseline.

A baseline is the leave-one-out mean and variance of a signal over the sender's transactions, so an
outlier cannot bias its own baseline. Most senders have few transactions, so each variance is shrunk
toward the global variance, which acts as a prior weighted as a fixed number of transactions.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    datediff,
    greatest,
    lag,
    lit,
    log,
    log1p,
    sin,
    sqrt,
    struct,
    try_divide,
)

from ledgerloom.functions.amounts import coalesce_zero
from ledgerloom.functions.dates import SECONDS_PER_DAY, utc_day
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

GLOBAL_PRIOR_WEIGHT = 3.0
# Variance floor, so a tiny change in an otherwise constant signal doesn't get an unbounded score.
MIN_VARIANCE = 1e-4

# Maps each anomaly type to the signals that measure it.
SIGNAL_GROUPS = {
    "amount": ("log_value",),
    "price": ("price_premium",),
    "hour": ("clock_x", "clock_y"),
    "pace": ("log_spacing",),
}
TRANSACTION_SIGNALS = ("log_value", "price_premium", "clock_x", "clock_y")
# Computed once per sender and active day.
DAY_SIGNAL = "log_spacing"


def anomaly_scores(current_transactions: DataFrame) -> DataFrame:
    """Score each transaction's amount, price, hour and pace in standard deviations from baseline.

    ``score`` is the Euclidean norm of the four deviations, ``reason`` names the largest, and
    ``history`` counts the sender's other transactions. A value of 0 is not treated as an anomalous
    amount. Pace captures both sudden bursts and activity after a long idle period.
    """
    base_columns = ("hash", "from_address", "block_timestamp", "value", "gas_price")
    signals = _with_signals(materialize(current_transactions.select(*base_columns)))
    baselines = materialize(_build_sender_baselines(signals))
    moment_columns = _moment_names([*TRANSACTION_SIGNALS, DAY_SIGNAL])
    first_days = baselines.where(col(DAY_SIGNAL).isNull())
    global_moments = first_days.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in moment_columns)
    ).first()

    deviations = {}
    for group, signal_names in SIGNAL_GROUPS.items():
        squared_errors, variances = zip(
            *(_deviation_from_baseline(name, global_moments) for name in signal_names)
        )
        deviations[f"{group}_deviation"] = coalesce_zero(
            sqrt(sum(squared_errors) / sum(variances))
        )
    max_deviation = greatest(
        *(
            struct(col(f"{group}_deviation").alias("size"), lit(group).alias("aspect"))
            for group in SIGNAL_GROUPS
        )
    )
    return (
        skew_join(signals, baselines, ["from_address", "day"])
        .withColumns(deviations)
        .select(
            *base_columns,
            "history",
            *deviations,
            sqrt(sum(col(name) ** 2 for name in deviations)).alias("score"),
            max_deviation["aspect"].alias("reason"),
        )
    )


def _with_signals(transactions: DataFrame) -> DataFrame:
    """Add signal columns, centering log prices by day and encoding time of day cyclically."""
    enriched = transactions.withColumns(
        {"day": utc_day(), "log_price": log1p("gas_price")}
    )
    daily_prices = materialize(
        enriched.groupBy("day").agg(avg("log_price").alias("market"))
    )
    angle = col("block_timestamp") % SECONDS_PER_DAY * (2 * math.pi / SECONDS_PER_DAY)
    return enriched.join(broadcast(daily_prices), "day").withColumns(
        {
            "log_value": log("value"),
            "price_premium": col("log_price") - col("market"),
            "clock_x": cos(angle),
            "clock_y": sin(angle),
        }
    )


def _moment_names(signals: Iterable[str]) -> list[str]:
    return [
        f"{signal}_{moment}"
        for signal in signals
        for moment in ("count", "sum", "squares")
    ]


def _moment_aggregates(*signals: str) -> dict[str, Column]:
    """Return named count, sum and sum-of-squares aggregates for each signal, ignoring nulls."""
    aggregates = (
        a for s in signals for a in (count(s), F.sum(s), F.sum(col(s) * col(s)))
    )
    return dict(zip(_moment_names(signals), aggregates))


def _build_sender_baselines(signals: DataFrame) -> DataFrame:
    """Return one row per sender and active day, with its spacing and the sender's overall moments.

    Spacing is the number of days since the previous active day, divided by the day's transaction
    count.
    """
    daily_stats = signals.groupBy("from_address", "day").agg(
        count("*").alias("transactions"),
        *(
            moment.alias(name)
            for name, moment in _moment_aggregates(*TRANSACTION_SIGNALS).items()
        ),
    )
    sender_window = Window.partitionBy("from_address")
    days_since_last = datediff("day", lag("day").over(sender_window.orderBy("day")))
    totals = {name: F.sum(name) for name in _moment_names(TRANSACTION_SIGNALS)}
    totals |= _moment_aggregates(DAY_SIGNAL)
    return (
        daily_stats.withColumn(DAY_SIGNAL, log(days_since_last / col("transactions")))
        .withColumns(
            {name: total.over(sender_window) for name, total in totals.items()}
        )
        .withColumn("history", F.sum("transactions").over(sender_window) - 1)
    )


def _deviation_from_baseline(signal: str, global_moments: Row) -> tuple[Column, Column]:
    """Return a signal's squared deviation from the sender's baseline and its predictive variance."""
    count_col, sum_col, squares_col = _moment_names([signal])
    global_mean = global_moments[sum_col] / max(global_moments[count_col], 1)
    global_variance = (
        global_moments[squares_col] / max(global_moments[count_col], 1) - global_mean**2
    )

    value = col(signal)
    other_count = col(count_col) - 1
    other_sum = col(sum_col) - value
    mean = coalesce(try_divide(other_sum, other_count), lit(global_mean))
    sum_squared_errors = greatest(
        col(squares_col) - value * value - other_sum * mean, lit(0.0)
    )
    variance = (sum_squared_errors + GLOBAL_PRIOR_WEIGHT * global_variance) / (
        other_count + GLOBAL_PRIOR_WEIGHT
    )
    # Inflate the variance to account for uncertainty in a mean estimated from a small sample.
    predictive_variance = variance * (
        1 + coalesce_zero(try_divide(lit(1.0), other_count))
    )
    return (value - mean) ** 2, greatest(predictive_variance, lit(MIN_VARIANCE))
