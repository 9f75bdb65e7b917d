"""Regression models for the next block's gas price and the gas required by a contract call."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lag,
    least,
    length,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from ledgerloom.analytics.contracts import aggregate_by_contract
from ledgerloom.functions.amounts import exact_sum, safe_divide
from ledgerloom.models.store import write_report
from ledgerloom.operators.running import with_position
from ledgerloom.storage.scratch import Scratch

# Lookback window sizes, in blocks, for the rolling price features.
LOOKBACKS = (1, 2, 4, 8, 16, 32)
FEATURES = [f"level_over_{lookback}" for lookback in LOOKBACKS]
BLOCKS_PER_TASK = 50_000
RIDGE_PENALTY = 0.001
# Maximum absolute log ratio between a forecast and the previous price.
MAX_LOG_CHANGE = 35.0

MIN_CALLS = 10


def build_price_features(
    transactions: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK
) -> DataFrame:
    """Return the ``actual`` mean gas price, ``previous`` price and features per block number.

    Each feature is the mean log price over a lookback window minus the log of ``previous``. The
    series is partitioned into overlapping chunks so that lookback windows can span chunk boundaries.
    """
    blocks = (
        transactions.where(col("gas_price") > 0)
        .groupBy("block_number")
        .agg(
            count("*").alias("lines"),
            safe_divide(exact_sum("gas_price"), count("*")).alias("actual"),
            F.sum(log("gas_price")).alias("log_prices"),
        )
    )
    position = col("position")
    primary_chunk = floor(position / blocks_per_task)
    target_chunks = sequence(
        primary_chunk, floor((position + max(LOOKBACKS)) / blocks_per_task)
    )
    chunk_window = Window.partitionBy("chunk").orderBy(position)
    previous_price = lag("actual").over(chunk_window)

    def build_feature(lookback: int) -> Column:
        window = chunk_window.rowsBetween(-lookback, -1)
        return F.sum("log_prices").over(window) / F.sum("lines").over(window) - log(
            previous_price
        )

    return (
        with_position(blocks, [], ["block_number"])
        .withColumn("chunk", explode(target_chunks))
        .withColumns(
            {
                "previous": previous_price,
                **dict(zip(FEATURES, map(build_feature, LOOKBACKS))),
            }
        )
        .where((col("chunk") == primary_chunk) & (position > 1))
        .withColumn("is_training", position * 5 <= col("group_size") * 4)
        .select("block_number", "actual", "previous", "is_training", *FEATURES)
    )


def forecast_block_prices(transactions: DataFrame, model_dir: str) -> DataFrame:
    """Train on the first 80% of blocks and return the last 20% with their ``predicted`` price.

    The model is a ridge regression on the change in log price. Its weights and test error are
    written to ``model_dir``, which must be a new directory.
    """
    spark = transactions.sparkSession
    with Scratch(spark) as scratch:
        features, metrics = scratch.store_observing(
            build_price_features(transactions), training_blocks=count_if("is_training")
        )
        scratch.keep(features)

    intercept, weights = 0.0, {}
    if metrics["training_blocks"]:
        label = _log_ratio("actual", "previous")
        training = features.where("is_training").withColumn("label", label)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            training
        )
        model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(vectors)
        intercept = model.intercept
        weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))

    log_change = sum(
        (col(name) * weight for name, weight in weights.items()), lit(intercept)
    )
    clipped_change = greatest(
        least(log_change, lit(MAX_LOG_CHANGE)), lit(-MAX_LOG_CHANGE)
    )
    forecasts = features.where(~col("is_training")).select(
        "block_number",
        "actual",
        "previous",
        (col("previous") * exp(clipped_change)).alias("predicted"),
    )
    test_metrics = forecasts.agg(
        count("*").alias("test_blocks"),
        avg(F.abs(_log_ratio("predicted", "actual"))).alias("test_error"),
        avg(F.abs(_log_ratio("previous", "actual"))).alias(
            "error_of_repeating_previous"
        ),
    )
    report = {
        "intercept": intercept,
        "weights": weights,
        **metrics,
        **test_metrics.first().asDict(),
    }
    write_report(spark, model_dir, report)
    return forecasts


def _log_ratio(numerator: str, denominator: str) -> Column:
    return log(numerator) - log(denominator)


def fit_gas_per_contract(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Fit a least-squares regression of gas on input length for each contract.

    Contracts need at least ``MIN_CALLS`` calls and more than one distinct input length. The fit uses
    standard aggregates over running moments, so a contract's calls are never collected in memory.
    """
    x, y = length("input"), col("gas")
    fits = aggregate_by_contract(
        transactions,
        contracts,
        call_count=count("*"),
        intercept=regr_intercept(y, x),
        slope=regr_slope(y, x),
        r_squared=when(F.min(y) < F.max(y), regr_r2(y, x)),
        lengths_vary=F.min(x) < F.max(x),
    )
    has_sufficient_data = col("lengths_vary") & (col("call_count") >= MIN_CALLS)
    return fits.where(has_sufficient_data).drop("lengths_vary")
