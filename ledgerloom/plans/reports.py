"""The nine reports, implemented as DataFrame transformations.

``measures`` (line-level or pre-aggregated), ``contracts`` and ``scams`` come from
``plans.measures``. Lines are not deduplicated, and addresses are matched as exact strings.
Transactions are aggregated by address, or by address and month, before any join, so hot
addresses do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ledgerloom.functions.amounts import (
    exact_sum,
    parts_as_double,
    parts_descending,
    safe_divide,
)
from ledgerloom.functions.dates import month_label, utc_month
from ledgerloom.functions.fields import (
    VALUE_DIGITS,
    split_number,
    with_fields,
    normalize_number,
)
from ledgerloom.operators.ranking import top_n
from ledgerloom.operators.skew import skew_join
from ledgerloom.plans.filters import WEIGHT_FILTER
from ledgerloom.plans.measures import (
    ANY_VALUE_MEASURES,
    EARLIEST,
    GAS_MEASURES,
    INTEGER_VALUE_MEASURES,
    roll_up,
)
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.transactions import TRANSACTION

# Grouping keys and measures for the reports' base aggregations.
VALUE_BY_MONTH = ("month_start", *INTEGER_VALUE_MEASURES)
VALUE_BY_ADDRESS = ("to_address", *ANY_VALUE_MEASURES)
VALUE_BY_ADDRESS_AND_MONTH = ("to_address", *VALUE_BY_MONTH)
GAS_BY_MONTH = ("month_start", *GAS_MEASURES)
GAS_BY_ADDRESS_AND_MONTH = ("to_address", *GAS_BY_MONTH)
EARLIEST_BY_ADDRESS = ("to_address", EARLIEST)


def _counted(measures: DataFrame, columns: tuple[str, ...], measure: str) -> DataFrame:
    """Aggregate ``measures``, dropping groups with a null ``measure`` or a null month key."""
    totals = roll_up(measures, columns).where(col(measure).isNotNull())
    return (
        totals.where(col("month_start").isNotNull())
        if "month_start" in columns
        else totals
    )


def _count_listings(scams: DataFrame, *columns: str) -> DataFrame:
    """Count scam ``listings`` grouped by ``to_address`` and ``columns``."""
    return scams.groupBy("to_address", *columns).agg(count("*").alias("listings"))


def txn_count_by_month(measures: DataFrame) -> DataFrame:
    """Return ``txn_count`` per ``month`` for lines with an integer value and a valid timestamp."""
    monthly = _counted(measures, VALUE_BY_MONTH, "value_lines")
    return monthly.select(
        month_label().alias("month"), col("value_lines").alias("txn_count")
    )


def avg_value_by_month(measures: DataFrame) -> DataFrame:
    """Return ``avg_value`` per ``month`` for lines with an integer value and a valid timestamp."""
    return _counted(measures, VALUE_BY_MONTH, "value_lines").select(
        month_label().alias("month"),
        safe_divide("value", "value_lines").alias("avg_value"),
    )


def top_contracts_by_value(measures: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the top ten contracts by value received: ``rank``, ``address``, ``total_value``."""
    address_totals = _counted(measures, VALUE_BY_ADDRESS, "whole_value")
    contract_totals = address_totals.join(contracts, "to_address", "left_semi")
    return top_n(
        contract_totals, *parts_descending(*ANY_VALUE_MEASURES), "to_address"
    ).select(
        "rank",
        col("to_address").alias("address"),
        parts_as_double(*ANY_VALUE_MEASURES).alias("total_value"),
    )


def top_miners(block_lines: DataFrame) -> DataFrame:
    """Return the top ten miners by total block weight: ``rank``, ``miner``, ``total_weight``."""
    parts = dict(zip(("whole", "fraction", "rest"), split_number(col("weight"))))
    miner_totals = (
        with_fields(block_lines)
        .where(WEIGHT_FILTER.passes)
        .withColumn("weight", normalize_number(BLOCK.text("weight")))
        .groupBy(BLOCK.text("miner").alias("miner"))
        .agg(*(F.sum(part).alias(name) for name, part in parts.items()))
    )
    return top_n(miner_totals, *parts_descending(*parts), "miner").select(
        "rank", "miner", parts_as_double(*parts).alias("total_weight")
    )


def avg_gas_price_by_month(measures: DataFrame) -> DataFrame:
    """Return ``avg_gas_price`` per ``month`` for lines with integer gas fields and a timestamp."""
    return _counted(measures, GAS_BY_MONTH, "gas_lines").select(
        month_label().alias("month"),
        safe_divide("gas_price", "gas_lines").alias("avg_gas_price"),
    )


def avg_gas_by_month_for_contracts(
    measures: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return ``avg_gas`` of contract calls per ``month``, weighted by contract listing count."""
    gas_totals = _counted(measures, GAS_BY_ADDRESS_AND_MONTH, "gas_lines")
    listings = col("listings")
    weighted_avg = safe_divide(
        exact_sum(col("gas") * listings), exact_sum(col("gas_lines") * listings)
    )
    return (
        gas_totals.join(contracts, "to_address")
        .groupBy("month_start")
        .agg(weighted_avg.alias("avg_gas"))
        .select(month_label().alias("month"), "avg_gas")
    )


def top_contracts_single_txn(measures: DataFrame, contracts: DataFrame) -> DataFrame:
    """Take each contract's earliest transaction and return the top ten by value.

    Each row holds the address, value, gas and month of a single transaction. For totals, see
    ``analytics.contracts.compute_top_contract_gas_totals``.
    """
    earliest_by_address = _counted(measures, EARLIEST_BY_ADDRESS, EARLIEST)
    earliest_by_contract = earliest_by_address.join(
        contracts, "to_address", "left_semi"
    )
    first_calls = with_fields(
        earliest_by_contract.select("to_address", f"{EARLIEST}.*")
    ).select(
        col("to_address").alias("address"),
        TRANSACTION.text("value").cast("double").alias("value"),
        TRANSACTION.text("gas").cast("double").alias("gas"),
        month_label(utc_month("seconds")).alias("month"),
        normalize_number(TRANSACTION.text("value"), VALUE_DIGITS).alias("number"),
    )
    parts = dict(zip(ANY_VALUE_MEASURES, split_number(col("number"))))
    top_calls = top_n(
        first_calls.withColumns(parts), *parts_descending(*parts), "address"
    )
    return top_calls.select("address", "value", "gas", "month")


def top_scams_by_value(measures: DataFrame, scams: DataFrame) -> DataFrame:
    """Return the top ten scams by value received: ``scam_id``, ``category``, ``total_value``.

    A transaction is counted once per scam listing that matches its recipient.
    """
    dated_measures = measures.where(col("month_start").isNotNull())
    address_totals = _counted(dated_measures, ("to_address", "value"), "value")
    scam_totals = (
        skew_join(
            _count_listings(scams, "scam_id", "category"), address_totals, "to_address"
        )
        .groupBy("scam_id", "category")
        .agg(exact_sum(col("value") * col("listings")).alias("total_value"))
    )
    return top_n(scam_totals, desc("total_value"), "scam_id", "category").drop("rank")


def scam_value_by_month(measures: DataFrame, scams: DataFrame) -> DataFrame:
    """Return scam ``total_value`` by ``month`` and ``category``, counted once per listing."""
    monthly_totals = _counted(measures, VALUE_BY_ADDRESS_AND_MONTH, "value")
    return (
        skew_join(monthly_totals, _count_listings(scams, "category"), "to_address")
        .groupBy("month_start", "category")
        .agg(exact_sum(col("value") * col("listings")).alias("total_value"))
        .select(month_label().alias("month"), "category", "total_value")
    )
