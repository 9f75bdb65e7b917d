"""Measures and lookup tables derived from the export lines for use in the reports.

Reports apply different validation rules, so a measure is null on lines that do not qualify for
it. Every measure can be re-aggregated, so a report gives the same result on line-level and
pre-aggregated input. This lets any number of reports share one scan.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.functions.dates import utc_month
from ledgerloom.functions.fields import (
    VALUE_DIGITS,
    is_integer,
    is_time,
    split_number,
    parse_unix_seconds,
    to_value,
    normalize_number,
)
from ledgerloom.operators.skew import with_membership
from ledgerloom.plans.filters import GAS_FILTER
from ledgerloom.sources.contracts import with_contract_address
from ledgerloom.sources.scams import parse_listings_naive
from ledgerloom.sources.transactions import TRANSACTION

GROUP_KEYS = ("to_address", "month_start")

# For lines with an integer value: line count and value.
INTEGER_VALUE_MEASURES = ("value_lines", "value")
# For lines with any numeric value: the value, split into parts to preserve precision.
ANY_VALUE_MEASURES = ("whole_value", "fractional_value", "rest_of_value")
# For lines with integer gas and gas price: line count, gas and gas price.
GAS_MEASURES = ("gas_lines", "gas", "gas_price")
# For gas lines that also have a timestamp and a numeric value: a struct of sort keys and line.
EARLIEST = "earliest"

MEASURES = (*INTEGER_VALUE_MEASURES, *ANY_VALUE_MEASURES, *GAS_MEASURES, EARLIEST)


def line_measures(transaction_lines: DataFrame) -> DataFrame:
    """Return keys and measures per 15-field line. A bad timestamp gives a null ``month_start``."""
    parsed, measures = _build_measure_expressions()
    return TRANSACTION.complete(transaction_lines).withColumns(parsed).select(measures)


@cache
def _build_measure_expressions() -> tuple[dict[str, Column], list[Column]]:
    """Build the shared parsed columns and the key and measure expressions derived from them."""
    text = TRANSACTION.text
    parsed = {
        "seconds": parse_unix_seconds(text("block_timestamp")),
        "value": to_value(text("value")),
        "number": normalize_number(text("value"), VALUE_DIGITS),
        "has_gas": GAS_FILTER.has_integers,
    }
    has_gas = col("has_gas")
    is_complete = has_gas & col("seconds").isNotNull() & col("number").isNotNull()
    sortable_line = struct(
        "seconds",
        text("hash").alias("hash"),
        text("nonce").alias("nonce"),
        TRANSACTION.text_through("gas").alias("line"),
    )
    return parsed, [
        text("to_address").alias("to_address"),
        utc_month("seconds").alias("month_start"),
        when(col("value").isNotNull(), 1).alias("value_lines"),
        col("value"),
        *(
            part.alias(name)
            for part, name in zip(split_number(col("number")), ANY_VALUE_MEASURES)
        ),
        when(has_gas, 1).alias("gas_lines"),
        when(has_gas, text("gas").try_cast("bigint")).cast(AMOUNT_TYPE).alias("gas"),
        when(has_gas, text("gas_price").try_cast("bigint"))
        .cast(AMOUNT_TYPE)
        .alias("gas_price"),
        when(is_complete, sortable_line).alias(EARLIEST),
    ]


def _aggregate_measure(measure: str) -> Column:
    return (F.min if measure == EARLIEST else F.sum)(measure).alias(measure)


def roll_up(measures: DataFrame, columns: Collection[str]) -> DataFrame:
    """Group by the keys in ``columns`` and aggregate the measures in ``columns``."""
    keys = [key for key in GROUP_KEYS if key in columns]
    return measures.groupBy(*keys).agg(
        *(_aggregate_measure(name) for name in MEASURES if name in columns)
    )


def mask_other_recipients(measures: DataFrame, addresses: DataFrame) -> DataFrame:
    """Null out recipients that are not in ``addresses`` so they aggregate as a single key."""
    flagged = with_membership(measures, "to_address", addresses, "is_named")
    cols_to_mask = {"to_address", EARLIEST}.intersection(measures.columns)
    return flagged.withColumns({c: when(col("is_named"), col(c)) for c in cols_to_mask})


def contract_listings(contract_lines: DataFrame) -> DataFrame:
    """Count the ``listings`` per ``to_address`` in the contract export."""
    by_address = with_contract_address(contract_lines).groupBy(
        col("address").alias("to_address")
    )
    return by_address.agg(count("*").alias("listings"))


def scam_listings(scam_lines: DataFrame) -> DataFrame:
    """Parse ``to_address``, ``scam_id`` and ``category`` from each line of the scam list."""
    listings = parse_listings_naive(scam_lines)
    return listings.select(col("address").alias("to_address"), "scam_id", "category")


def dated_values(transaction_lines: DataFrame) -> DataFrame:
    """Return the lines valid for monthly activity, with ``month_start`` and ``value`` added."""
    value = TRANSACTION.text("value")
    seconds = TRANSACTION.text("block_timestamp")
    return (
        TRANSACTION.complete(transaction_lines)
        .where(is_integer(value, VALUE_DIGITS) & is_time(seconds))
        .withColumn("month_start", utc_month(seconds.try_cast("bigint")))
        .withColumn("value", value.try_cast(AMOUNT_TYPE))
        .drop("fields")
    )
