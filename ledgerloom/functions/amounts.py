"""Exact arithmetic on amounts, which routinely exceed 64 bits.

Sums use decimals, so they do not depend on task completion order. Amounts are cast to double
only in the final step, when computing a ratio.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log1p, pmod, try_divide

AMOUNT_TYPE = "decimal(38,0)"
FRACTION_SCALE = 20
FRACTION_TYPE = f"decimal(28,{FRACTION_SCALE})"
UNITS_PER_COIN = 10**18


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def exact_sum(column: Column | str) -> Column:
    """Return the sum as a 38-digit integer, or null if there are no non-null values."""
    return F.sum(_to_column(column).cast(AMOUNT_TYPE))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with a zero of the column's type."""
    return coalesce(_to_column(column), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def transaction_fee(
    gas: Column | str = "gas", gas_price: Column | str = "gas_price"
) -> Column:
    """Compute the transaction fee (gas times gas price) in base units."""
    return _to_column(gas).cast(AMOUNT_TYPE) * _to_column(gas_price)


def parts_as_double(
    integer_part: Column | str, fraction: Column | str, residual: Column | str
) -> Column:
    """Combine the summed parts from ``fields.split_number`` into a single double."""
    integer_part = _to_column(integer_part)
    fraction = coalesce_zero(fraction)
    # Parts with opposite signs may cancel, so add them exactly whenever both fit in one decimal.
    exact = integer_part.try_cast("decimal(16,0)") + fraction.try_cast(
        f"decimal(36,{FRACTION_SCALE})"
    )
    approximate = integer_part.cast("double") + fraction.cast("double")
    return coalesce(exact.cast("double"), approximate) + coalesce_zero(residual)


def parts_descending(
    integer_part: Column | str, fraction: Column | str, residual: Column | str
) -> list[Column]:
    """Return full-precision descending sort keys for summed ``fields.split_number`` parts."""
    carry = coalesce_zero(residual).cast(FRACTION_TYPE)
    fraction = coalesce_zero(fraction).cast(f"decimal(36,{FRACTION_SCALE})") + carry
    sort_keys = (
        _to_column(integer_part) + floor(fraction),
        pmod(fraction, 1),
        coalesce_zero(residual) - carry,
    )
    return [key.desc() for key in sort_keys]


def log_coins(value: Column | str) -> Column:
    """Convert an amount in base units to ln(1 + coins), for comparing magnitudes."""
    return log1p(_to_column(value).cast("double") / float(UNITS_PER_COIN))
