"""Split raw lines into fields and parse numbers without raising on malformed input.

Spark's casts accept strings that are invalid in the exports (``7d``, ``nan``, control characters)
and are slow when they fail, so values are validated with a regex before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    repeat,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

from ledgerloom.functions.amounts import (
    AMOUNT_TYPE,
    FRACTION_TYPE,
    FRACTION_SCALE,
    coalesce_zero,
)

# Transaction values are below 10^28 in magnitude; all other numeric fields are below 10^15.
VALUE_DIGITS = 28
FIELD_DIGITS = 15
# A number with this many leading zeros underflows even a double.
MAX_ZEROS = 400

# Unix seconds at the start of 1969 and the end of 2068: the range in which MM-yy is unambiguous.
MIN_UNIX_SECONDS = -31_536_000
MAX_UNIX_SECONDS = 3_124_223_999

NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
ADDRESS_PATTERN = r"\A0x[0-9a-fA-F]{40}\z"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting ``line`` on every comma, including quoted ones.

    The split is wrapped in a single-row generator to block predicate pushdown. As a plain
    projection it would be inlined into every downstream filter and re-evaluated for each.
    """
    return lines.withColumn("fields", explode(array(split("line", ","))))


def get_field(index: int | Column) -> Column:
    """Return the field at the zero-based ``index``, or null if it is out of range."""
    return get("fields", index)


def field_count() -> Column:
    """Return the number of fields: 0 for a null line, 1 for a blank one."""
    return coalesce(array_size("fields"), lit(0))


def _matches_digits_or_pattern(text: Column, digits: int, pattern: str) -> Column:
    """Match plain digits (the common fast path) or ``pattern`` with optional whitespace padding."""
    return text.rlike(rf"\A(?:[0-9]{{1,{digits}}}+|\s*(?:{pattern})\s*)\z")


def is_integer(text: Column, digits: int = FIELD_DIGITS) -> Column:
    """Check whether ``text`` is an optionally signed ASCII integer of magnitude below 10^digits."""
    return _matches_digits_or_pattern(text, digits, rf"[+-]?0*\d{{1,{digits}}}")


def is_non_negative(text: Column, digits: int = FIELD_DIGITS) -> Column:
    """Check whether ``text`` is a non-negative integer, without the cost of a cast."""
    return _matches_digits_or_pattern(text, digits, rf"\+?0*\d{{1,{digits}}}|-0+")


def is_number(text: Column, digits: int = FIELD_DIGITS) -> Column:
    """Check for a number of magnitude below 10^digits, allowing a decimal point and exponent."""
    magnitude = F.abs(text.try_cast("double"))
    limit = float(10**digits)
    # A number just below the limit rounds up to it as a double, but its leading digit is still 9.
    rounds_up_to_limit = (magnitude == limit) & text.rlike(r"\A[^1-9]*9")
    return is_integer(text, digits) | (
        text.rlike(NUMBER_PATTERN) & ((magnitude < limit) | rounds_up_to_limit)
    )


def is_time(text: Column, earliest: int = MIN_UNIX_SECONDS) -> Column:
    """Check whether ``text`` is integer Unix seconds between ``earliest`` and the end of 2068."""
    return is_integer(text) & text.try_cast("bigint").between(
        earliest, MAX_UNIX_SECONDS
    )


def is_address(text: Column) -> Column:
    """Check whether ``text`` is exactly ``0x`` followed by 40 hex digits of either case."""
    return text.rlike(ADDRESS_PATTERN)


def to_integer(text: Column) -> Column:
    """Parse ``text`` as a BIGINT, or return null if it is not a valid integer."""
    return when(is_integer(text), text.try_cast("bigint"))


def to_value(text: Column) -> Column:
    """Parse ``text`` as an exact amount in base units, or return null if not a valid integer."""
    return when(is_integer(text, VALUE_DIGITS), text.try_cast(AMOUNT_TYPE))


def parse_unix_seconds(text: Column) -> Column:
    """Parse ``text`` as Unix seconds, or return null if it is not a valid timestamp."""
    return when(is_time(text), text.try_cast("bigint"))


def normalize_number(text: Column, digits: int = FIELD_DIGITS) -> Column:
    """Normalize ``text`` for ``split_number``, or return null if it is not a valid number.

    Integers are unchanged. Other numbers are rewritten in fixed-point notation: a sign, 28 digits,
    a decimal point and all remaining digits.
    """
    significand = regexp_replace(text, r"\A[^1-9eE]+|[eE][\s\S]*|\D", "")
    scale = length(regexp_extract(text, r"\.(\d*)", 1))
    exponent = coalesce_zero(
        regexp_substr(text, lit(r"(?<=[eE])\S+")).try_cast("double")
    )
    leading_zeros = least(
        VALUE_DIGITS - length(significand) + scale - exponent, lit(MAX_ZEROS)
    )
    padding = repeat(lit("0"), greatest(leading_zeros, lit(0)).cast("int"))
    sign = when(text.rlike(r"\A\s*-"), "-").otherwise("+")
    padded = concat(sign, padding, significand, lit("0" * VALUE_DIGITS))
    fixed_point = overlay(padded, lit("."), VALUE_DIGITS + 2, 0)
    return when(is_integer(text, digits), text).when(
        is_number(text, digits), fixed_point
    )


def split_number(normalized: Column) -> tuple[Column, Column, Column]:
    """Split ``normalize_number`` output into integer, fraction and residual, to sum separately.

    One decimal cannot hold both 38 integer digits and a fraction, so the integer part and the first
    20 decimal places are separate exact decimals, and the residual is a double. All parts are
    truncated toward zero. The fraction and residual are null for integer input.
    """
    sign = substring(normalized, 1, 1)
    point_position = VALUE_DIGITS + 2
    fraction = concat(sign, substring(normalized, point_position, 1 + FRACTION_SCALE))
    residual_digits = substr(normalized, lit(point_position + 1 + FRACTION_SCALE))
    residual = concat(sign, lit("0."), residual_digits, lit(f"e-{FRACTION_SCALE}"))
    return (
        substring_index(normalized, ".", 1).try_cast(AMOUNT_TYPE),
        when(normalized.contains("."), fraction.try_cast(FRACTION_TYPE)),
        when(normalized.contains("."), residual.try_cast("double")),
    )


def clean_address(text: Column) -> Column:
    """Trim surrounding spaces and lowercase the letters used in addresses (A-F and X)."""
    return translate(trim(text), "ABCDEFX", "abcdefx")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, as a compact key for equality checks."""
    return unhex(sha2(text, 256))
