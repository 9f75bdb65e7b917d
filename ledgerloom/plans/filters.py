"""Validation filters for the report jobs.

Jobs validate only the fields they read, so they accept some lines that are not well-formed.
A line that fails a filter is dropped. A line that passes but cannot be aggregated (an amount
like ``1e18`` where integers are summed, or an invalid timestamp) is *fatal*: it is dropped by
default and fails the run in strict mode.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from ledgerloom.functions.fields import (
    FIELD_DIGITS,
    VALUE_DIGITS,
    is_integer,
    is_number,
    is_time,
)
from ledgerloom.sources.blocks import BLOCK
from ledgerloom.sources.layout import Layout
from ledgerloom.sources.transactions import TRANSACTION


class FatalLineError(ValueError):
    """Raised in strict mode when a line passes the filters but cannot be aggregated."""

    def __init__(self, line: str):
        super().__init__(f"fatal transaction line: {line}")
        self.line = line


def _max_digits(field_name: str) -> int:
    return VALUE_DIGITS if field_name == "value" else FIELD_DIGITS


@dataclass(frozen=True)
class LineFilter:
    """Accepts lines with every field of ``layout`` and valid numbers in the ``numeric`` fields."""

    name: str
    layout: Layout
    numeric: tuple[str, ...]

    @cached_property
    def _has_numbers(self) -> Column:
        return reduce(
            and_, (is_number(self.layout.text(n), _max_digits(n)) for n in self.numeric)
        )

    @cached_property
    def has_integers(self) -> Column:
        """Whether all numeric fields are integers."""
        return reduce(
            and_,
            (is_integer(self.layout.text(n), _max_digits(n)) for n in self.numeric),
        )

    @cached_property
    def passes(self) -> Column:
        """Whether a line passes the filter; never null."""
        return self.layout.has_all_fields & self._has_numbers

    @cached_property
    def reason(self) -> Column:
        """The rejection reason: ``null_line``, ``field_count`` or ``bad_number``; null if valid."""
        return self.layout.first_failure({"bad_number": self._has_numbers})


VALUE_FILTER = LineFilter("value", TRANSACTION, ("value",))
GAS_FILTER = LineFilter("gas", TRANSACTION, ("gas", "gas_price"))
WEIGHT_FILTER = LineFilter("weight", BLOCK, ("weight",))
TRANSACTION_FILTERS = (VALUE_FILTER, GAS_FILTER)


def is_fatal(filters: tuple[LineFilter, ...] = TRANSACTION_FILTERS) -> Column:
    """Return whether a transaction line is fatal under any of ``filters``; never null."""
    has_value_and_time = is_number(TRANSACTION.text("value"), VALUE_DIGITS) & is_time(
        TRANSACTION.text("block_timestamp")
    )
    condition = lit(False)
    for line_filter in filters:
        condition |= line_filter.passes & ~(
            line_filter.has_integers & has_value_and_time
        )
    return condition


def require_no_fatal_line(lines: DataFrame, filters: tuple[LineFilter, ...]) -> None:
    """Raise ``FatalLineError`` on a fatal transaction line. The scan stops at the first match."""
    fatal_row = (
        TRANSACTION.complete(lines).where(is_fatal(filters)).select("line").first()
    )
    if fatal_row is not None:
        raise FatalLineError(fatal_row.line)
