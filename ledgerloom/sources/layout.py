"""Schema definitions for exports with positional fields."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    struct,
    substring_index,
    when,
)

from ledgerloom.functions import fields
from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.operators.ranking import get_latest_values


@dataclass(frozen=True)
class FieldType:
    """The data type and validation rule for a field.

    If a ``required`` field fails validation, the whole line is rejected. An invalid optional
    field is set to null.
    """

    data_type: str
    check: Callable[[Column], Column] | None = None
    required: bool = False

    def read(self, raw: Column) -> Column:
        """Cast a raw field from a well-formed line to its data type."""
        typed = raw if self.data_type == "string" else raw.try_cast(self.data_type)
        return (
            typed
            if self.required or self.check is None
            else when(self.check(raw), typed)
        )


TEXT = FieldType("string")
IDENTIFIER = FieldType("string", lambda raw: raw != "", required=True)
COUNT = FieldType("bigint", fields.is_non_negative, required=True)
VALUE = FieldType(
    AMOUNT_TYPE,
    lambda raw: fields.is_non_negative(raw, fields.VALUE_DIGITS),
    required=True,
)
TIME = FieldType("bigint", lambda raw: fields.is_time(raw, earliest=1), required=True)
OPTIONAL_INTEGER = FieldType("bigint", fields.is_integer)


class Layout:
    """The ordered fields of an export. ``key`` is the name of the record key field."""

    def __init__(self, key: str, kinds: dict[str, FieldType]):
        self.key = key
        self.kinds = kinds

    def text(self, name: str) -> Column:
        """Return a field's raw text. Requires ``with_fields`` to have been applied."""
        return fields.get_field(list(self.kinds).index(name))

    def text_through(self, name: str) -> Column:
        """Return the prefix of ``line`` up to and including the comma after a field.

        If no later field is read, this is equivalent to the full line as a tie-breaker: different
        prefixes sort in the same order as their full lines, and equal ones yield the same values.
        """
        num_fields = list(self.kinds).index(name) + 1
        if num_fields == len(self.kinds):
            return col("line")
        return concat(substring_index("line", ",", num_fields), lit(","))

    def schema(self, *names: str) -> str:
        """Return the DDL schema for the given fields (all fields by default)."""
        return ", ".join(
            f"{name} {self.kinds[name].data_type}" for name in names or self.kinds
        )

    @cached_property
    def has_all_fields(self) -> Column:
        """Whether a line has exactly the declared number of fields."""
        return fields.field_count() == len(self.kinds)

    @cached_property
    def _checks(self) -> dict[str, Column]:
        return {
            f"bad_{name}": field_type.check(self.text(name))
            for name, field_type in self.kinds.items()
            if field_type.required
        }

    @cached_property
    def is_well_formed(self) -> Column:
        """Whether a line has the expected field count and all required fields are valid."""
        return reduce(and_, self._checks.values(), self.has_all_fields)

    @cached_property
    def problem(self) -> Column:
        """The first validation error for a line, or null if it is well-formed."""
        return self.first_failure(self._checks)

    @cached_property
    def typed(self) -> dict[str, Column]:
        """Typed column expressions for a well-formed line, keyed by field name."""
        return {
            name: field_type.read(self.text(name))
            for name, field_type in self.kinds.items()
        }

    @cached_property
    def regular_line(self) -> Column:
        """The line reconstructed from its typed columns, with numbers in canonical form."""
        string_cols = (
            coalesce(col(name).cast("string"), lit("")) for name in self.kinds
        )
        return concat_ws(",", *string_cols)

    def first_failure(self, checks: dict[str, Column]) -> Column:
        """Return ``null_line``, ``field_count``, the first failed check's name, or null."""
        reason = when(col("line").isNull(), "null_line")
        reason = reason.when(~self.has_all_fields, "field_count")
        for name, is_valid in checks.items():
            reason = reason.when(~is_valid, name)
        return reason

    def complete(self, lines: DataFrame) -> DataFrame:
        """Add ``fields`` and keep lines with the expected field count. Values are not validated."""
        return fields.with_fields(lines).where(self.has_all_fields)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Keep well-formed lines and add a typed column per field, without deduplicating."""
        valid_df = fields.with_fields(lines).where(self.is_well_formed)
        return valid_df.withColumns(self.typed).drop("fields")

    def parse_validated(self, lines: DataFrame) -> DataFrame:
        """Like ``parse``, for lines that are already known to be well-formed."""
        return fields.with_fields(lines).withColumns(self.typed).drop("fields")

    def current(self, lines: DataFrame, last_field: str | None = None) -> DataFrame:
        """Return the latest well-formed record for each key, by landing date.

        Ties go to the lexicographically greatest line, so the raw text is shuffled and parsed
        again after deduplication. Set ``last_field`` to exclude later fields from the shuffle
        and the result. ``line_count`` is the number of well-formed lines for the key.
        """
        names = list(self.kinds)
        last_field = last_field or names[-1]
        version = struct("landed_on", self.text_through(last_field).alias("line"))
        latest_df = (
            self.parse(lines)
            .groupBy(self.key)
            .agg(F.max(version).alias("latest"), count("*").alias("line_count"))
            .select("latest.*", "line_count")
        )
        selected_cols = names[: names.index(last_field) + 1]
        return self.parse_validated(latest_df).select(
            *selected_cols, "landed_on", "line_count"
        )

    def current_fields(self, lines: DataFrame, *names: str) -> DataFrame:
        """Like ``current``, but return only the key, the given fields and ``line_count``.

        Avoids shuffling raw lines, but needs a second scan if tied lines conflict. Best suited
        to wide lines with few conflicting ties.
        """
        parsed_df = self.parse(lines)
        return get_latest_values(parsed_df, self.key, names, parsed_df)

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the rows that ``parse`` rejects, with a ``reason`` column."""
        rejected_df = fields.with_fields(lines).where(~self.is_well_formed)
        return rejected_df.withColumn("reason", self.problem).drop("fields")
