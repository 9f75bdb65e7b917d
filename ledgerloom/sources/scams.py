"""Parsers for the manually maintained scam list, which has one line per report and address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from ledgerloom.functions.fields import (
    clean_address,
    get_field,
    is_address,
    with_fields,
)

# The 9 fields of a scam line, in order.
FIELDS = (
    "scam_id",
    "name",
    "url",
    "coin",
    "category",
    "subcategory",
    "address",
    "status",
    "description",
)

# A field is either double-quoted, with inner quotes doubled, or contains no quotes or commas.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'


def _field(name: str) -> Column:
    return get_field(FIELDS.index(name))


def parse_listings_naive(lines: DataFrame) -> DataFrame:
    """Add ``scam_id``, ``category``, ``address`` and ``status`` by splitting on every comma.

    No validation is done, so a quoted comma in a name shifts the later fields. Lines that end
    before the address field are dropped.
    """
    columns = {
        name: _field(name) for name in ("scam_id", "category", "address", "status")
    }
    listings = with_fields(lines).withColumns(columns).drop("fields")
    return listings.where(col("address").isNotNull())


def well_formed_listings(lines: DataFrame) -> DataFrame:
    """Return the naively parsed listings that have a status field and a valid address."""
    return parse_listings_naive(lines).where(
        col("status").isNotNull() & is_address(col("address"))
    )


def _unquote(text: Column) -> Column:
    inner = text.substr(lit(2), length(text) - 2)
    return when(text.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        text
    )


def parse_listings_validated(lines: DataFrame) -> DataFrame:
    """Parse every row using CSV quoting rules and normalize its address.

    ``reason`` holds the validation error, or null for a valid line.
    """
    line = col("line")
    line_pattern = (
        rf"\A(?:{QUOTED_FIELD})(?:,(?:{QUOTED_FIELD})){{{len(FIELDS) - 1}}}\z"
    )
    tokens = regexp_extract_all(concat(line, lit(",")), lit(f"({QUOTED_FIELD}),"))
    columns = {
        name: _unquote(_field(name))
        for name in ("scam_id", "name", "category", "status")
    }
    reason = (
        when(line.isNull(), "null_line")
        .when(col("fields").isNull(), "bad_fields")
        .when(~is_address(col("address")), "bad_address")
    )
    return (
        lines.withColumn(
            "fields", explode(array(when(line.rlike(line_pattern), tokens)))
        )
        .withColumns({**columns, "address": clean_address(_unquote(_field("address")))})
        .withColumn("reason", reason)
        .drop("fields")
    )
