"""Parse the contract export: address, bytecode, any number of method IDs, two flags and a block."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    max_by,
    struct,
    substring_index,
    when,
)

from ledgerloom.functions.fields import (
    get_field,
    field_count,
    is_address,
    to_integer,
    with_fields,
)

# Minimum field count of an untruncated line; the method list spans one or more fields.
MIN_FIELDS = 6


def with_contract_address(lines: DataFrame) -> DataFrame:
    """Drop null lines and add the first field as ``address``, without validating it.

    Only the text before the first comma is parsed, skipping the much larger bytecode field.
    """
    non_null_lines = lines.where(col("line").isNotNull())
    return non_null_lines.withColumn("address", substring_index("line", ",", 1))


def well_formed_contracts(lines: DataFrame) -> DataFrame:
    """Return the lines whose first field is a well-formed address."""
    return with_contract_address(lines).where(is_address(col("address")))


def contract_addresses(lines: DataFrame) -> DataFrame:
    """Return one row per distinct contract ``address``."""
    return well_formed_contracts(lines).select("address").distinct()


def _field_from_end(position: int) -> Column:
    return get_field(field_count() - position)


def latest_deployments(lines: DataFrame) -> DataFrame:
    """Return the line count, deployment count and latest deployment details per ``address``.

    Truncated lines are included in the line count but are not treated as deployments.
    """
    is_token = _field_from_end(3)
    is_collectible = _field_from_end(2)
    has_flags = is_token.isin("True", "False") & is_collectible.isin("True", "False")
    block_number = when(
        (field_count() >= MIN_FIELDS) & has_flags, to_integer(_field_from_end(1))
    )
    methods = F.slice("fields", 3, field_count() - 5)
    details = struct(
        (is_token == "True").alias("is_token"),
        (is_collectible == "True").alias("is_collectible"),
        array_size(array_remove(methods, "")).alias("method_count"),
    ).alias("details")
    deployment = when(col("block_number").isNotNull(), struct("line", details))
    return (
        with_fields(well_formed_contracts(lines))
        .withColumn("block_number", block_number)
        .groupBy("address", "block_number")
        .agg(
            count("*").alias("line_count"),
            F.max(deployment)["details"].alias("details"),
        )
        .groupBy("address")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("block_number").alias("deployments"),
            F.max("block_number").alias("block_number"),
            max_by("details", "block_number").alias("details"),
        )
        .select("address", "line_count", "deployments", "block_number", "details.*")
    )
