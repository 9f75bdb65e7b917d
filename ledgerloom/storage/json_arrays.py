"""Read and write chart data as a single file containing a JSON array of arrays.

Plotting tools load the entire file, so use this only for small final results, such as monthly
aggregates or a top ten. Use JSON Lines or a table for anything larger.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from ledgerloom.storage import files


def _encode(column: Column, data_type: DataType) -> Column:
    """Serialize a column to JSON, encoding structs as arrays of their fields."""
    if isinstance(data_type, StructType):
        items = (_encode(column[field.name], field.dataType) for field in data_type)
        return concat(lit("["), concat_ws(", ", *items), lit("]"))
    json_array = to_json(array(column))
    return json_array.substr(lit(2), length(json_array) - 2)


def _parse_array_items(text: Column) -> Column:
    """Parse a JSON array into strings to preserve the precision of large numbers."""
    return from_json(text, "array<string>", {"mode": "FAILFAST"})


def _decode(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StructType):
        return text.cast(data_type)
    items = _parse_array_items(text)
    return struct(
        *(
            _decode(get(items, index), field.dataType).alias(field.name)
            for index, field in enumerate(data_type)
        )
    )


def write_json_array(
    rows: DataFrame,
    path: str,
    items: Sequence[Column | str],
    order: Sequence[Column | str],
) -> None:
    """Write each row's ``items`` to a JSON array file, sorted ascending by ``order``.

    Entries are streamed one per line, and the file is published atomically. ``path`` must not
    already exist.
    """
    spark = rows.sparkSession
    header, body, footer = range(3)
    entries = rows.select(struct(*items).alias("entry"), struct(*order).alias("order"))
    encoded = _encode(col("entry"), entries.schema["entry"].dataType)
    brackets = stack(lit(2), lit(header), lit("["), lit(footer), lit("]"))
    lines = (
        entries.select(lit(body).alias("part"), encoded.alias("text"), "order")
        .unionByName(
            spark.range(1, numPartitions=1).select(brackets.alias("part", "text")),
            allowMissingColumns=True,
        )
        .repartition(1)
        .sortWithinPartitions("part", "order")
    )
    needs_comma = (col("part") == body) & (col("line_no") > 1)
    output_df = lines.withColumn("line_no", monotonically_increasing_id()).select(
        concat(when(needs_comma, ",").otherwise(""), "text")
    )
    staging_dir = files.ManagedFolder(spark, posixpath.dirname(path) or ".", "_draft")
    try:
        output_df.write.text(staging_dir.path)
        files.move(
            spark, files.last_glob_match(spark, f"{staging_dir.path}/part-*"), path
        )
    finally:
        staging_dir.remove()


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON array file, applying ``schema`` by position. Nested arrays map to structs."""
    entries = spark.read.text(path, wholetext=True).select(
        explode(_parse_array_items(col("value"))).alias("entry")
    )
    row = _decode(col("entry"), StructType.fromDDL(schema))
    return entries.select(row.alias("row")).select("row.*")
