"""Export results as JSON arrays for plotting tools, and read them back as typed series.

Stored results format months as ``MM-yy``, which does not sort chronologically, so each reader
parses them into dates. Rendering is left to the plotting tool.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    count,
    get,
    lit,
    negative,
    row_number,
    split,
    struct,
    when,
)

from ledgerloom.functions.amounts import exact_sum
from ledgerloom.functions.dates import month_label, parse_month_label
from ledgerloom.session import run_concurrently
from ledgerloom.storage.json_arrays import read_json_array, write_json_array

# Schema of the entries in each result's JSON array.
ENTRY_SCHEMAS = {
    "numtransactions": "month string, y bigint",
    "averagetransactions": "month string, y double",
    "top10contracts": "address string, total_value double",
    "activeminers": "miner string, total_weight double",
    "gasprice": "month string, y double",
    "gasused": "month string, y double",
    "top10gasused": "address string, value double, gas_used double, month string",
    "scamvalues": "scam struct<scam_id: string, category: string>, total_value decimal(38,0)",
    "scamsovertime": "month_and_category string, total_value decimal(38,0)",
}
MONTHLY_RESULTS = ("numtransactions", "averagetransactions", "gasprice", "gasused")
LEADERBOARDS = ("top10contracts", "activeminers", "scamvalues")
KEY_SEPARATOR = ":"

# Scam categories that get their own pivot column, mapped to the column name.
CATEGORY_COLUMNS = {
    "Phishing": "phishing",
    "Giveaway": "giveaway",
    "Ponzi": "ponzi",
    "Fake Sale": "fake_sale",
    "Impersonation": "impersonation",
}


def _entry_layout(name: str, df: DataFrame) -> tuple[list, list]:
    """Return a result's output columns and sort order, either by rank or chronological."""
    if name == "scamvalues":
        scam = struct("scam_id", "category")
        return [scam, "total_value"], [negative("total_value"), scam]
    if name == "scamsovertime":
        key = concat_ws(KEY_SEPARATOR, "month", "category")
        return [key, "total_value"], [parse_month_label("month"), "category"]
    if name == "top10gasused":
        return df.columns, [negative("value"), "address"]
    if name in MONTHLY_RESULTS:
        return df.columns, [parse_month_label("month")]
    return df.drop("rank").columns, ["rank"]


def export_results(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each result as a JSON array of arrays to a new file, ``<folder>/<name>.txt``."""
    write_tasks = [
        partial(write_json_array, df, f"{folder}/{name}.txt", *_entry_layout(name, df))
        for name, df in results.items()
    ]
    run_concurrently(spark, write_tasks)


def read_entries(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a result's JSON array from ``<folder>/<name>.txt``, which may be produced externally."""
    return read_json_array(spark, f"{folder}/{name}.txt", ENTRY_SCHEMAS[name])


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four monthly results as ``result``, ``month_start``, ``y`` and ``row_no``.

    ``row_no`` is chronological within each result. Gas used is truncated to whole units.
    """

    def read_series(name: str) -> DataFrame:
        y = col("y").cast("bigint") if name == "gasused" else col("y")
        return read_entries(spark, folder, name).select(
            lit(name).alias("result"),
            parse_month_label("month").alias("month_start"),
            y.cast("double").alias("y"),
        )

    month_window = Window.partitionBy("result").orderBy("month_start")
    points = reduce(DataFrame.union, map(read_series, MONTHLY_RESULTS))
    return points.withColumn("row_no", row_number().over(month_window))


def top_gas_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ten ``top10gasused`` entries with ``month_start`` and a chronological ``row_no``."""
    entries = read_entries(spark, folder, "top10gasused")
    parsed = entries.withColumn("month_start", parse_month_label("month")).drop("month")
    return parsed.withColumn(
        "row_no", row_number().over(Window.orderBy("month_start", "address"))
    )


def leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Read top contracts, miners and scams as ``result``, ``item``, ``category`` and ``total``."""

    def read_leaderboard(
        name: str, item_col: str, category: Column, total_col: str
    ) -> DataFrame:
        return read_entries(spark, folder, name).select(
            lit(name).alias("result"),
            col(item_col).alias("item"),
            category.alias("category"),
            col(total_col).cast("double").alias("total"),
        )

    return (
        read_leaderboard("top10contracts", "address", lit(None), "total_value")
        .union(read_leaderboard("activeminers", "miner", lit(None), "total_weight"))
        .union(
            read_leaderboard(
                "scamvalues", "scam.scam_id", col("scam.category"), "total_value"
            )
        )
    )


def scam_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``scamsovertime`` as ``month_start``, ``category`` and ``total_value``.

    Keys are split on every colon, so ``Phishing:Mobile`` is read as ``Phishing``.
    """
    key_parts = split("month_and_category", KEY_SEPARATOR)
    return read_entries(spark, folder, "scamsovertime").select(
        parse_month_label(get(key_parts, 0)).alias("month_start"),
        get(key_parts, 1).alias("category"),
        "total_value",
    )


def pivot_by_category(
    series: DataFrame,
    columns: Mapping[str, str] = CATEGORY_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Pivot a ``scam_series`` to one row per month, with a column per category plus ``other``.

    Cells without entries are null. Entries with the same month and category are summed, and
    ``collisions`` counts the duplicates merged in each month.
    With ``strict``, duplicates raise an error instead.
    """
    category = col("category")
    conditions = {name: category == label for label, name in columns.items()}
    conditions["other"] = category.isNull() | ~category.isin(*columns)
    totals = series.groupBy("month_start", "category").agg(
        exact_sum("total_value").alias("value"), (count("*") - 1).alias("collisions")
    )
    if strict:
        message = concat_ws(" ", lit("several entries for"), month_label(), category)
        totals = totals.where(assert_true(col("collisions") == 0, message).isNull())
    return totals.groupBy("month_start").agg(
        *(
            F.sum(when(condition, col("value"))).cast("double").alias(name)
            for name, condition in conditions.items()
        ),
        F.sum("collisions").alias("collisions"),
    )
