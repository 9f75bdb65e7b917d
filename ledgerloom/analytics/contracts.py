"""Contract analytics: usage, senders and gas costs.

``contracts`` is a table of distinct addresses. Transactions are pre-aggregated to avoid join skew,
so even the busiest contract contributes only a few rows to each join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    length,
    lit,
    substring,
    when,
)

from ledgerloom.functions.amounts import (
    exact_sum,
    transaction_fee,
    coalesce_zero,
    safe_divide,
)
from ledgerloom.functions.dates import utc_day, utc_month
from ledgerloom.functions.fields import digest, get_field, field_count, with_fields
from ledgerloom.operators.ranking import LEADERBOARD_SIZE, latest_by_landing, top_n
from ledgerloom.operators.running import with_running
from ledgerloom.operators.similarity import similar_pairs
from ledgerloom.operators.skew import semi_join, skew_join
from ledgerloom.sources.contracts import MIN_FIELDS, well_formed_contracts
from ledgerloom.storage.scratch import materialize

METHOD_ID_PATTERN = r"\A0x[0-9a-fA-F]{8}\z"
METHOD_ID_LENGTH = 10


def aggregate_by_contract(
    transactions: DataFrame, contracts: DataFrame, *keys: Column, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over transactions, grouped by contract ``address`` and ``keys``."""
    totals = transactions.groupBy(col("to_address").alias("address"), *keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    if keys:
        return semi_join(totals, "address", contracts)
    return totals.join(contracts, "address", "left_semi")


def compute_top_contract_gas_totals(
    transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute call counts, gas and fees for the top ten contracts by value received."""
    totals = aggregate_by_contract(
        transactions,
        contracts,
        txn_count=count("*"),
        total_value=exact_sum("value"),
        total_gas=exact_sum("gas"),
        avg_gas=safe_divide(exact_sum("gas"), count("*")),
        total_fee=exact_sum(transaction_fee()),
    )
    return top_n(totals, desc("total_value"), "address")


def compute_top_contract_monthly_gas(
    transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compare the monthly mean gas of the top ten contracts by value with that of all contracts."""
    monthly_totals = materialize(
        aggregate_by_contract(
            transactions,
            contracts,
            utc_month().alias("month_start"),
            txn_count=count("*"),
            value=exact_sum("value"),
            gas=exact_sum("gas"),
        )
    )
    received_totals = monthly_totals.groupBy("address").agg(
        F.sum("value").alias("total_value")
    )
    top_contracts = top_n(received_totals, desc("total_value"), "address")
    overall_averages = monthly_totals.groupBy("month_start").agg(
        safe_divide(F.sum("gas"), F.sum("txn_count")).alias("overall_avg_gas")
    )
    avg_gas = safe_divide("gas", "txn_count")
    # Both broadcast tables are small: ten addresses, and one row per month.
    return (
        monthly_totals.join(broadcast(top_contracts), "address", "left_semi")
        .join(broadcast(overall_averages), "month_start")
        .select(
            "address",
            "month_start",
            "txn_count",
            avg_gas.alias("avg_gas"),
            "overall_avg_gas",
            safe_divide(avg_gas, "overall_avg_gas").alias("gas_ratio"),
        )
    )


def _rank_by_value(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``rank`` by ``total_value`` in each group, ``value_before`` and ``value_overall``."""
    ranked = with_running(
        totals,
        group_cols,
        [desc("total_value"), "address"],
        contracts=(F.sum, lit(1)),
        value=(F.sum, col("total_value")),
    )
    return ranked.withColumn("rank", coalesce_zero("contracts_before") + 1)


def get_monthly_top_contracts(
    transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each month's top ten contracts by value, with their share and prior-month rank."""
    monthly_totals = aggregate_by_contract(
        transactions,
        contracts,
        utc_month().alias("month_start"),
        total_value=exact_sum("value"),
    )
    ranked = _rank_by_value(monthly_totals, "month_start")
    previous_ranks = ranked.select(
        add_months("month_start", 1).alias("month_start"),
        "address",
        col("rank").alias("previous_rank"),
    )
    return (
        ranked.where(col("rank") <= LEADERBOARD_SIZE)
        .join(previous_ranks, ["month_start", "address"], "left")
        .select(
            "month_start",
            col("rank").cast("int"),
            "address",
            "total_value",
            safe_divide("total_value", "value_overall").alias("share"),
            "previous_rank",
        )
    )


def rank_contracts_by_value(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rank all contracts, including inactive ones, by value received, with cumulative share."""
    received_totals = transactions.groupBy(col("to_address").alias("address")).agg(
        count("*").alias("txn_count"),
        count_distinct("from_address").alias("sender_count"),
        exact_sum("value").alias("total_value"),
        utc_day(F.max("block_timestamp")).alias("last_call_on"),
    )
    metrics = {
        name: coalesce_zero(name)
        for name in ("txn_count", "sender_count", "total_value")
    }
    totals = contracts.join(received_totals, "address", "left").withColumns(metrics)
    cumulative_value = coalesce_zero("value_before") + col("total_value")
    return _rank_by_value(totals).select(
        "address",
        "rank",
        *metrics,
        "last_call_on",
        safe_divide(cumulative_value, "value_overall").alias("cumulative_share"),
    )


def aggregate_gas_by_method(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate gas by contract and method. Calls without a method id are grouped as ``none``."""
    method_id = substring("input", 1, METHOD_ID_LENGTH)
    method = when(method_id.rlike(METHOD_ID_PATTERN), method_id).otherwise("none")
    method_totals = materialize(
        aggregate_by_contract(
            transactions,
            contracts,
            method.alias("method"),
            call_count=count("*"),
            total_gas=exact_sum("gas"),
            max_gas=F.max("gas"),
        )
    )
    contract_totals = method_totals.groupBy("address").agg(
        F.sum("total_gas").alias("contract_gas")
    )
    return skew_join(method_totals, contract_totals, "address").select(
        *method_totals.columns,
        safe_divide("total_gas", "contract_gas").alias("gas_share"),
    )


def aggregate_activity_by_contract_type(
    transactions: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Aggregate monthly calls, value and gas for tokens, collectibles and other contracts.

    ``deployments`` is the contract registry. A contract with only truncated records is ``unknown``.
    """
    contract_type = (
        when(col("is_token").isNull(), "unknown")
        .when(col("is_token"), "token")
        .when(col("is_collectible"), "collectible")
        .otherwise("other")
    )
    monthly_totals = transactions.groupBy(
        col("to_address").alias("address"), utc_month().alias("month_start")
    ).agg(
        count("*").alias("txn_count"),
        exact_sum("value").alias("total_value"),
        exact_sum("gas").alias("total_gas"),
    )
    return (
        skew_join(
            monthly_totals,
            deployments.select("address", contract_type.alias("kind")),
            "address",
        )
        .groupBy("month_start", "kind")
        .agg(
            count("*").alias("active_contracts"),
            *(
                F.sum(name).alias(name)
                for name in ("txn_count", "total_value", "total_gas")
            ),
        )
    )


def aggregate_by_bytecode(
    transactions: DataFrame, contract_lines: DataFrame
) -> DataFrame:
    """Aggregate transactions to each group of two or more contracts with equal latest bytecode."""
    latest_records = (
        with_fields(well_formed_contracts(contract_lines))
        .where(field_count() >= MIN_FIELDS)
        .groupBy("address")
        .agg(latest_by_landing()["line"].alias("line"))
    )
    bytecode = get_field(1)
    bytecode_hashes = (
        with_fields(latest_records)
        .where(~bytecode.isin("", "0x"))
        .select(
            "address",
            digest(bytecode).alias("code"),
            length(bytecode).alias("code_length"),
        )
    )
    received_totals = transactions.groupBy(col("to_address").alias("address")).agg(
        count("*").alias("txn_count"), exact_sum("value").alias("value")
    )
    return (
        bytecode_hashes.join(received_totals, "address", "left")
        .groupBy("code")
        .agg(
            F.min("address").alias("family"),
            count("*").alias("contract_count"),
            F.max("code_length").alias("code_length"),
            coalesce_zero(F.sum("txn_count")).alias("txn_count"),
            coalesce_zero(F.sum("value")).alias("total_value"),
        )
        .where(col("contract_count") > 1)
        .drop("code")
    )


def compute_sender_overlap(
    transactions: DataFrame,
    contracts: DataFrame,
    threshold: Fraction = Fraction(1, 5),
    min_shared: int = 2,
) -> DataFrame:
    """Find pairs of contracts with overlapping sender sets.

    A pair needs at least ``min_shared`` common senders and a Jaccard similarity of at least
    ``threshold``.
    """
    senders = transactions.select("to_address", "from_address").distinct()
    contract_senders = semi_join(senders, "to_address", contracts).toDF(
        "set_id", "member"
    )
    pairs = similar_pairs(contract_senders, threshold, min_shared)
    return pairs.toDF("address_a", "address_b", "shared_senders", "similarity")
