"""Analytics queries over a landing archive."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import (
    activity,
    addresses,
    contracts,
    gas,
    mining,
    network,
    scams,
)
from ledgerloom.sources.archive import CONTRACT_LINES, SCAM_LINES, Archive
from ledgerloom.sources.contracts import latest_deployments


def top_contracts_gas_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute total gas and fees for the top ten contracts by value received."""
    archive = Archive(spark, archive_dir)
    return contracts.compute_top_contract_gas_totals(
        archive.transactions(), archive.contracts()
    )


def top_contracts_gas_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare the monthly gas usage of the top ten contracts with the rest."""
    archive = Archive(spark, archive_dir)
    return contracts.compute_top_contract_monthly_gas(
        archive.transactions(), archive.contracts()
    )


def monthly_top_contracts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top ten contracts per month, with their share and previous rank."""
    archive = Archive(spark, archive_dir)
    return contracts.get_monthly_top_contracts(
        archive.transactions(), archive.contracts()
    )


def contract_value_ranking(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank all contracts by value received and compute the cumulative share."""
    archive = Archive(spark, archive_dir)
    return contracts.rank_contracts_by_value(
        archive.transactions(), archive.contracts()
    )


def contract_method_gas(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate gas by contract and method."""
    archive = Archive(spark, archive_dir)
    return contracts.aggregate_gas_by_method(
        archive.transactions(), archive.contracts()
    )


def contract_kind_activity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate monthly calls by contract type: token, collectible or other."""
    archive = Archive(spark, archive_dir)
    deployments = latest_deployments(archive.lines(CONTRACT_LINES))
    return contracts.aggregate_activity_by_contract_type(
        archive.transactions(), deployments
    )


def contract_code_families(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate incoming transactions across contracts with identical bytecode."""
    archive = Archive(spark, archive_dir)
    return contracts.aggregate_by_bytecode(
        archive.transactions(), archive.lines(CONTRACT_LINES)
    )


def contract_audience_overlap(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find pairs of contracts with high sender overlap."""
    archive = Archive(spark, archive_dir)
    return contracts.compute_sender_overlap(archive.transactions(), archive.contracts())


def gas_price_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute exact gas price percentiles per month."""
    return gas.compute_price_percentiles(Archive(spark, archive_dir).transactions())


def gas_price_spikes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find days with gas price spikes, along with each day's top recipient by gas."""
    return gas.find_price_spikes(Archive(spark, archive_dir).transactions())


def gas_overpayments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find transactions with a much higher gas price than the rest of their block."""
    return gas.find_overpayments(
        Archive(spark, archive_dir).current_transactions(through="gas_price")
    )


def gas_price_by_block_fullness(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute monthly gas prices by block utilization."""
    archive = Archive(spark, archive_dir)
    transactions = archive.current_transactions(through="gas_price")
    blocks = archive.current_blocks("block_timestamp", "gas_limit", "gas_used")
    return gas.compute_price_by_block_utilization(blocks, transactions)


def fee_split_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Break down monthly fees into base fees and priority fees."""
    archive = Archive(spark, archive_dir)
    transactions = archive.current_transactions(through="gas_price")
    return gas.compute_fee_breakdown(
        archive.current_blocks("block_timestamp", "base_fee"), transactions
    )


def transaction_mix_rollup(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count contract creations, calls and plain transfers by month and year, with all subtotals."""
    archive = Archive(spark, archive_dir)
    return activity.count_transactions_by_type(
        archive.transactions(), archive.contracts()
    )


def daily_activity_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute gap-filled daily activity with a moving average and a running total."""
    return activity.compute_daily_trend(Archive(spark, archive_dir).transactions())


def sender_cohort_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new senders."""
    return activity.compute_cohort_retention(Archive(spark, archive_dir).transactions())


def sender_reactivations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find senders that reactivate after six months of inactivity, and the value they then send."""
    return activity.find_reactivations(
        Archive(spark, archive_dir).current_transactions()
    )


def income_inequality_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure income inequality across recipients per month."""
    return activity.compute_income_inequality(Archive(spark, archive_dir).payments())


def address_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize outgoing payments, incoming payments and counterparties per address."""
    return addresses.summary(Archive(spark, archive_dir).payments())


def address_daily_balance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each address's end-of-day balance for every day it was active."""
    return addresses.compute_daily_balances(
        Archive(spark, archive_dir).current_transactions()
    )


def round_trip_payments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find payments returned in the same amount within a week, a sign of wash trading."""
    return addresses.find_returned_payments(Archive(spark, archive_dir).payments())


def pass_through_payments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find payments forwarded almost in full within a day, a sign of money laundering."""
    return addresses.find_forwarded_payments(Archive(spark, archive_dir).payments())


def miner_concentration(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure miner concentration per month."""
    blocks = Archive(spark, archive_dir).current_blocks(
        "block_timestamp", "miner", "weight"
    )
    return mining.compute_miner_concentration(blocks)


def miner_fee_income(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sum the transaction fees in each miner's blocks per month."""
    archive = Archive(spark, archive_dir)
    transactions = archive.current_transactions(through="gas_price")
    return mining.compute_fee_income(
        archive.current_blocks("block_timestamp", "miner"), transactions
    )


def miner_streaks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive blocks by the same miner."""
    return mining.find_mining_streaks(Archive(spark, archive_dir).blocks())


def fork_resolution(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Classify blocks as canonical (on the longest chain) or stale."""
    blocks = Archive(spark, archive_dir).current_blocks(
        "block_number", "parent_hash", "miner"
    )
    return mining.resolve_forks(blocks)


def scam_value_missed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the income the scam job misses due to letter case, padding or quoted commas."""
    archive = Archive(spark, archive_dir)
    return scams.compute_unmatched_value(
        archive.transactions(), archive.lines(SCAM_LINES)
    )


def scam_profiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize each reported scam's addresses, victims, income and active period."""
    archive = Archive(spark, archive_dir)
    return scams.build_scam_profiles(archive.payments_to_scams(), archive.listings())


def scam_value_by_status(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate monthly scam income by listing status as of the payment date."""
    archive = Archive(spark, archive_dir)
    return scams.aggregate_value_by_status(
        archive.payments_to_scams(), archive.listings()
    )


def scam_cashout_destinations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the addresses that scams forward their funds to."""
    archive = Archive(spark, archive_dir)
    return scams.find_cashout_destinations(
        archive.payments(through="value"), archive.listings()
    )


def scam_repeat_victims(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find senders that paid multiple scam addresses and sum their losses."""
    archive = Archive(spark, archive_dir)
    return scams.find_repeat_victims(archive.payments_to_scams(), archive.listings())


def scam_rings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group scam reports into rings by shared addresses and compute each ring's income."""
    archive = Archive(spark, archive_dir)
    return scams.find_scam_rings(archive.payments_to_scams(), archive.listings())


def scam_fund_tracing(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find addresses that scam funds could have reached within six hops."""
    archive = Archive(spark, archive_dir)
    return network.trace_funds(archive.payments(), archive.listings())


def scam_taint_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the share of each address's income that comes directly or indirectly from scams."""
    archive = Archive(spark, archive_dir)
    return network.compute_taint_scores(
        archive.payments(through="value"), archive.listings()
    )


def address_pagerank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the PageRank of each address in the payment graph."""
    archive = Archive(spark, archive_dir)
    return network.compute_address_pagerank(
        archive.payments(through="value"), archive.contracts()
    )


def address_components(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the connected components of the payment graph."""
    return network.components(Archive(spark, archive_dir).payments(through="value"))


def address_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Detect communities of addresses that transact mostly with each other."""
    return network.detect_communities(
        Archive(spark, archive_dir).payments(through="value")
    )


def wash_trading_cycles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find groups of addresses that transfer the same amount in a cycle."""
    return network.find_wash_trading_cycles(
        Archive(spark, archive_dir).payments(through="value")
    )
