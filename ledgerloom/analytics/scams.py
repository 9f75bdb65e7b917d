"""Analytics on the income, victims and cash-out destinations of reported scams.

``listings`` holds the valid records of the scam list. An address is *listed* if it appears in
any of them, regardless of status. ``scam_payments`` holds the payments to listed addresses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    negative,
    trunc,
    when,
)

from ledgerloom.functions.amounts import exact_sum, coalesce_zero, safe_divide
from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.fields import clean_address
from ledgerloom.graph.components import connected_components
from ledgerloom.operators.ranking import latest_by_landing
from ledgerloom.operators.skew import skew_join, not_among, tiled_join, with_membership
from ledgerloom.operators.unions import union_sizes
from ledgerloom.sources.scams import parse_listings_validated, parse_listings_naive
from ledgerloom.storage.scratch import materialize

NOT_YET_LISTED = "not_yet_listed"


def get_listed_addresses(listings: DataFrame) -> DataFrame:
    """Return one row per listed ``address``."""
    return listings.select("address").distinct()


def compute_unmatched_value(
    transactions: DataFrame, scam_lines: DataFrame
) -> DataFrame:
    """Compute the income per scam address that naive parsing and exact matching miss."""
    valid_listings = parse_listings_validated(scam_lines).where(col("reason").isNull())
    recipient_totals = transactions.groupBy(col("to_address").alias("address")).agg(
        count("*").alias("lines"), exact_sum("value").alias("value")
    )
    return (
        recipient_totals.join(
            get_listed_addresses(parse_listings_naive(scam_lines)),
            "address",
            "left_anti",
        )
        .groupBy(clean_address(col("address")).alias("address"))
        .agg(F.sum("lines").alias("missed_count"), F.sum("value").alias("missed_value"))
        .join(get_listed_addresses(valid_listings), "address", "left_semi")
    )


def build_scam_profiles(scam_payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize each scam's addresses, external payments, victim count and active period.

    Many scams can share a high-volume address, so joining individual payments to scams would
    fan out. Instead, sum the daily totals of each scam's addresses and subtract internal transfers.
    """
    scam_addresses = materialize(listings.select("scam_id", "address").distinct())
    daily_transfers = materialize(
        scam_payments.groupBy("from_address", "to_address", utc_day().alias("day")).agg(
            count("*").alias("payments"), exact_sum("value").alias("value")
        )
    )
    internal_transfers = materialize(
        _find_intra_scam_transfers(daily_transfers, scam_addresses)
    )

    sum_exprs = (F.sum("payments").alias("payments"), F.sum("value").alias("value"))
    daily_totals = daily_transfers.groupBy(
        col("to_address").alias("address"), "day"
    ).agg(*sum_exprs)
    external_income = (
        tiled_join(daily_totals, scam_addresses, ["address"])
        .select("scam_id", "day", "payments", "value")
        .union(
            internal_transfers.select(
                "scam_id", "day", negative("payments"), negative("value")
            )
        )
        .groupBy("scam_id", "day")
        .agg(*sum_exprs)
        .where(col("payments") > 0)
        .groupBy("scam_id")
        .agg(
            *sum_exprs,
            F.min("day").alias("first_paid_on"),
            F.max("day").alias("last_paid_on"),
        )
    )
    sender_counts = union_sizes(
        scam_addresses, daily_transfers.select("to_address", "from_address").distinct()
    )
    internal_sender_counts = internal_transfers.groupBy("scam_id").agg(
        count_distinct("from_address").alias("insiders")
    )
    scams = listings.groupBy("scam_id").agg(
        latest_by_landing("category")["category"].alias("category"),
        count_distinct("address").alias("address_count"),
    )
    return (
        scams.join(external_income, "scam_id", "left")
        .join(sender_counts.toDF("scam_id", "senders"), "scam_id", "left")
        .join(internal_sender_counts, "scam_id", "left")
        .select(
            *scams.columns,
            coalesce_zero("payments").alias("payment_count"),
            (coalesce_zero("senders") - coalesce_zero("insiders")).alias(
                "victim_count"
            ),
            coalesce_zero("value").alias("total_value"),
            "first_paid_on",
            "last_paid_on",
        )
    )


def _find_intra_scam_transfers(
    transfers: DataFrame, scam_addresses: DataFrame
) -> DataFrame:
    """Return each transfer once per ``scam_id`` that lists both its sender and its recipient.

    To limit fan-out, join on the endpoint with fewer scam reports, then semi-join on the other.
    """
    report_counts = scam_addresses.groupBy("address").count()
    for address_col in ("from_address", "to_address"):
        transfers = skew_join(
            transfers,
            report_counts.toDF(address_col, f"{address_col}_reports"),
            address_col,
        )
    sender = col("from_address")
    recipient = col("to_address")
    sender_has_fewer_reports = col("from_address_reports") <= col("to_address_reports")
    join_key_exprs = {
        "address": when(sender_has_fewer_reports, sender).otherwise(recipient),
        "other_end": when(sender_has_fewer_reports, recipient).otherwise(sender),
    }
    candidates = tiled_join(
        materialize(transfers.withColumns(join_key_exprs)), scam_addresses, ["address"]
    )
    return skew_join(
        candidates,
        scam_addresses.toDF("scam_id", "other_end"),
        ["scam_id", "other_end"],
        "left_semi",
    )


def aggregate_value_by_status(
    scam_payments: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate monthly scam income by the address's listing status as of the payment date.

    This is an as-of join. Both sides are aggregated to one row per address and day, then
    unioned into a single timeline in which the status is forward-filled.
    """
    daily_totals = scam_payments.groupBy(
        col("to_address").alias("address"), utc_day().alias("day")
    ).agg(count("*").alias("payment_count"), exact_sum("value").alias("value"))
    daily_statuses = listings.groupBy("address", col("landed_on").alias("day")).agg(
        latest_by_landing("status")["status"].alias("status")
    )
    timeline = daily_totals.unionByName(daily_statuses, allowMissingColumns=True)
    as_of_window = Window.partitionBy("address").orderBy("day")
    status = last("status", ignorenulls=True).over(as_of_window)
    return (
        timeline.withColumn("status", coalesce(status, lit(NOT_YET_LISTED)))
        .where(col("payment_count").isNotNull())
        .groupBy(trunc("day", "month").alias("month_start"), "status")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.sum("value").alias("total_value"),
        )
    )


def find_cashout_destinations(payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Find unlisted addresses paid by listed ones, with those payments' share of their income."""
    scam_addresses = materialize(listings.select("address", "scam_id").distinct())
    listed_addresses = get_listed_addresses(scam_addresses)
    listed_sender = when(col("from_listed"), col("from_address"))
    # Income from unlisted senders is aggregated into one row per recipient, with a null source.
    income_by_source = materialize(
        with_membership(payments, "from_address", listed_addresses, "from_listed")
        .groupBy(col("to_address").alias("address"), listed_sender.alias("source"))
        .agg(count("*").alias("payment_count"), exact_sum("value").alias("value"))
    )
    is_cashout = col("source").isNotNull()
    recipient_totals = income_by_source.groupBy("address").agg(
        F.sum(when(is_cashout, col("payment_count"))).alias("cashout_count"),
        F.sum(when(is_cashout, col("value"))).alias("cashout_value"),
        count("source").alias("source_addresses"),
        F.sum("value").alias("income"),
    )
    cashout_sources = income_by_source.where(is_cashout).select("address", "source")
    scam_counts = union_sizes(cashout_sources, scam_addresses).toDF(
        "address", "scam_count"
    )
    return (
        recipient_totals.join(scam_counts, "address")
        .join(listed_addresses, "address", "left_anti")
        .withColumn("income_share", safe_divide("cashout_value", "income"))
        .drop("income")
    )


def find_repeat_victims(scam_payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Find unlisted senders that paid two or more listed addresses and sum their losses."""
    return (
        scam_payments.groupBy("from_address")
        .agg(
            count_distinct("to_address").alias("scam_addresses"),
            count("*").alias("loss_count"),
            exact_sum("value").alias("lost_value"),
            F.min(utc_day()).alias("first_loss_on"),
            F.max(utc_day()).alias("last_loss_on"),
        )
        .where(col("scam_addresses") > 1)
        .transform(not_among, "from_address", get_listed_addresses(listings))
    )


def find_scam_rings(scam_payments: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each scam with its ring (scams connected by shared addresses) and the ring's income.

    Scams that share an address each get an edge to its minimum ``scam_id``, avoiding pairwise edges.
    """
    min_scam_ids = listings.groupBy("address").agg(F.min("scam_id").alias("anchor"))
    scam_links = skew_join(
        listings.select("address", "scam_id").distinct(), min_scam_ids, "address"
    )
    edges = materialize(
        scam_links.select("scam_id", "anchor").distinct().toDF("src", "dst")
    )
    ring_members = connected_components(edges).toDF("scam_id", "ring", "ring_scams")
    ring_addresses = materialize(
        skew_join(
            min_scam_ids.toDF("address", "scam_id"), ring_members, "scam_id"
        ).select("address", "ring")
    )

    ring_payments = skew_join(
        scam_payments, ring_addresses.toDF("to_address", "ring"), "to_address"
    )
    external_income = skew_join(
        ring_payments,
        ring_addresses.toDF("from_address", "ring"),
        ["from_address", "ring"],
        "left_anti",
    ).select("ring", lit(0).alias("addresses"), "value")
    ring_totals = (
        external_income.union(ring_addresses.select("ring", lit(1), lit(0)))
        .groupBy("ring")
        .agg(
            F.sum("addresses").alias("ring_addresses"),
            exact_sum("value").alias("ring_value"),
        )
    )
    return skew_join(ring_members, ring_totals, "ring").select(
        *ring_members.columns, "ring_addresses", "ring_value"
    )
