"""Cluster addresses by inferred owner.

Five heuristics link a pair of addresses:

``sweep``
    One forwards nearly everything it has received to the other and has no other recipients.
``deposit``
    One sweeps to a service and is the other's main recipient. Services assign each customer such a
    deposit address (Victor, Financial Cryptography 2020).
``funding``
    Both have the same first funder and the same main recipient, which is shared by at least half
    of that funder's payees.
``habit``
    Both have the same first funder and the same fixed gas price, which is shared by at least half
    of that funder's payees.
``deployment``
    One is the only contract deployed in a block, and the other is the only address that created a
    contract in that block.

Services transact with many unrelated users, so they are never linked through payments. A service is
either a contract or a hub with uncoordinated payees, where a hub is an address whose out-degree
exceeds its average neighbor degree. No heuristic caps group size, so wallet farms of any size are
detected. Senders to a scam-listed address are treated as victims and are not linked to it. Owners
are the connected components of the resulting graph.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    stack,
    struct,
    when,
)

from ledgerloom.analytics.addresses import (
    explode_by_direction,
    when_received,
    when_sent,
)
from ledgerloom.analytics.scams import get_listed_addresses
from ledgerloom.functions.amounts import exact_sum, coalesce_zero, safe_divide
from ledgerloom.graph.components import connected_components
from ledgerloom.operators.running import with_position
from ledgerloom.operators.skew import semi_join, skew_join, with_membership
from ledgerloom.sources.transactions import is_payment
from ledgerloom.storage.scratch import Scratch

SWEEP_MIN_SHARE = 0.9
PATTERN_MIN_PAYMENTS = 2


def owner_clusters(
    current_transactions: DataFrame, deployments: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the ``owner`` and ``evidence`` for every payer, payee and linked address.

    An owner is identified by the smallest address in its cluster. ``owner_kind`` is ``scam`` if any
    of its addresses is on the scam list, otherwise ``service`` or ``user``. ``owner_income`` is the
    total received from other owners, and ``owner_rank`` ranks by that income within each kind.
    """
    with Scratch(listings.sparkSession) as scratch:
        activity = scratch.store(_aggregate_sender_activity(current_transactions))
        flows = activity.where(col("creation_block").isNull())
        contracts = scratch.store(deployments.select("address", "block_number"))
        profiles = scratch.store(
            _build_address_profiles(flows, contracts.select("address"), listings)
        )
        siblings = scratch.store(_find_sibling_wallets(profiles))
        profiles = scratch.store(_with_service_flag(profiles, flows, siblings))
        edges = scratch.store(
            _build_ownership_edges(
                profiles, siblings, _match_deployers(activity, contracts)
            )
        )
        addresses = scratch.keep(scratch.store(_with_owner(profiles, edges)))
        owners = with_position(
            _summarize_owners(addresses, flows),
            ["owner_kind"],
            [desc("owner_income"), "owner"],
        )
    return skew_join(addresses, owners, "owner").select(
        "address",
        "owner",
        "evidence",
        "owner_size",
        "owner_kind",
        "owner_income",
        col("position").alias("owner_rank"),
    )


def _aggregate_sender_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate payments by sender and recipient, and contract creations by sender and block."""
    is_creation = col("to_address") == ""
    creation_block = when(is_creation, col("block_number")).alias("creation_block")
    payments_and_creations = transactions.where(is_payment() | is_creation)
    return payments_and_creations.groupBy(
        "from_address", "to_address", creation_block
    ).agg(
        count("*").alias("payments"),
        exact_sum("value").alias("value"),
        F.min("block_timestamp").alias("earliest"),
        F.min("gas_price").alias("lowest_price"),
        F.max("gas_price").alias("highest_price"),
    )


def _build_address_profiles(
    flows: DataFrame, contracts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return each address's role flags, first funder, main recipient and fixed gas price, if any."""
    value = col("value")
    recipient_count = count_if("outgoing")
    forwarded_share = safe_divide(F.sum(when_sent(value)), F.sum(when_received(value)))
    min_price = F.min(when_sent(col("lowest_price")))
    has_fixed_price = (min_price == F.max(when_sent(col("highest_price")))) & (
        F.sum(when_sent(col("payments"))) >= PATTERN_MIN_PAYMENTS
    )
    profiles = (
        explode_by_direction(flows)
        .groupBy("address")
        .agg(
            count("*").alias("contacts"),
            recipient_count.alias("payees"),
            coalesce_zero(F.sum(when_received(value))).alias("income"),
            (
                (recipient_count == 1) & forwarded_share.between(SWEEP_MIN_SHARE, 1)
            ).alias("sweeps"),
            F.min(when_received(struct("earliest", "other")))["other"].alias("funder"),
            F.max(when_sent(struct(value, "other")))["other"].alias("main_recipient"),
            when(has_fixed_price, min_price).alias("fixed_price"),
        )
    )
    profiles = with_membership(profiles, "address", contracts, "is_contract")
    return with_membership(
        profiles, "address", get_listed_addresses(listings), "is_listed"
    )


def _match_deployers(activity: DataFrame, contracts: DataFrame) -> DataFrame:
    """Match deployers to contracts in blocks that have exactly one of each."""

    def get_unambiguous_blocks(
        rows: DataFrame, block_col: str, address_col: str
    ) -> DataFrame:
        by_block = rows.where(col(block_col).isNotNull()).groupBy(
            col(block_col).alias("block")
        )
        counts = by_block.agg(
            F.min(address_col).alias(address_col), count("*").alias("candidates")
        )
        return counts.where(col("candidates") == 1).drop("candidates")

    deployers = get_unambiguous_blocks(activity, "creation_block", "from_address")
    return deployers.join(
        get_unambiguous_blocks(contracts, "block_number", "address"), "block"
    ).drop("block")


def _find_sibling_wallets(profiles: DataFrame) -> DataFrame:
    """Find groups of coordinated wallets and return each member with its ``funder`` and ``evidence``.

    ``eldest`` is the smallest address in the group. A trait counts as evidence only if at least half
    of the funder's payees share it, because a minority of an exchange's customers will always match
    by chance.
    """
    wallets = profiles.where(~col("is_contract") & col("funder").isNotNull())
    wallets = wallets.transform(
        _with_payee_role, profiles, "is_contract", "pays_contract"
    )
    wallets = wallets.transform(_with_payee_role, profiles, "is_listed", "pays_scam")
    pays_other_wallet = ~col("pays_contract") & (col("main_recipient") != col("funder"))
    traits = stack(
        lit(2),
        *(
            lit("funding"),
            when(pays_other_wallet & ~_is_victim(), col("main_recipient")),
        ),
        *(lit("habit"), col("fixed_price").cast("string")),
    )
    group_keys = ["funder", "evidence", "trait"]
    members = wallets.select(
        "address", "funder", traits.alias("evidence", "trait")
    ).dropna()
    groups = members.groupBy(group_keys).agg(
        F.min("address").alias("eldest"), count("*").alias("size")
    )
    funders = profiles.select(col("address").alias("funder"), "payees")
    is_coordinated = (col("size") > 1) & (2 * col("size") >= col("payees"))
    return skew_join(
        members, skew_join(groups, funders, "funder").where(is_coordinated), group_keys
    )


def _with_service_flag(
    profiles: DataFrame, flows: DataFrame, siblings: DataFrame
) -> DataFrame:
    """Add ``is_service``, which is true for contracts and for hubs with uncoordinated payees."""
    degrees = profiles.select(col("address").alias("other"), "contacts")
    avg_neighbor_degrees = (
        skew_join(
            explode_by_direction(flows).select("address", "other"), degrees, "other"
        )
        .groupBy("address")
        .agg(avg("contacts").alias("contacts_around"))
    )
    is_hub = col("payees") > col("contacts_around")
    return (
        profiles.join(avg_neighbor_degrees, "address")
        .transform(
            with_membership,
            "address",
            siblings.select("funder").distinct(),
            "runs_wallets",
        )
        .withColumn("is_service", col("is_contract") | (is_hub & ~col("runs_wallets")))
    )


def _with_payee_role(
    rows: DataFrame, profiles: DataFrame, role: str, flag: str
) -> DataFrame:
    """Add a ``flag`` column indicating whether each row's main recipient has the given ``role``."""
    return with_membership(
        rows, "main_recipient", profiles.where(role).select("address"), flag
    )


def _is_victim() -> Column:
    return col("pays_scam") & ~col("is_listed")


def _build_ownership_edges(
    profiles: DataFrame, siblings: DataFrame, deployers: DataFrame
) -> DataFrame:
    """Build the ownership graph's edge list as (``src``, ``dst``, ``evidence``) rows."""
    non_services = profiles.where(~col("is_service"))
    sweepers = non_services.where("sweeps")
    sweepers = sweepers.transform(
        _with_payee_role, profiles, "is_service", "pays_service"
    )
    sweepers = sweepers.transform(_with_payee_role, profiles, "is_listed", "pays_scam")
    deposit_addresses = sweepers.where(col("pays_service") & ~col("is_listed")).select(
        "address"
    )
    edge_columns = ("address", "main_recipient")
    edges_by_evidence = {
        "sweep": sweepers.where(~col("pays_service") & ~_is_victim()).select(
            *edge_columns
        ),
        "deposit": semi_join(non_services, "main_recipient", deposit_addresses).select(
            *edge_columns
        ),
        "deployment": deployers,
    }
    labeled_edges = (
        edges.toDF("src", "dst").withColumn("evidence", lit(evidence))
        for evidence, edges in edges_by_evidence.items()
    )
    sibling_edges = siblings.where(col("address") != col("eldest"))
    return reduce(DataFrame.union, labeled_edges).union(
        sibling_edges.select("address", "eldest", "evidence")
    )


def _with_owner(profiles: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges.select("src", "dst")).select(
        "node", "component"
    )
    evidence = (
        edges.select(explode(array("src", "dst")).alias("address"), "evidence")
        .groupBy("address")
        .agg(array_join(array_sort(collect_set("evidence")), "+").alias("evidence"))
    )
    return (
        profiles.select("address", "income", "is_service", "is_listed")
        .join(
            components.toDF("address", "owner").join(evidence, "address"),
            "address",
            "full",
        )
        .withColumns(
            {"owner": coalesce("owner", "address"), "income": coalesce_zero("income")}
        )
    )


def _summarize_owners(addresses: DataFrame, flows: DataFrame) -> DataFrame:
    linked_addresses = addresses.where(col("evidence").isNotNull()).select(
        "address", "owner"
    )
    owner_inflows = skew_join(
        flows, linked_addresses.toDF("to_address", "owner"), "to_address"
    )
    senders = linked_addresses.toDF("from_address", "owner")
    internal_totals = (
        skew_join(owner_inflows, senders, senders.columns, "left_semi")
        .groupBy("owner")
        .agg(F.sum("value").alias("internal"))
    )
    owner_kind = (
        when(bool_or("is_listed"), "scam")
        .when(
            bool_or(col("is_service") | col("evidence").contains("deployment")),
            "service",
        )
        .otherwise("user")
    )
    return (
        addresses.groupBy("owner")
        .agg(
            count("*").alias("owner_size"),
            owner_kind.alias("owner_kind"),
            F.sum("income").alias("income"),
        )
        .join(internal_totals, "owner", "left")
        .withColumn("owner_income", col("income") - coalesce_zero("internal"))
        .drop("income", "internal")
    )
