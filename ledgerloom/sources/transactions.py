"""Schema and payment filters for the transaction export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, xxhash64

from ledgerloom.operators.broadcast import try_broadcast
from ledgerloom.operators.skew import semi_join
from ledgerloom.sources.layout import (
    COUNT,
    IDENTIFIER,
    OPTIONAL_INTEGER,
    TEXT,
    TIME,
    VALUE,
    Layout,
)

# The 15 fields of a transaction line, in order.
TRANSACTION = Layout(
    key="hash",
    kinds={
        "hash": IDENTIFIER,
        "nonce": COUNT,
        "block_hash": TEXT,
        "block_number": COUNT,
        "transaction_index": COUNT,
        "from_address": IDENTIFIER,
        "to_address": TEXT,
        "value": VALUE,
        "gas": COUNT,
        "gas_price": COUNT,
        "input": TEXT,
        "block_timestamp": TIME,
        "max_fee": OPTIONAL_INTEGER,
        "max_priority_fee": OPTIONAL_INTEGER,
        "transaction_type": OPTIONAL_INTEGER,
    },
)


def is_payment() -> Column:
    """Return whether a transaction sends a positive value to an address other than the sender's."""
    recipient = col("to_address")
    return (col("value") > 0) & (recipient != "") & (recipient != col("from_address"))


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Return the transactions that are payments."""
    return transactions.where(is_payment())


def hash_fingerprint() -> Column:
    """Return a 64-bit fingerprint of a line's transaction hash. Rare collisions are possible."""
    return xxhash64(substring_index("line", ",", 1)).alias("fingerprint")


def payments_to(lines: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return current payments to the addresses in the single-column DataFrame ``recipients``.

    Deduplication requires a shuffle. If the recipients and their transaction hashes are both
    small enough to broadcast, the lines are prefiltered by hash. All versions of each matching
    transaction are retained, because a later version may have a different recipient.
    """
    if (broadcast_recipients := try_broadcast(recipients)) is not None:
        recipients = broadcast_recipients
        candidates = TRANSACTION.complete(lines).withColumn(
            "to", TRANSACTION.text("to_address")
        )
        hashes = (
            semi_join(candidates, "to", recipients)
            .select(hash_fingerprint())
            .distinct()
        )
        if (broadcast_hashes := try_broadcast(hashes)) is not None:
            lines = semi_join(
                lines.select("*", hash_fingerprint()), "fingerprint", broadcast_hashes
            )
    return semi_join(
        filter_payments(TRANSACTION.current(lines)), "to_address", recipients
    )
