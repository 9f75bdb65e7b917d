"""Record layout of the block export."""

from ledgerloom.sources.layout import (
    COUNT,
    IDENTIFIER,
    OPTIONAL_INTEGER,
    TEXT,
    TIME,
    Layout,
)

# The 19 fields of a block line, in order.
BLOCK = Layout(
    key="block_hash",
    kinds={
        "block_number": COUNT,
        "block_hash": IDENTIFIER,
        "parent_hash": TEXT,
        "seal": TEXT,
        "uncles_hash": TEXT,
        "log_filter": TEXT,
        "transactions_root": TEXT,
        "state_root": TEXT,
        "receipts_root": TEXT,
        "miner": IDENTIFIER,
        "difficulty": TEXT,
        "total_difficulty": TEXT,
        "weight": COUNT,
        "extra_data": TEXT,
        "gas_limit": COUNT,
        "gas_used": COUNT,
        "block_timestamp": TIME,
        "transaction_count": COUNT,
        "base_fee": OPTIONAL_INTEGER,
    },
)
