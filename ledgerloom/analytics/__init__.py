"""Exact analyses of contracts, gas, addresses, miners, scams and the payment network.

The functions take typed DataFrames from ``sources.archive.Archive`` or a stored table. Parameter
names indicate the expected input: ``transactions`` and ``blocks`` hold all well-formed records,
``current_transactions`` and ``current_blocks`` are deduplicated by hash, and ``payments`` are the
current transactions that transfer value between two addresses.
"""
