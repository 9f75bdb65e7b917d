"""Batch, incremental and streaming analytics over raw public-ledger exports, on Spark."""

__version__ = "0.1.0"
