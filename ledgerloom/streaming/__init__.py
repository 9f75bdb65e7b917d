"""Structured Streaming jobs that ingest files from an inbox directory and persist their results.

Lines can arrive months late and must still be counted, so no job uses a watermark. Running totals
are kept in Spark's state store. Jobs that need per-line state keep it in Parquet tables, where it
can scale with the ledger and where joins against it can split skewed keys.
"""
