"""Stored tables that are updated incrementally, one delivery at a time.

Each delivery has a batch ID, which is committed together with its output rows. Merges are therefore
idempotent: a delivery can be replayed, after a crash or by mistake, without double counting.
"""
