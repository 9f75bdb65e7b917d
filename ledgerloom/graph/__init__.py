"""Iterative graph algorithms over DataFrames of (``src``, ``dst``) edges.

Each iteration is checkpointed to shared scratch storage, which truncates the lineage and limits
recomputation after an executor failure to the current iteration.
"""
