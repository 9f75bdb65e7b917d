"""Text corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Unlike the rest of the library, it runs Python
on the executors, in Arrow batches. ``tasks.prepare_session`` sets up the executors for this.
"""
