"""Continuous and incremental loading of the transaction feed.

* :mod:`~tillroll.streaming.transactions`  a Structured Streaming job that
  cleans transactions as they land, keeps the first arrival per id across
  micro-batches, checks references, and maintains revenue per customer and
  daily revenue with a late-data cutoff.
* :mod:`~tillroll.streaming.incremental`   the same rules as scheduled
  batch runs over daily arrival batches, merging into the stored table.
"""
