"""Reusable DataFrame operators.

* :mod:`~tillroll.operators.dedup`      keep the first row per key.
* :mod:`~tillroll.operators.integrity`  reference checks and constraint checks.
* :mod:`~tillroll.operators.ranking`    top-k, top-k per group, global positions.
* :mod:`~tillroll.operators.components` connected components of a link table.
"""
