"""Operators for preparing language-model training text, and their jobs.

Every module holds one operator with its own interface; :mod:`~tillroll.llm.jobs`
applies them to the ``documents`` and ``embeddings`` tables of a folder.
"""
