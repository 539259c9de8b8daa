"""Operators that turn a raw text corpus into training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to the tables
of a folder (``documents``, ``pages``, ``embeddings``, ``labels``).  Nothing outside
this package imports it.
"""
