"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as functions of DataFrames; ``jobs`` applies
them to stored ``documents``, ``pages`` and ``embeddings`` tables.
"""
