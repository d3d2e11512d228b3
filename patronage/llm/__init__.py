"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Other columns are ignored or passed through.
Nothing else in the library depends on this package.
"""
