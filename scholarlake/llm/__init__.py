"""Operators that prepare a text corpus for language model training.

The operators take DataFrames. *Documents* have an integer ``doc_id`` and a ``text`` column. Other
columns are ignored regardless of name, and null text is treated as an empty string.
"""
