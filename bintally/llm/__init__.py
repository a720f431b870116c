"""Operators that prepare a text corpus for training language models.

They take DataFrames with conventional column names (``doc_id`` and ``text`` for documents) and
read only their documented columns, so extra columns never conflict. Null text is treated as empty.
Nothing else in the library depends on this package.
"""
