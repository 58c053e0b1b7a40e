"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take documents with ``doc_id`` and ``text``
columns. Operators named ``with_...`` preserve all rows and columns, overwriting any input column that has the same
name as an output column. The other operators ignore columns they do not need.
"""
