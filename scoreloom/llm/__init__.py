"""Operators that turn a corpus of raw text into training data for language models.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, ids need not be
unique, and extra columns are allowed. An operator that adds a column overwrites any input column
of the same name; one that only filters or duplicates rows preserves all columns. Operators may
evaluate their input more than once, so it must be deterministic.

Nothing else in the library depends on this package.
"""
