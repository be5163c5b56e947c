"""Operators that turn a raw text corpus into training data.

The text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Reports ignore all other columns,
and filters pass them through unchanged, so input column names cannot collide with an operator's internal columns.
"""
