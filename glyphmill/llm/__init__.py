"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, an
operator returns every input row with its result columns added. These replace input columns of the same
name, and all other columns pass through. Null text is treated as an empty string, and an empty input
produces an empty output.
"""
