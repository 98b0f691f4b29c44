"""Operators that turn a raw text corpus into training data for a language model.

They take a DataFrame with ``doc_id`` and ``text``. Nothing else in the library imports them.
"""
