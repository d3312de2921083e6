"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``, reads only the columns it specifies, and treats
null text as an empty string. Other columns are ignored or passed through, regardless of their names.
"""
