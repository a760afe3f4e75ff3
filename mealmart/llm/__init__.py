"""Operators that prepare text corpora for training language models.

Document operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others,
regardless of name. Null text is treated as empty, and text is never truncated. Each module
documents how it handles null ids, duplicate rows and empty tables.
"""
