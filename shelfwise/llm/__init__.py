"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``); ``jobs`` applies
them to stored tables.
"""
