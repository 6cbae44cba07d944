"""Operators that prepare text corpora for training language models.

Each module is one operator over a DataFrame of documents, pages or conversations. Operators read only
the columns they are told to use, so further columns never clash with theirs.
"""
