"""Preparing text and embeddings for training language models.

Each module holds one operator with a general interface; ``jobs`` applies
them to the stored tables. Operators read only the columns they are told to,
so further columns of any name do no harm, and they accept nulls, empty
texts, repeated rows and empty tables as their docstrings say.
"""
